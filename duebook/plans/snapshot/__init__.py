"""Daily delinquency snapshot with 21 repayment measures per in-house and partner contract."""
