"""Business codes used to classify ledger rows."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Business codes for one portfolio. The defaults match the nightly job."""

    # Funders (`fininstid`) whose contracts are in scope for the in-house snapshot.
    funders: tuple[int, ...] = (4, 5, 6)

    # Charge types (`paytype`).
    principal: tuple[int, ...] = (12,)
    interest: tuple[int, ...] = (13, 22)
    balloon: tuple[int, ...] = (14,)
    penalty: tuple[int, ...] = (16,)
    legal_fee: tuple[int, ...] = (9,)
    collection_fee: tuple[int, ...] = (2, 3, 4, 5, 6, 7)

    # Debit result codes (`resultflg`). The waived and cancelled flags apply only to penalties.
    failed_debit_flags: tuple[int, ...] = (2, 3, 4)
    chuck_flag: int = 3
    waived_flag: int = 6
    cancelled_flag: int = 8

    # The partner bank's term statuses (`status`).
    overdue_status: str = "ovd"
    settled_status: str = "clear"

    @property
    def capital(self) -> tuple[int, ...]:
        """Charge types that repay the financed amount."""
        return self.principal + self.balloon

    @property
    def monthly(self) -> tuple[int, ...]:
        """Charge types that make up the regular monthly payment."""
        return self.principal + self.interest

    @property
    def instalment(self) -> tuple[int, ...]:
        """All scheduled charge types, excluding fees and penalties."""
        return self.capital + self.interest


DEFAULT_RULES = Rules()
