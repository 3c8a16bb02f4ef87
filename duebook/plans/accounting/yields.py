"""Internal rate of return (IRR) of repayment schedules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.charges import has_type, in_regular_term
from duebook.functions.money import total
from duebook.rules import DEFAULT_RULES, Rules

# Typical schedules converge in four or five iterations; the most uneven ones take a few dozen.
_MAX_STEPS = 64
_TOLERANCE = 1e-13


def contract_yield(charges: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute each contract's monthly IRR, discounting term k by k months."""
    is_scheduled = (
        has_type(rules.instalment) & in_regular_term() & (F.col("amount") > 0)
    )
    cash_flow = F.struct("seqno", F.col("cash").cast("double").alias("cash"))
    principal = total("amount", has_type(rules.capital))
    return (
        charges.where(is_scheduled & F.isnotnull("applyid"))
        .groupBy("applyid", "seqno")
        .agg(total("amount").alias("cash"), principal.alias("capital"))
        .groupBy("applyid")
        .agg(
            total("capital").alias("financed"),
            total("cash").alias("repayable"),
            F.count("*").alias("n_terms"),
            F.sort_array(F.collect_list(cash_flow)).alias("terms"),
        )
        .where(F.col("financed") > 0)
        .select(
            "applyid",
            "financed",
            "n_terms",
            implied_rate("terms", "financed", "repayable").alias("monthly_rate"),
        )
    )


def implied_rate(terms: str, financed: str, repayable: str) -> Column:
    """Solve for the monthly rate at which the present value of `terms` equals `financed`.

    `terms` is an array of (`seqno`, `cash`) structs, and `repayable` is their total cash. The log
    of the present value is convex and decreasing in log(1 + rate), so Newton's method converges
    monotonically from 0 to the unique root. If it does not converge within `_MAX_STEPS`
    iterations, the job fails rather than report an underestimated rate.
    """
    target_pv = F.col(financed).cast("double")

    def apply_newton_step(estimate: Column, _iteration: Column) -> Column:
        def accumulate_term(acc: Column, term: Column) -> Column:
            present_value = term["cash"] * F.exp(-estimate["growth"] * term["seqno"])
            return _record(
                value=acc["value"] + present_value,
                slope=acc["slope"] + present_value * term["seqno"],
            )

        def update_estimate(acc: Column) -> Column:
            residual = F.log(acc["value"] / target_pv)
            log_growth = estimate["growth"] + residual * acc["value"] / acc["slope"]
            has_converged = (residual < _TOLERANCE) | (log_growth <= estimate["growth"])
            return _record(
                growth=F.greatest(log_growth, estimate["growth"]), final=has_converged
            )

        initial_acc = _record(value=F.lit(0.0), slope=F.lit(0.0))
        next_estimate = F.aggregate(
            terms, initial_acc, accumulate_term, update_estimate
        )
        return F.when(estimate["final"], estimate).otherwise(next_estimate)

    initial_estimate = _record(
        growth=F.lit(0.0), final=F.col(repayable) <= F.col(financed)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_STEPS)),
        initial_estimate,
        apply_newton_step,
        _extract_rate,
    )


def _extract_rate(solution: Column) -> Column:
    convergence_error = F.raise_error(
        F.lit(f"a contract's rate did not converge in {_MAX_STEPS} steps")
    )
    return F.when(~solution["final"], convergence_error).otherwise(
        F.expm1(solution["growth"])
    )


def _record(**fields: Column) -> Column:
    return F.struct([value.alias(name) for name, value in fields.items()])
