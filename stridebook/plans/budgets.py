"""Find the maximum bonus rate that fits each business unit's budget.

Every bonus is rounded to cents, so the cost is a step function of the rate and has no closed-form inverse. It stays
within half a cent per payee of rate times payroll, which bounds the solution, usually to within two steps. Each
pass over the payees evaluates a few candidate rates within each unit's search bounds and narrows them. Rates are
represented in millionths and amounts in cents, so the passes use integer arithmetic.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from stridebook.errors import ConfigurationError
from stridebook.functions.numbers import TOTAL_AMOUNT_TYPE, sum_counts, integer_divide
from stridebook.functions.text import case_when, null_to_empty
from stridebook.operators.lookup import lookup_join
from stridebook.session import materialize

STEPS_PER_UNIT_RATE = 1_000_000
PROBES_PER_PASS = 8


def find_max_affordable_rates(
    employees: DataFrame, budget_per_head: Decimal, max_rate: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return each unit's payee count, budget, highest affordable rate up to `max_rate`, and cost at that rate."""
    if budget_per_head < 0 or not 0 <= max_rate <= 1:
        raise ConfigurationError(
            "the budget per head must not be negative, and the highest rate must be from 0 to 1"
        )
    is_payee = col("eligible_prime") & (col("salaire_brut") > 0)
    salaries = employees.select(
        "id",
        "bu",
        null_to_empty(concat(lit("="), "bu")).alias("unit"),
        when(is_payee, col("salaire_brut") * 100).cast("bigint").alias("pay"),
    )
    unit_totals = salaries.groupBy("unit", "bu").agg(
        count("pay").alias("nb_payees"),
        (count("*") * lit(budget_per_head)).cast(TOTAL_AMOUNT_TYPE).alias("budget"),
        F.sum(col("pay").cast("decimal(18,0)")).alias("payroll"),
    )
    bounds = materialize(
        _init_search_bounds(unit_totals, int(max_rate * STEPS_PER_UNIT_RATE))
    )
    payees = salaries.filter(col("pay").isNotNull()).drop("bu")
    max_width = bounds.agg(F.max(col("high") - col("low"))).first()[0] or 0
    while max_width >= PROBES_PER_PASS:
        bounds = materialize(_narrow_search_bounds(bounds, payees))
        max_width //= PROBES_PER_PASS
    return _narrow_search_bounds(bounds, payees).select(
        "bu",
        "nb_payees",
        "budget",
        (col("low").cast("decimal(7,0)") / STEPS_PER_UNIT_RATE)
        .cast("decimal(7,6)")
        .alias("taux_max"),
        (col("cost").cast("decimal(22,0)") / 100).cast(TOTAL_AMOUNT_TYPE).alias("cout"),
    )


def _init_search_bounds(unit_totals: DataFrame, max_steps: int) -> DataFrame:
    """Add bounds: `low` is affordable even if all bonuses round up; no rate above `high` is, even if all round down."""

    def compute_bound(half_cents_per_payee: int) -> Column:
        half_cents = (col("budget") * 200).cast("decimal(24,0)") + col(
            "nb_payees"
        ) * half_cents_per_payee
        steps = (
            floor(try_divide(half_cents * (STEPS_PER_UNIT_RATE // 2), "payroll"))
            + half_cents_per_payee
        )
        return greatest(lit(0), least(steps, lit(max_steps))).cast("bigint")

    return unit_totals.withColumns(
        {"low": compute_bound(-1), "high": compute_bound(1)}
    ).drop("payroll")


def _narrow_search_bounds(bounds: DataFrame, payees: DataFrame) -> DataFrame:
    """Evaluate evenly spaced rates from `low` and keep the subinterval starting at the highest affordable one."""
    low, high = col("low"), col("high")
    stride = integer_divide(high - low, PROBES_PER_PASS) + 1
    candidate_rates = {
        f"cost_{i}": least(low + stride * i, high) for i in range(PROBES_PER_PASS)
    }

    def compute_cost(rate: Column) -> Column:
        return sum_counts(
            integer_divide(
                col("pay") * rate + STEPS_PER_UNIT_RATE // 2, STEPS_PER_UNIT_RATE
            )
        )

    costs = (
        lookup_join(
            payees, bounds.select("unit", "low", "high"), "unit", spread_by="id"
        )
        .groupBy("unit")
        .agg(
            *[compute_cost(rate).alias(name) for name, rate in candidate_rates.items()]
        )
    )
    with_costs = bounds.join(costs, "unit", "left").fillna(0, list(candidate_rates))
    best_candidate = case_when(
        [
            (
                col(name) <= col("budget") * 100,
                struct(rate.alias("rate"), col(name).alias("cost")),
            )
            for name, rate in reversed(candidate_rates.items())
        ]
    )
    return with_costs.withColumn("best", best_candidate).select(
        "unit",
        "bu",
        "nb_payees",
        "budget",
        col("best.rate").alias("low"),
        least(col("best.rate") + stride - 1, high).alias("high"),
        col("best.cost").alias("cost"),
    )
