"""Exponential time decay using decimal arithmetic.

Floating-point sums depend on summation order, which varies between runs on a cluster and would
reorder tied routes. Decimal weights sum to the same rate in any order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr, get

RATE_DECIMAL_TYPE = "decimal(34,18)"


def decay_weight(
    age: Column, factor: Decimal, max_age: int, events: Column | None = None
) -> Column:
    """Return ``factor ** age`` to 18 decimal places, multiplied by the ``events`` count if given.

    The weight is null unless the age is between 0 and ``max_age`` days, inclusive.
    """
    powers = ", ".join(f"'{factor ** days:.18f}'" for days in range(max_age + 1))
    weight = get(expr(f"CAST(array({powers}) AS array<decimal(19,18)>)"), age)
    return (weight if events is None else weight * events.cast("decimal(16,0)")).cast(
        RATE_DECIMAL_TYPE
    )
