"""Column expressions for a posting's discount as a fraction of its gross value."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, signum, when

DEFAULT_THRESHOLD = 0.1


def gross_value() -> Column:
    """Return the exact amount before discount."""
    return col("value") + col("discount")


def discount_share() -> Column:
    """Return the discount divided by the gross value, computed in double precision.

    A zero gross value yields infinity with the sign of the discount, and 0/0 yields null. The
    result must never be NaN, which Spark treats as greater than any threshold.
    """
    discount = col("discount").cast("double")
    gross = col("value").cast("double") + discount
    return when(gross != 0, discount / gross).when(
        (gross == 0) & (discount != 0), signum(discount) * math.inf
    )


def is_discounted(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return whether the discount share is at least `threshold` (0 to 1); false if it is null."""
    if not 0 <= threshold <= 1:
        raise ValueError(
            f"the discount threshold is a fraction from 0 to 1, not {threshold}"
        )
    return coalesce(discount_share() >= threshold, lit(False))
