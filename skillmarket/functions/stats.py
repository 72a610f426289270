"""Column expressions for counts, proportions and confidence intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, sqrt, try_divide, when

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total`` without rounding, or null when ``total`` is 0."""
    return try_divide(100.0 * (col(part) if isinstance(part, str) else part), total)


def sum_or_zero(count: Column | str) -> Column:
    """Sum ``count``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(count), lit(0))


def count_unexploded(position_col: str) -> Column:
    """Count the rows that existed before ``posexplode_outer``, using its position column."""
    return count_if(coalesce(position_col, lit(0)) == 0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def wilson_interval(
    proportion: Column, sample_size: Column, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the bounds of the Wilson score interval, which is robust to small samples and extreme proportions."""
    weight = z * z / sample_size
    center = (proportion + weight / 2) / (1 + weight)
    margin = sqrt(weight * proportion * (1 - proportion) + weight * weight / 4) / (
        1 + weight
    )
    return clamp(center - margin, 0.0, 1.0), clamp(center + margin, 0.0, 1.0)
