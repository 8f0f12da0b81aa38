"""Numeric expressions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_zero(amount_col: str) -> Column:
    """Replace null, NaN and infinite values with 0 so that they do not affect a sum."""
    return F.when(F.abs(amount_col) < float("inf"), F.col(amount_col)).otherwise(0.0)


def greatest_common_divisor(numbers: Column) -> Column:
    """Return the greatest common divisor of a non-empty array of positive BIGINT values."""
    return F.aggregate(numbers, F.array_min(numbers), _euclidean_gcd)


def _euclidean_gcd(smaller: Column, larger: Column) -> Column:
    def apply_step(pair: Column, _: Column) -> Column:
        divisor = pair[1]
        return F.when(divisor == 0, pair).otherwise(F.array(divisor, pair[0] % divisor))

    # The remainder at least halves every two steps, which bounds the number of iterations.
    steps = F.sequence(F.lit(0), (F.log2(smaller) * 2 + 1).cast("int"))
    return F.when(larger % smaller == 0, smaller).otherwise(
        F.aggregate(steps, F.array(larger, smaller), apply_step)[0]
    )
