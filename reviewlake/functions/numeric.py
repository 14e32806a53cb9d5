"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, as ``rint(x * 10^d) / 10^d``.

    Spark's ``round`` rounds half up and ``bround`` works on the exact decimal
    expansion of the double; scaling first and rounding to an integer matches
    the usual array-library behaviour on ties such as 0.0625 * 1000.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def rate(flag: Column) -> Column:
    """Share of rows where ``flag`` is true; null flags count as false."""
    return F.avg(F.coalesce(flag, F.lit(False)).cast("double"))
