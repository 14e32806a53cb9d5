"""Attaching one-row aggregates (a quantile, a mean) to every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (exactly one row) to every row.

    The aggregate becomes one scalar subquery holding a struct of its
    columns: Spark runs it once, before the main plan, and inlines the value,
    so there is no join and the big side is never shuffled.
    """
    cols = one_row.columns
    value = one_row.select(F.struct(*cols).alias("_scalar")).scalar()
    return df.select("*", *[value[c].alias(c) for c in cols])
