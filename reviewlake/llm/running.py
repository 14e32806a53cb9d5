"""Exact running totals over groups of any size, without a task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 12


def running_total(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over the rows before each row, per key, in ``order``.

    ``order`` is an evenly spread 64-bit hash. Its top bits cut every group
    into 4,096 cells; the totals of the cells give each one its offset, so
    one group holding most rows is still summed by many tasks. Null keys form
    a group of their own. Rows equal in ``order`` may swap places. The input
    must be stored (a checkpoint or a table), since it is read twice.
    """
    cell = F.shiftrightunsigned(order, 64 - CELL_BITS)
    cells = df.groupBy(*keys, cell.alias("_cell")).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select(
        *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
        F.col("_cell").alias("_at"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"),
    )
    inside = Window.partitionBy(*keys, "_cell").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_cell", cell).withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    same = F.col("_cell") == F.col("_at")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(name))
