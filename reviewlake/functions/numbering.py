"""Numbering sorted rows without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import stored


def numbered(df: DataFrame, order: list[str], name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``, the place of each row from 0 in ascending ``order``, within groups if any.

    Spark splits the rows into ranges and sorts each range in its own task.
    The rows are then stored with their range and their place in it, so that
    only one count for each range has to be added up to give the offsets. Null
    values come first and form a group of their own. Rows equal in ``order``
    get different places.
    """
    keys = [*within, *order]
    ranges = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    at = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored(ranges.withColumns({"_range": F.spark_partition_id(), "_at": at}), "numbered")

    sizes = placed.groupBy("_range", *within).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")
    offsets = sizes.select(
        F.col("_range").alias("_of"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(within)], offset.alias("_offset")
    )
    same = F.col("_range") == F.col("_of")
    for i, k in enumerate(within):
        same &= F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return placed.join(offsets, same).select(*df.columns, (F.col("_at") + F.col("_offset")).alias(name))
