"""Repeatable ordering keys for sampling and splitting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def digest_key(id_col: Column | str, purpose: str, seed: int = 42) -> Column:
    """MD5 hex digest of ``'<seed>:<purpose>:<id>'``.

    Ordering rows by this key (then by id) gives a sample that does not depend
    on partitioning or input order, and the ``purpose`` salt keeps samples
    drawn for different jobs independent of each other.
    """
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), c.cast("string")))


def with_record_ids(df: DataFrame, ignore: tuple[str, ...] = ()) -> DataFrame:
    """Add ``dump_id``, a stable unique id, and ``copies``, the rows with the same record.

    The id is a hash of the record (all columns but ``ignore``; null and an
    empty text differ) and the number of the copy, so it depends neither on
    the order of the rows nor on other records.
    """
    record = F.to_json(F.struct(*[c for c in df.columns if c not in ignore]), {"ignoreNullFields": "false"})
    same = Window.partitionBy("_record")
    return (
        df.withColumn("_record", F.md5(record))
        .withColumn("dump_id", F.xxhash64("_record", F.row_number().over(same.orderBy("_record"))))
        .withColumn("copies", F.count(F.lit(1)).over(same))
        .drop("_record")
    )
