"""Replaying a stored review dump through the streaming jobs, as a backfill does.

The dump lands part by part in the order of its landing times, half of it
before and half after a restart of the streaming job. Source files stay whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake import sources, streaming
from reviewlake.session import output_folder, stored_bytes

LANDED_FILES = 8
FILE_BYTES = 32 << 20


def landing_order(raw: DataFrame, files: int = LANDED_FILES) -> DataFrame:
    """``(src_file, part)``: source files in order of their first landing time, dealt to ``files`` parts from 0."""
    first = raw.groupBy("src_file").agg(F.min("landed_at").alias("first"))
    return first.select("src_file", (F.ntile(files).over(Window.orderBy("first", "src_file")) - 1).alias("part"))


def files_at_once(spark: SparkSession, data_dir: str, files: int = LANDED_FILES) -> int:
    """How many files each part of the dump is written as, so that none outgrows one task."""
    return max(1, math.ceil(stored_bytes(spark, sources.table_path(data_dir, "raw_reviews")) / files / FILE_BYTES))


def land_files(spark: SparkSession, data_dir: str, landing: str, parts: range, files: int = LANDED_FILES) -> None:
    """Append some parts of the stored dump to the landing folder, one part after the other.

    Streams read files in the order in which they were written, so a part is
    only written when the one before it is complete. The dump is read once and
    dealt to its parts; a part of a large dump lands as several files, written
    side by side.
    """
    raw = sources.read_raw_reviews(spark, data_dir)
    order = landing_order(raw, files).checkpoint().where(F.col("part").isin(*parts))
    dealt, at_once = output_folder(spark, "dealt"), files_at_once(spark, data_dir, files)
    raw.join(F.broadcast(order), "src_file").select(*raw.columns, "part").write.partitionBy("part").parquet(dealt)
    rows = spark.read.schema(T.StructType([*raw.schema.fields, T.StructField("part", T.IntegerType())])).parquet(dealt)
    for part in parts:
        chosen = rows.where(F.col("part") == part).select(*raw.columns).repartition(at_once, "src_file")
        chosen.sortWithinPartitions("landed_at", "review_id").write.mode("append").parquet(landing)


def replayed(spark: SparkSession, data_dir: str, run: Callable[[str, int], DataFrame]) -> DataFrame:
    """Land the first half of the dump, run the job, land the rest and run it again.

    The job gets the landing folder and the number of files to take at once.
    """
    landing, half, at_once = output_folder(spark, "landing"), LANDED_FILES // 2, files_at_once(spark, data_dir)
    land_files(spark, data_dir, landing, range(half))
    run(landing, at_once)
    land_files(spark, data_dir, landing, range(half, LANDED_FILES))
    return run(landing, at_once)


def ingest_review_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned reviews, appended exactly once as files land."""
    out, ck = output_folder(spark, "ingested"), output_folder(spark, "ingest-ck")
    return replayed(spark, data_dir, lambda landing, n: streaming.ingest_reviews(spark, landing, out, ck, n))


def stream_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running review statistics of every product."""
    out, ck = output_folder(spark, "product-stats"), output_folder(spark, "product-stats-ck")
    return replayed(spark, data_dir, lambda landing, n: streaming.running_product_stats(spark, landing, out, ck, n))


def stream_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of cleaned reviews by stars."""
    out, ck = output_folder(spark, "rating-counts"), output_folder(spark, "rating-counts-ck")
    return replayed(spark, data_dir, lambda landing, n: streaming.running_rating_counts(spark, landing, out, ck, n))


def upsert_product_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product metadata, refreshed with every landed file."""
    state, ck = output_folder(spark, "metadata-state"), output_folder(spark, "metadata-ck")
    catalog = sources.read_catalog(spark, data_dir)
    return replayed(
        spark, data_dir, lambda landing, n: streaming.upsert_product_metadata(spark, landing, catalog, state, ck, max_files_per_trigger=n)
    )
