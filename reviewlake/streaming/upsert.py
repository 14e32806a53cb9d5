"""Incremental refresh of the product metadata table, one landed file at a time.

State is bounded per product: a running count of cleaned rows and the
current capped sample (the ``cap`` rows of smallest digest). The smallest
digests of (old sample + new rows) are the smallest of all rows, so a batch
never rereads a product's full history. Every micro-batch (one landed file
by default):

1. drops review ids already seen for the products it touches (the id store
   holds ids only and is bucketed by a hash of the product id, so a file
   landed twice adds nothing and untouched buckets are skipped);
2. adds its rows to each touched product's count and merges them into the
   product's sample;
3. writes a new metadata version: the previous version without the touched
   products, plus their recomputed rows when they reach ``min_reviews``;
4. records the files it merged.

Every write goes to folders named by the batch id and reads only earlier
batches, so a batch replayed after a crash produces the same result;
progress lives in the stream checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import digest_key
from reviewlake.operators.cleaning import REVIEW_COLUMNS, clean_reviews, dedupe_catalog
from reviewlake.session import path_exists, stored
from reviewlake.sources.files import CLEAN_REVIEW_SCHEMA
from reviewlake.streaming.ingest import landed_reviews

BUCKETS = 16
METADATA_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)
IDS_SCHEMA = T.StructType([T.StructField("review_id", T.LongType()), T.StructField("asin", T.StringType())])
COUNTS_SCHEMA = T.StructType([T.StructField("asin", T.StringType()), T.StructField("n", T.LongType())])
SAMPLE_SCHEMA = T.StructType(CLEAN_REVIEW_SCHEMA.fields + [T.StructField("_key", T.StringType())])


def _bucket(col: str = "asin") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def _history(spark: SparkSession, path: str, schema: T.StructType, extra: list[T.StructField]) -> DataFrame:
    """All versions under ``path`` with their partition columns (empty when none)."""
    full = T.StructType(schema.fields + extra)
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


_BATCH = T.StructField("batch", T.LongType())
_BUCKET = T.StructField("bucket", T.IntegerType())


def _latest(versions: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of each touched product from ``batch``, its newest earlier one."""
    return versions.join(touched, ["bucket", "asin", "batch"], "left_semi").drop("batch", "bucket")


def _merge_batch(spark: SparkSession, catalog: DataFrame, state: str, min_reviews: int, cap: int, seed: int):
    paths = {name: os.path.join(state, name) for name in ("ids", "counts", "samples", "metadata", "merged")}

    def merge(batch: DataFrame, batch_id: int) -> None:
        def out(name: str) -> str:
            return os.path.join(paths[name], f"batch={batch_id}")

        # Written once, as each table below needs the reviews or their products again.
        incoming = stored(clean_reviews(batch).dropDuplicates(["review_id"]).withColumn("bucket", _bucket()), "incoming-reviews")
        counts = _history(spark, paths["counts"], COUNTS_SCHEMA, [_BATCH]).where(F.col("batch") < batch_id)
        # Every batch writes the count and the sample of the same products, so the small table tells where both are newest.
        newest = counts.groupBy("asin").agg(F.max_by("n", "batch").alias("n"), F.max("batch").alias("batch"))
        touched = stored(incoming.select("asin", "bucket").distinct().join(newest, "asin", "left"), "touched-products")
        ids = _history(spark, paths["ids"], IDS_SCHEMA, [_BATCH, _BUCKET])
        seen = ids.where(F.col("batch") < batch_id).join(touched, ["bucket", "asin"], "left_semi").select("review_id")
        fresh = incoming.join(seen, "review_id", "left_anti")
        fresh.select("review_id", "asin", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(out("ids"))
        fresh = spark.read.schema(IDS_SCHEMA).parquet(out("ids")).join(incoming, ["review_id", "asin"])

        added = fresh.groupBy("asin").agg(F.count(F.lit(1)).alias("_add"))
        new_n = touched.join(added, "asin", "left").select("asin", (F.coalesce("n", F.lit(0)) + F.coalesce("_add", F.lit(0))).alias("n"))
        new_n.write.mode("overwrite").parquet(out("counts"))

        samples = _history(spark, paths["samples"], SAMPLE_SCHEMA, [_BATCH, _BUCKET])
        old_sample = _latest(samples, touched)
        arriving = fresh.select(*REVIEW_COLUMNS, digest_key("review_id", "cap", seed).alias("_key"))
        order = Window.partitionBy("asin").orderBy("_key", "review_id")
        merged = (
            old_sample.unionByName(arriving)
            .withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= cap)
            .drop("_rn")
            .withColumn("bucket", _bucket())
        )
        merged.write.mode("overwrite").partitionBy("bucket").parquet(out("samples"))

        kept_n = spark.read.schema(COUNTS_SCHEMA).parquet(out("counts")).where(F.col("n") >= min_reviews)
        sample = spark.read.schema(SAMPLE_SCHEMA).parquet(out("samples")).join(kept_n.select("asin"), "asin", "left_semi")
        stats = sample.groupBy("asin").agg(
            F.avg("overall").alias("avg_rating"), F.count(F.lit(1)).alias("review_count")
        )
        refreshed = dedupe_catalog(catalog).join(stats, "asin", "inner").select(*METADATA_SCHEMA.fieldNames())

        versions = _history(spark, paths["metadata"], METADATA_SCHEMA, [_BATCH]).where(F.col("batch") < batch_id)
        last = versions.agg(F.max("batch")).collect()[0][0]
        current = versions.where(F.col("batch") == last).drop("batch") if last is not None else versions.drop("batch")
        current.join(touched.select("asin"), "asin", "left_anti").unionByName(refreshed).write.mode("overwrite").parquet(
            out("metadata")
        )
        batch.select(F.input_file_name().alias("file")).distinct().write.mode("overwrite").parquet(out("merged"))

    return merge


def latest_metadata(spark: SparkSession, state: str) -> DataFrame:
    """The newest metadata version."""
    versions = _history(spark, os.path.join(state, "metadata"), METADATA_SCHEMA, [_BATCH])
    last = versions.agg(F.max("batch")).collect()[0][0]
    return versions.where(F.col("batch") == last).drop("batch")


def upsert_product_metadata(
    spark: SparkSession,
    landing: str,
    catalog: DataFrame,
    state: str,
    checkpoint: str,
    min_reviews: int = 200,
    cap: int = 500,
    seed: int = 42,
    max_files_per_trigger: int = 1,
) -> DataFrame:
    """Merge every newly landed file into the metadata table; returns its newest version."""
    query = (
        landed_reviews(spark, landing, max_files_per_trigger)
        .writeStream.foreachBatch(_merge_batch(spark, catalog, state, min_reviews, cap, seed))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_metadata(spark, state)
