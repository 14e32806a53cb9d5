"""Exactly-once incremental ingest of landed review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.cleaning import clean_reviews
from reviewlake.sources.tables import RAW_REVIEW_SCHEMA


def landed_reviews(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest files first, in small batches."""
    return (
        spark.readStream.schema(RAW_REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def ingest_reviews(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Append the cleaned rows of every new landed file to ``output`` exactly once.

    The file sink commits each batch in its own log and the checkpoint
    records which files each batch read, so a crash between writing and
    recording progress cannot duplicate rows: readers of ``output`` see only
    committed batches. Runs until the files present at start are consumed.
    """
    cleaned = clean_reviews(landed_reviews(spark, landing, max_files_per_trigger))
    query = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return spark.read.parquet(output)
