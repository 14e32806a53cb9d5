"""Running aggregates kept up to date as files land.

The aggregation state lives in the checkpoint's state store, so restarts
neither lose nor double-count rows. After every batch the whole current
table is published under ``<output>/batch=<id>``; a replayed batch rewrites
its own folder, and readers take the highest complete batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.cleaning import clean_reviews
from reviewlake.streaming.ingest import landed_reviews


def _publish(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    return write


def latest_published(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published complete table under ``output``."""
    published = spark.read.parquet(output)
    last = published.agg(F.max("batch")).collect()[0][0]
    return published.where(F.col("batch") == last).drop("batch")


def _run(spark: SparkSession, agg: DataFrame, output: str, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_publish(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def running_product_stats(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Per product: reviews, rated reviews, mean rating, bad and good shares."""
    kept = clean_reviews(landed_reviews(spark, landing, max_files_per_trigger))
    o = F.col("overall")
    agg = kept.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(o).alias("rated"),
        F.sum(o).alias("rating_sum"),
        F.count_if(o <= 2).alias("bad"),
        F.count_if(o >= 4).alias("good"),
    )
    _run(spark, agg, output, checkpoint)
    state = latest_published(spark, output)
    return state.select(
        "asin",
        "reviews",
        "rated",
        F.try_divide(F.col("rating_sum"), F.col("rated")).alias("avg_rating"),
        (F.col("bad") / F.col("reviews")).alias("bad_rate"),
        (F.col("good") / F.col("reviews")).alias("good_rate"),
    )


def running_rating_counts(
    spark: SparkSession, landing: str, output: str, checkpoint: str, max_files_per_trigger: int = 1
) -> DataFrame:
    """Cleaned reviews per star value (a null rating has its own row)."""
    kept = clean_reviews(landed_reviews(spark, landing, max_files_per_trigger))
    agg = kept.groupBy("overall").agg(F.count(F.lit(1)).alias("reviews"))
    _run(spark, agg, output, checkpoint)
    return latest_published(spark, output)
