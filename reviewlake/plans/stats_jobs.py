"""Statistical profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import word_count
from reviewlake.operators import cleaning, stats
from reviewlake.plans.tables import ReviewTables

VOLUME_THRESHOLDS = (50, 100, 200, 500)


def volume_thresholds(spark: SparkSession, data_dir: str, thresholds=VOLUME_THRESHOLDS) -> DataFrame:
    """Products reaching each review-count threshold (0 when none does)."""
    counts = cleaning.reviews_per_product(ReviewTables(spark, data_dir).cleaned)
    agg = counts.agg(*[F.count_if(F.col("reviews") >= t).alias(f"t{t}") for t in thresholds])
    pairs = F.array(*[F.struct(F.lit(t).alias("min_reviews"), F.col(f"t{t}").alias("products")) for t in thresholds])
    return agg.select(F.explode(pairs).alias("p")).select(
        F.col("p.min_reviews").cast("int").alias("min_reviews"), F.col("p.products").cast("bigint").alias("products")
    )


def describe_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_counts(cleaning.reviews_per_product(ReviewTables(spark, data_dir).cleaned))


def review_count_histogram(spark: SparkSession, data_dir: str, bins: int = 100, upper: int = 500) -> DataFrame:
    """Histogram of reviews per product, over all products and those with <= ``upper``."""
    counts = cleaning.reviews_per_product(ReviewTables(spark, data_dir).cleaned)
    views = counts.select(
        "reviews",
        F.explode(
            F.when(F.col("reviews") <= upper, F.array(F.lit("all"), F.lit(f"upto_{upper}"))).otherwise(
                F.array(F.lit("all"))
            )
        ).alias("view"),
    )
    return stats.equal_width_histogram(views, "reviews", bins, "view")


def mean_rating_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    quality = ReviewTables(spark, data_dir).quality.select("avg_rating", F.lit("all").alias("view"))
    return stats.equal_width_histogram(quality, "avg_rating", bins, "view").drop("view")


def length_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(ReviewTables(spark, data_dir).features)


def winsorize_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.winsorize_summary(ReviewTables(spark, data_dir).features)


def capped_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.capped_length_summary(ReviewTables(spark, data_dir).features)


def length_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.kernel_density(ReviewTables(spark, data_dir).features)


def rating_bad_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_correlation(ReviewTables(spark, data_dir).quality)


def bad_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.polynomial_trend(spark, ReviewTables(spark, data_dir).quality)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = ReviewTables(spark, data_dir).cleaned
    lengths = cleaned.select("overall", word_count("reviewText").alias("word_len"))
    return stats.approx_length_quantiles(lengths)


def approx_review_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_review_count_summary(ReviewTables(spark, data_dir).cleaned)
