"""Jobs of the cleaning stage and the product tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake import sources
from reviewlake.functions import with_record_ids
from reviewlake.operators import cleaning, quality
from reviewlake.plans.tables import ReviewTables
from reviewlake.session import output_folder


def load_review_dump(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the cleaned review table C as Parquet and return it as read back.

    Without ``output`` the table goes to a fresh folder in the shared
    checkpoint folder.
    """
    return _written(spark, ReviewTables(spark, data_dir).cleaned, output, "cleaned_reviews")


def build_analysis_reviews(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write analysis table A: products with >= 200 cleaned reviews, at most 500 each."""
    return _written(spark, ReviewTables(spark, data_dir).analysed, output, "analysis_reviews")


def build_product_metadata(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write product metadata M: deduplicated catalog joined to analysed means and counts."""
    return _written(spark, ReviewTables(spark, data_dir).metadata, output, "product_metadata")


def _written(spark: SparkSession, df: DataFrame, output: str | None, name: str) -> DataFrame:
    path = output or output_folder(spark, name)
    sources.write_table(df, path)
    return spark.read.parquet(path)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(ReviewTables(spark, data_dir).cleaned)


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reviews_per_product(ReviewTables(spark, data_dir).cleaned)


def product_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_mix(ReviewTables(spark, data_dir).metadata)


def label_threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.label_threshold_sensitivity(ReviewTables(spark, data_dir).cleaned)


def product_quality_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the quality table P (report order) and return it as read back."""
    table = ReviewTables(spark, data_dir).quality
    written = _written(spark, table, output, "product_quality")
    return quality.order_quality_table(written)


def normalized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTables(spark, data_dir).normalized


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.band_counts(ReviewTables(spark, data_dir).quality)


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.catalog_kpis(ReviewTables(spark, data_dir).normalized)


def worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.worst_products(ReviewTables(spark, data_dir).quality)


def best_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.best_products(ReviewTables(spark, data_dir).quality)


def highest_bad_rate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.highest_bad_rate(ReviewTables(spark, data_dir).quality)


def product_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return quality.product_bad_rate(t.normalized, t.analysed)


def band_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return quality.band_baselines(spark, t.normalized, t.analysed)


def product_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return quality.product_rating_distribution(t.normalized, t.analysed)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rating_distribution(ReviewTables(spark, data_dir).analysed)


def identify_dump_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable id for every line of a dump without ids, and how often its record occurs."""
    raw = ReviewTables(spark, data_dir).raw
    named = with_record_ids(raw, ignore=("review_id", "src_file", "landed_at"))
    return named.select("review_id", "dump_id", "copies")
