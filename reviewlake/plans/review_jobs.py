"""Jobs over per-review features: profiles, samples and the split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import features, profile
from reviewlake.plans.tables import ReviewTables


def review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTables(spark, data_dir).features


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return features.enrich_reviews(t.features, t.metadata)


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sentiment_share(ReviewTables(spark, data_dir).features)


def review_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_rates(ReviewTables(spark, data_dir).features)


def feature_summary_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_summary_by_sentiment(ReviewTables(spark, data_dir).features)


def feature_summary_by_bad_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.feature_summary_by_bad_flag(ReviewTables(spark, data_dir).features)


def verified_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.verified_summary(ReviewTables(spark, data_dir).features)


def verified_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.verified_gap(ReviewTables(spark, data_dir).features)


def rating_share_by_verified(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_share_by_verified(ReviewTables(spark, data_dir).features)


def complaint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReviewTables(spark, data_dir).corpus


def sample_reviews(spark: SparkSession, data_dir: str, n: int = 50_000, purpose: str = "topics") -> DataFrame:
    """Repeatable exact-size sample of analysed reviews."""
    f = ReviewTables(spark, data_dir).features.select("review_id", "asin", "overall", "text")
    return features.sample_rows(f, n, purpose)


def sentiment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.stratified_split(ReviewTables(spark, data_dir).features)
