"""Dashboard jobs: risk, scorecards, brands, browsing and the request log."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewlake.functions import utc_day
from reviewlake.operators import brands, dashboard, fair_ratings, features, history, quality, risk
from reviewlake.plans.tables import ReviewTables
from reviewlake.session import output_folder


class DashboardTables(ReviewTables):
    """Adds per-product bad rates, band baselines and scorecards."""

    keep_analysed = True

    @cached_property
    def bad_rates(self) -> DataFrame:
        return quality.product_bad_rate(self.normalized, self.analysed)

    @cached_property
    def baselines(self) -> DataFrame:
        return quality.band_baselines(self.spark, self.normalized, self.analysed)

    @cached_property
    def scorecards(self) -> DataFrame:
        return risk.product_scorecards(self.normalized, self.bad_rates, self.baselines)


def relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DashboardTables(spark, data_dir)
    return risk.relative_risk(t.normalized, t.bad_rates, t.baselines)


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DashboardTables(spark, data_dir)
    return risk.risk_score(t.normalized, t.bad_rates)


def purchase_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.purchase_advice(ReviewTables(spark, data_dir).normalized)


def product_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return DashboardTables(spark, data_dir).scorecards


def compare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DashboardTables(spark, data_dir)
    return risk.compare_products(t.requests, t.scorecards)


def brand_bad_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return brands.brand_bad_products(ReviewTables(spark, data_dir).normalized)


def brand_bad_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return brands.brand_bad_reviews(ReviewTables(spark, data_dir).quality)


def brand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return brands.brand_profile(brands.brand_bad_reviews(ReviewTables(spark, data_dir).quality))


def brand_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return brands.brand_facets(ReviewTables(spark, data_dir).quality)


def negative_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return brands.negative_leaderboard(features.enrich_reviews(t.features, t.metadata))


def sentiment_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return brands.sentiment_leaderboard(features.enrich_reviews(t.features, t.metadata))


def brand_verified_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return brands.brand_verified_gap(features.enrich_reviews(t.features, t.metadata))


def browse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.browse_products(ReviewTables(spark, data_dir).quality)


def search_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = DashboardTables(spark, data_dir)
    return dashboard.search_products(t.requests, t.normalized, t.bad_rates)


def lookup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return dashboard.lookup_products(t.requests, t.normalized)


def global_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReviewTables(spark, data_dir)
    return dashboard.global_insights(t.normalized, brands.brand_bad_products(t.normalized))


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and reviews behind every combination that the dashboard's filters offer."""
    t = DashboardTables(spark, data_dir)
    return brands.facet_counts(features.review_features(t.analysed), t.quality)


def quality_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day on which each busy product's share of bad reviews changed most."""
    reviews = ReviewTables(spark, data_dir).dated
    return history.quality_shifts(reviews.select("asin", "overall", utc_day("unixReviewTime").alias("day")))


def backtest_risk_levels(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whether risk levels foretell complaints: levels from older reviews against the rate of bad newer ones.

    Writes each product's level and both rates to ``output`` first.
    """
    t = ReviewTables(spark, data_dir)
    levels = history.risk_levels_of_halves(t.keep(history.halves(t.dated)))
    path = output or output_folder(spark, "risk_backtest")
    levels.write.parquet(path)
    return history.backtest(spark.read.schema(levels.schema).parquet(path))


def adjusted_product_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Ratings of all products with each reviewer's habit taken out; the reviewers' leniencies are written to ``output``."""
    reviews = ReviewTables(spark, data_dir).dated.select("asin", "reviewerID", "overall")
    products, reviewers = fair_ratings.adjusted_ratings(reviews)
    reviewers.write.parquet(output or output_folder(spark, "reviewer-leniency"))
    return products
