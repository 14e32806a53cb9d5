"""Rebuilding and publishing everything that the review dashboard serves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import brands, dashboard
from reviewlake.plans.report_jobs import ReportTables, build_reports
from reviewlake.session import shared_folder
from reviewlake.sources.publishing import Release, has_same, has_unique

PRODUCT_TABLES = ["product_metadata", "product_quality", "product_scorecards", "product_reports"]


def dashboard_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the dashboard tables of a data folder are published by default."""
    return shared_folder(spark, "dashboard", data_dir)


def publish_dashboard_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Build the seven dashboard tables from one state of the dump, check them and publish them together.

    Each table is built from those written before it in the same run. If a
    check fails the job fails, and readers of ``sources.published`` keep the
    tables of the last good run. Returns the rows and products of each table.
    """
    release = Release(spark, output or dashboard_folder(spark, data_dir))
    t = ReportTables(spark, data_dir)
    t.analysed = release.write("analysis_reviews", t.analysed)
    t.metadata = release.write("product_metadata", t.metadata)
    t.quality = release.write("product_quality", t.quality)
    t.baselines = release.write("band_baselines", t.baselines)
    t.scorecards = release.write("product_scorecards", t.scorecards)
    release.write("product_reports", build_reports(t))
    release.write("global_insights", dashboard.global_insights(t.normalized, brands.brand_bad_products(t.normalized)))

    checks = {f"a product twice in {name}": has_unique(name, "asin") for name in PRODUCT_TABLES}
    for name in ("product_scorecards", "product_reports"):
        checks[f"other products in {name} than in product_metadata"] = has_same("product_metadata", name, "asin")
    return release.publish("asin", checks)
