"""Dashboard tables are published together or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.operators import brands
from reviewlake.plans import cleaning_jobs, dashboard_jobs, publish_jobs
from reviewlake.sources.publishing import CheckFailed, Release, has_same, has_unique


def test_a_failed_check_leaves_the_last_tables_in_use(spark, tmp_path):
    folder = str(tmp_path / "tables")
    assert sources.published(spark, folder) == {}

    def run(first, second):
        release = Release(spark, folder)
        a = release.write("a", spark.createDataFrame(first, "asin string, n int"))
        release.write("b", a.where("false").unionByName(spark.createDataFrame(second, "asin string, n int")))
        release.write("c", a.agg(F.sum("n").alias("total")))
        return release.publish("asin", {"twice": has_unique("b", "asin"), "others": has_same("a", "b", "asin")})

    counts = {r.table_name: (r.rows, r.products) for r in run([("x", 1), ("y", 2)], [("y", 1), ("x", 2)]).collect()}
    assert counts == {"a": (2, 2), "b": (2, 2), "c": (1, None)}
    for first, second, broken in [([("x", 5)], [("x", 1), ("x", 2)], "twice"), ([("x", 5)], [("z", 1)], "others"), ([("x", 5), ("y", 1)], [("x", 1)], "others")]:
        with pytest.raises(CheckFailed, match=broken):
            run(first, second)
        assert sources.published(spark, folder)["c"].first().total == 3
    run([("x", 7)], [("x", 7)])
    assert {name: df.count() for name, df in sources.published(spark, folder).items()} == {"a": 1, "b": 1, "c": 1}
    assert sources.published(spark, folder)["c"].first().total == 7


def test_dashboard_tables_hold_the_rows_of_their_jobs(spark, sf001, tmp_path):
    folder = str(tmp_path / "dashboard")
    counts = {r.table_name: r for r in publish_jobs.publish_dashboard_tables(spark, sf001, folder).collect()}
    tables = sources.published(spark, folder)
    assert set(counts) == set(tables) and len(tables) == 7
    jobs = {
        "analysis_reviews": cleaning_jobs.build_analysis_reviews, "product_metadata": cleaning_jobs.build_product_metadata,
        "product_quality": cleaning_jobs.product_quality_table, "product_scorecards": dashboard_jobs.product_scorecards,
        "band_baselines": cleaning_jobs.band_baselines, "global_insights": dashboard_jobs.global_insights,
    }
    for name, job in jobs.items():
        expected = job(spark, sf001)
        assert sorted(map(str, tables[name].select(*expected.columns).collect())) == sorted(map(str, expected.collect())), name
        assert counts[name].rows == expected.count()
    assert counts["product_reports"].rows == counts["product_metadata"].products > 0
    assert counts["band_baselines"].products is None


def test_too_few_reviews_publish_empty_tables(spark, sf001, tmp_path):
    few = tmp_path / "few"
    for name in ("raw_reviews", "product_meta", "stop_words", "complaint_lexicon"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(150).write.parquet(str(few / f"{name}.parquet"))
    counts = {r.table_name: r.rows for r in publish_jobs.publish_dashboard_tables(spark, str(few), str(tmp_path / "out")).collect()}
    assert counts.pop("band_baselines") > 0 and counts.pop("global_insights") > 0
    assert set(counts.values()) == {0}


def test_a_brand_called_all_lists_its_products_once(spark):
    rows = [("p", "t", "ALL", 1.0, True, "negative", 30), ("q", "t", "Bo", 5.0, True, "positive", 30)]
    enriched = spark.createDataFrame(rows, "asin string, title string, brand string, overall double, verified boolean, sentiment string, word_len int")
    assert sorted((r.scope, r.asin) for r in brands.negative_leaderboard(enriched).collect()) == [("ALL", "p"), ("ALL", "q"), ("Bo", "q")]
