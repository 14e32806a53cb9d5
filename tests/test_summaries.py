"""Curves, topic tables and written findings against plain versions on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from reviewlake.operators import profile, reports, stats, topics
from reviewlake.plans import text_jobs


def test_density_is_a_gaussian_sum(spark):
    lengths = {"bad": [21, 30, 30, 55, 80], "good": [25, 25, 40, 41]}
    rows = [(n, name == "bad") for name, values in lengths.items() for n in values]
    table = spark.createDataFrame(rows, "word_len int, is_bad_review boolean")
    capped: dict[str, list[float]] = {}
    for row in stats.capped_lengths(table).collect():
        capped.setdefault(row.group, []).append(row.capped)
    curve = stats.kernel_density(table, points=11).collect()
    assert len(curve) == 22
    for row in curve:
        values = np.array(capped[row.group], float)
        width = values.std(ddof=1) * len(values) ** -0.2
        assert row.x == pytest.approx(values.min() + row.point * (values.max() - values.min()) / 10)
        plain = np.exp(-0.5 * ((row.x - values) / width) ** 2).sum() / (len(values) * width * math.sqrt(2 * math.pi))
        assert row.density == pytest.approx(plain)


def test_trend_is_the_least_squares_cubic(spark):
    x = np.linspace(1.2, 4.9, 15)
    y = 0.5 - 0.2 * x + 0.01 * x**3 + np.sin(9 * x) / 50
    quality = spark.createDataFrame([*zip(x.tolist(), y.tolist()), (None, 1.0)], "avg_rating double, bad_review_rate double")
    curve = stats.polynomial_trend(spark, quality, points=5).orderBy("point").collect()
    expected = np.polyfit(x, y, 3)
    assert [curve[0][name] for name in ("c3", "c2", "c1", "c0")] == pytest.approx(expected.tolist())
    assert [row.y for row in curve] == pytest.approx(np.polyval(expected, np.linspace(1.2, 4.9, 5)).tolist())
    assert stats.polynomial_trend(spark, quality.limit(3)).count() == 0


TERMS = "topic_id int, rank int, term string, weight double"


def test_topic_catalog_stacks_both_models(spark):
    lda = spark.createDataFrame([(0, 2, "b", 0.1), (0, 1, "a", 0.2), (1, 1, "c", 0.1)], TERMS)
    found = topics.topic_catalog(lda, lda.where("topic_id = 0")).collect()
    assert {(r.model, r.topic_id): r.top_words for r in found} == {("LDA", 0): "a | b", ("LDA", 1): "c", ("NMF", 0): "a | b"}
    assert {r.suggested_label for r in found} == {""}


def test_headline_metrics_count_by_hand(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 5.0), ("b", None), ("b", 4.0)], "asin string, overall double")
    bands = spark.createDataFrame([("bad_product",), ("good_product",), ("good_product",)], "quality_band string")
    diversity = spark.createDataFrame([("LDA", 0.55), ("NMF", 0.7)], "model string, diversity double")
    assert {r.metric: r.value for r in reports.headline_metrics(rows, bands, diversity).collect()} == {
        "reviews": 4, "products": 2, "bad_review_rate": 0.25, "good_review_rate": 0.5,
        "bad_products": 1, "good_products": 2, "lda_diversity": 0.55, "nmf_diversity": 0.7,
    }


def test_nine_findings_hold_their_numbers(spark):
    def one(schema: str, *rows):
        return spark.createDataFrame(list(rows), schema)

    reviews = one("is_bad_review boolean, word_len int, verified boolean", (True, 60, True), (False, 40, True), (False, 40, False))
    found = reports.insight_summary(
        one("bad_rate double, good_rate double", (0.25, 0.5)),
        one("quality_band string, n_products long", ("good_product", 3), ("bad_product", 1)),
        one("rank int, brand string, avg_bad_rate double, total_reviews long", (1, "Acme", 0.4, 900), (2, "Bo", 0.1, 300)),
        one("model string, diversity double", ("LDA", 0.5), ("NMF", 0.75)),
        profile.feature_summary_by_bad_flag(reviews).withColumnRenamed("avg_word_len", "mean"),
        one("rating_gap double, bad_rate_gap_points double, word_len_gap double", (0.2, -5.0, -50.0)),
        one("products long, correlation double", (7, -0.9)),
        one("topic_id int, percentage double, is_most boolean", (1, 60.0, True), (0, 40.0, False)),
        one(TERMS, (1, 2, "b", 0.1), (1, 1, "a", 0.2)),
        one("n long", (4,)),
    )
    assert [r.text for r in found.orderBy("finding").collect()] == [
        "25.00% of reviews are bad (<= 2 stars) and 50.00% good (>= 4 stars)",
        "Products per quality band: bad_product: 1, good_product: 3",
        "Acme has the highest average bad-review rate (0.400 over 900 reviews)",
        "Topic diversity: LDA 0.500, NMF 0.750",
        "Bad reviews are 1.50 times as long as other reviews",
        "Verified reviews differ by +0.200 stars, -5.00 points of bad rate and -50.00 words",
        "Mean rating and bad-review rate correlate at -0.9000 over 7 products",
        "Topic 1 holds 60.0% of complaints: a, b",
        "4 of the ranked brands have at least 500 reviews",
    ]


def test_product_topics_start_from_stored_terms(spark):
    t = text_jobs.TextTables(spark, "unused")
    t.english = ["the"]
    # Complaints made up for the test.
    rows = [(i, "a", 1.0, "the broken cable" if i % 2 else "broken plug") for i in range(6)] + [(9, "b", 1.0, "broken cable")]
    t.analysed = spark.createDataFrame(rows, "review_id bigint, asin string, overall double, reviewText string").repartition(3)
    found = t.product_topics
    assert {(r.asin, r.term) for r in found.collect()} == {("a", w) for w in ("broken", "cable", "plug", "broken cable", "broken plug")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" not in plan and "LocalRelation" not in plan
