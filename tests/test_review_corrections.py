"""Edge cases of search, histograms, reports, readers and kept models on hand-made rows."""

from __future__ import annotations

import gzip
import json

import pytest

from reviewlake import sources
from reviewlake.functions import with_record_ids
from reviewlake.operators import brands, embeddings, reports, stats, topics
from reviewlake.plans.text_jobs import TextTables
from reviewlake.session import latest_version, new_version, output_folder
from tests.test_operators import words


def test_histogram_values_follow_the_edges(spark):
    values = spark.createDataFrame([("v", float(x)) for x in range(1, 137)], "view string, x double")
    rows = {r.bin: r for r in stats.equal_width_histogram(values, "x", 100).collect()}
    for row in rows.values():
        inside = [x for x in range(1, 137) if row.lower <= x < row.upper or (row.bin == 100 and x == 136)]
        assert row.products == len(inside)


def test_report_labels_stay_with_their_topics(spark):
    cards = spark.createDataFrame(
        [("p", "t", "b", 1.0, 5, "bad_product", 1.0, 1.0, "x", "r", 1, "l", "a")],
        "asin string, title string, brand string, avg_rating double, reviews long, quality_band string, bad_rate_pct double,"
        "band_avg_pct double, vs_avg string, risk_label string, risk_score int, risk_level string, recommendation string",
    )
    topic_rows = spark.createDataFrame([("p", 0, 1, "odd"), ("p", 1, 1, "battery")], "asin string, topic_id int, rank int, term string")
    labels = spark.createDataFrame([("p", 0, None), ("p", 1, "Battery")], "asin string, topic_id int, label string")
    stars = spark.createDataFrame([("p", {"1": 5})], "asin string, rating_dist map<string,long>")
    actions = spark.createDataFrame([("p", ["do"])], "asin string, actions array<string>")
    terms = spark.createDataFrame([], "asin string, rank int, term string")
    row = reports.product_reports(cards, stars, topic_rows, labels, actions, terms).first()
    assert row.topics == [["odd"], ["battery"]]
    assert row.topic_labels == [None, "Battery"]


def test_dump_ids_depend_on_records_alone(spark, tmp_path):
    records = [{"asin": "a", "reviewText": words(3), "overall": 5.0}] * 2 + [{"asin": "a", "reviewText": ""}, {"asin": "a"}]
    ids = []
    for order in (records, records[::-1]):
        path = tmp_path / f"dump-{len(ids)}.json.gz"
        path.write_bytes(gzip.compress("\n".join(map(json.dumps, order)).encode()))
        ids.append(sorted(r.review_id for r in sources.files.read_review_json(spark, str(path)).collect()))
    assert ids[0] == ids[1] and len(set(ids[0])) == 4
    nested = spark.createDataFrame([((None, "x"),), (("x", None),), ((None, "x"),)], "s struct<a:string,b:string>")
    assert sorted(r.copies for r in with_record_ids(nested).collect()) == [1, 2, 2]


def test_malformed_catalog_lines_fail(spark, tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text('{"asin": "a"}\n{"asin": \n')
    with pytest.raises(Exception, match="(?i)malformed"):
        sources.files.read_catalog_json(spark, str(path)).collect()


def test_vectors_of_any_usual_length_count(spark):
    rows = [(i, "m", [1.0, float(i), 2.0]) for i in range(5)] + [(9, "m", [1.0]), (10, "m", None)]
    vectors = spark.createDataFrame(rows, "review_id long, model string, embedding array<float>")
    assert sorted(r.review_id for r in embeddings.usable_vectors(vectors).collect()) == [0, 1, 2, 3, 4]


def test_kept_topic_model_is_loaded_not_fitted(spark, sf001, monkeypatch):
    first = TextTables(spark, sf001)
    first.fit_lda()
    expected = {r.review_id: r.topic_id for r in first.assigned_topics.collect()}
    monkeypatch.setattr(topics, "fit_lda", lambda *a, **k: pytest.fail("fitted again"))
    later = TextTables(spark, sf001)
    assert {r.review_id: r.topic_id for r in later.assigned_topics.collect()} == expected


def test_only_complete_versions_are_used(spark):
    folder = output_folder(spark, "versions")
    assert latest_version(spark, folder, "end") is None
    whole, broken = new_version(folder), new_version(folder)
    spark.range(1).write.parquet(f"{whole}/end")
    spark.range(1).write.parquet(f"{broken}/start")
    assert latest_version(spark, folder, "end").endswith(whole.rsplit("/", 1)[1])


def test_topic_examples_skip_repeated_texts(spark):
    assigned = spark.createDataFrame([(1, 0, 0.5), (2, 0, 0.9), (3, 0, 0.9), (4, 1, 0.4)], "review_id long, topic_id int, weight double")
    texts = spark.createDataFrame([(1, "a", "x"), (2, "a", "same"), (3, "b", "same"), (4, "b", "y")], "review_id long, asin string, text string")
    got = sorted((r.topic_id, r.rank, r.review_id) for r in topics.topic_examples(assigned, texts, 5).collect())
    assert got == [(0, 1, 2), (0, 2, 1), (1, 1, 4)]
    bands = spark.createDataFrame([(1, "good"), (2, "good"), (4, "bad")], "review_id long, quality_band string")
    spread = {(r.quality_band, r.topic_id): r.share for r in topics.topic_prevalence_by_band(assigned, bands, 2).collect()}
    assert spread == {("good", 0): 1.0, ("good", 1): 0.0, ("bad", 0): 0.0, ("bad", 1): 1.0}


def test_facets_filter_exactly(spark):
    rows = spark.createDataFrame([("a", "negative"), ("A", "negative"), ("a", "positive")], "brand string, sentiment string")
    assert brands.filter_facets(rows, brand="a", sentiment="negative").count() == 1
    assert brands.filter_facets(rows).count() == 3
