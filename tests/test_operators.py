"""Boundary cases of the operators on small hand-made rows (made up for the tests)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.functions import rnd, word_count
from reviewlake.operators import brands, cleaning, corpus_nmf, features, nmf, quality, terms, topics

REVIEW_SCHEMA = "review_id bigint, asin string, overall double, reviewText string, summary string, verified boolean"


def words(n: int) -> str:
    return " ".join(f"w{i}" for i in range(n))


def test_word_filter_keeps_more_than_twenty_words(spark):
    rows = [
        (1, "a", 5.0, None, "s", True),
        (2, "a", 5.0, "", "s", True),
        (3, "a", 5.0, words(20), "s", True),
        (4, "a", 5.0, words(21), "s", True),
        # No-break spaces and tabs separate words too.
        (5, "a", 5.0, " ".join(["x"] * 20) + "\ty", "s", True),
    ]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    kept = sorted(r.review_id for r in cleaning.clean_reviews(df).collect())
    assert kept == [4, 5]


def test_threshold_and_cap(spark):
    rows = []
    rid = 0
    for asin, n in [("p199", 199), ("p200", 200), ("p500", 500), ("p501", 501)]:
        for _ in range(n):
            rid += 1
            rows.append((rid, asin, 4.0, words(25), "s", True))
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = dict(cleaning.analysis_reviews(df).groupBy("asin").count().collect())
    assert got == {"p200": 200, "p500": 500, "p501": 500}
    # The sample does not depend on partitioning.
    again = cleaning.analysis_reviews(df.repartition(7)).select("review_id")
    assert sorted(r[0] for r in again.collect()) == sorted(
        r[0] for r in cleaning.analysis_reviews(df.coalesce(1)).select("review_id").collect()
    )


def test_texts_of_a_hot_product_do_not_meet_before_the_choice(spark, capsys):
    rows = spark.createDataFrame([], "review_id long, asin string, overall double, reviewText string, summary string, verified boolean")
    cleaning.analysis_reviews(rows).explain("extended")
    joins = [line for line in capsys.readouterr().out.split("Optimized Logical Plan")[0].splitlines() if "Join LeftSemi" in line]
    assert joins and all("review_id" in line for line in joins)


def test_rates_count_null_ratings_in_denominator(spark):
    df = spark.createDataFrame([(1, "p", 1.0, "t", "s", True), (2, "p", 5.0, "t", "s", None),
                                (3, "p", None, "t", "s", False)], REVIEW_SCHEMA)
    row = quality.product_stats(df).collect()[0]
    assert (row.reviews, row.avg_rating, row.bad_review_rate, row.good_review_rate) == (3, 3.0, 0.333, 0.333)


def test_bands_use_rounded_mean_and_labels_unrounded(spark):
    df = spark.createDataFrame([(2.0004,), (2.001,), (3.9996,), (2.999,), (3.0,), (4.0,)], "m double")
    got = df.select(quality.quality_band(rnd("m", 3)).alias("b"), quality.product_label("m").alias("l")).collect()
    assert [r.b for r in got[:3]] == ["bad_product", "mid_product", "good_product"]
    assert [r.l for r in got[2:]] == ["mediocre", "bad", "mediocre", "good"]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,), (2.5,), (3.5,)], "x double")
    got = [tuple(r) for r in df.select(rnd("x", 3), rnd("x", 0)).collect()]
    assert got == [(0.062, 0.0), (0.064, 0.0), (2.5, 2.0), (3.5, 4.0)]


def test_band_baseline_weights_products_equally(spark):
    reviews = [(1, "a", 1.0, "t", "s", True), (2, "a", 5.0, "t", "s", True)]
    reviews += [(10 + i, "b", 5.0, "t", "s", True) for i in range(8)]
    a = spark.createDataFrame(reviews, REVIEW_SCHEMA)
    n = spark.createDataFrame([("a", "mid_product"), ("b", "mid_product")], "asin string, quality_band string")
    got = {r.quality_band: r.band_avg_bad_rate for r in quality.band_baselines(spark, n, a).collect()}
    assert got == {"bad_product": 0.0, "mid_product": 0.25, "good_product": 0.0}


def test_rating_distribution_fallback(spark):
    n = spark.createDataFrame([("x", 2.5, 7), ("y", 3.5, 7), ("z", 0.0, 7)], "asin string, avg_rating double, reviews bigint")
    a = spark.createDataFrame([], REVIEW_SCHEMA)
    got = {r.asin: r.rating_dist for r in quality.product_rating_distribution(n, a).collect()}
    assert got["x"]["2"] == 7 and got["y"]["4"] == 7 and got["z"]["1"] == 7
    assert sum(got["x"].values()) == 7


def test_brand_bad_products(spark):
    rows = [("u1", "Unknown", "bad_product", 1.0)] * 3
    rows += [("x1", "Two", "bad_product", 1.0), ("x2", "Two", "bad_product", 1.0)]
    rows += [("y1", "Three", "bad_product", 1.5), ("y2", "Three", "mid_product", 3.0), ("y3", "Three", "good_product", 4.5)]
    n = spark.createDataFrame(rows, "asin string, brand string, quality_band string, avg_rating double")
    got = [tuple(r) for r in brands.brand_bad_products(n).collect()]
    assert got == [(1, "Three", 3, 1, 3.0, 33.3)]


def test_split_is_exact_per_class(spark):
    rows = [(i, "t", "negative" if i % 5 == 0 else "positive") for i in range(1, 1001)]
    f = spark.createDataFrame(rows, "review_id bigint, text string, sentiment string")
    got = features.stratified_split(f).groupBy("sentiment", "split").count().collect()
    counts = {(r.sentiment, r.split): r["count"] for r in got}
    assert counts == {("negative", "test"): 40, ("negative", "train"): 160, ("positive", "test"): 160,
                      ("positive", "train"): 640}


def test_tokenisers(spark):
    docs = spark.createDataFrame([(1, "Wi-Fi café and the Wi-Fi")], "review_id bigint, text string")
    got = {r.term: r["count"] for r in terms.extract_terms(docs, ["and", "the"]).collect()}
    # Stop words go before bigrams are formed: "café and the wi" gives "café wi".
    assert got == {"wi": 2, "fi": 2, "café": 1, "wi fi": 2, "fi café": 1, "café wi": 1}
    a = spark.createDataFrame([(i, "p", 1.0, "Wi-Fi café dies", "s", True) for i in range(3)], REVIEW_SCHEMA)
    words_ = {r.term for r in terms.product_complaint_terms(a, []).collect()}
    assert words_ == {"wifi", "café", "dies"}


def test_topic_diversity_and_labels(spark):
    lda = spark.createDataFrame([(0, 1, "a", 1.0), (0, 2, "b", 1.0)], "topic_id int, rank int, term string, weight double")
    nmf_t = spark.createDataFrame([(0, 1, "b", 1.0), (1, 1, "c", 1.0)], "topic_id int, rank int, term string, weight double")
    got = {r.model: r.diversity for r in topics.topic_diversity(lda, nmf_t).collect()}
    assert got == {"LDA": 1.0, "NMF": 1.0}
    both = lda.unionByName(nmf_t.withColumn("topic_id", F.lit(0)))
    assert topics.topic_diversity(both, both).collect()[0].diversity == 0.75
    lex = spark.createDataFrame(
        [(1, "topic", 1, "Battery", "battery"), (2, "topic", 2, "Connectivity", "wifi"), (3, "topic", 4, "Software", "firmware"),
         (4, "action", 2, "fix software", "firmware"), (5, "action", 3, "fix wireless", "wifi")],
        "entry_id int, kind string, priority int, label string, keyword string",
    )
    pt = spark.createDataFrame([("p", 0, 1, "wifi signal"), ("p", 1, 1, "firmware")], "asin string, topic_id int, rank int, term string")
    labels = {r.topic_id: r.label for r in topics.label_topics(pt, lex).collect()}
    assert labels == {0: "Likely complaint: Connectivity", 1: "Likely complaint: Software"}
    assert topics.improvement_actions(pt, lex).collect()[0].actions == ["fix software", "fix wireless"]


def test_nmf_loss_never_increases():
    rng = np.random.RandomState(0)
    x = np.abs(rng.rand(30, 20))
    _, h, losses = nmf.factorize(x, 4, max_iter=100, tol=0)
    assert (h >= 0).all()
    assert all(b <= a + 1e-9 for a, b in zip(losses, losses[1:]))


def test_corpus_nmf_is_non_negative_and_monotone(spark):
    rng = np.random.RandomState(1)
    x = np.zeros((60, 15))
    for d in range(60):
        x[d, rng.choice(15, 4, replace=False)] = rng.rand(4)
    rows = [(int(d), int(t), float(x[d, t])) for d, t in zip(*np.nonzero(x))]
    weights = spark.createDataFrame(rows, "review_id bigint, index int, weight double")
    model = corpus_nmf.fit_corpus_nmf(weights, 15, k=3, max_passes=6, tol=0)
    w, h = np.zeros((60, 3)), np.zeros((15, 3))
    for r in model.reviews.collect():
        w[r.review_id] = r.f
    for r in model.terms.collect():
        h[r["index"]] = r.f
    assert (w >= 0).all() and (h >= 0).all()
    assert all(b <= a * (1 + 1e-9) for a, b in zip(model.losses, model.losses[1:]))
    assert model.losses[-1] == pytest.approx(((x - w @ h.T) ** 2).sum())
    assert model.losses[-1] <= nmf.factorize(x, 3, max_iter=6, tol=0)[2][-1]


def test_corpus_nmf_starts_at_the_singular_vectors(spark):
    rng = np.random.RandomState(2)
    x = rng.rand(40, 3) @ np.diag([9.0, 3.0, 1.0]) @ rng.rand(3, 12)
    rows = [(d, t, float(x[d, t])) for d in range(40) for t in range(12)]
    entries = spark.createDataFrame(rows, "review_id bigint, index int, weight double")
    _, expected = nmf.nndsvda(x, 3)
    found = {r["index"]: r.f for r in corpus_nmf.spectral_start(entries, 3, float(x.mean()), seed=1, rounds=8).collect()}
    assert np.allclose([found[t] for t in range(12)], expected.T, atol=1e-6)


def test_least_squares_weights_are_optimal():
    rng = np.random.RandomState(3)
    other = rng.rand(20, 4)
    products, gram = rng.randn(50, 20) @ other, other.T @ other
    w = nmf.least_squares(products, gram)
    slope = w @ gram - products
    assert (w >= 0).all() and slope.min() > -1e-6 and np.abs(slope[w > 0]).max() < 1e-6
    assert (nmf.least_squares(products, np.zeros((4, 4))) == 0).all()


def test_word_count_handles_null(spark):
    df = spark.createDataFrame([(None,), ("  a  b ",)], "t string")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [None, 2]


@pytest.mark.parametrize("n", [1, 3])
def test_cleaning_funnel_counts(spark, n):
    rows = [(i, "p", 3.0, words(22), "s", True) for i in range(n)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    got = dict(cleaning.cleaning_funnel(df).collect())
    assert got == {"word_filter": n, "min_reviews": 0, "cap": 0}


def test_word_threshold_agrees_with_word_count(spark):
    import random

    from reviewlake.functions import more_words_than

    rng = random.Random(7)
    spaces = [" ", "\t", "\n", " ", " ", "　", "\x1c", "\r\n"]
    texts = []
    for _ in range(400):
        n = rng.randint(0, 30)
        parts = [rng.choice(spaces) * rng.randint(0, 2)]
        for _ in range(n):
            parts.append(rng.choice(["a", "ab", "é", "x-y", "😀", "'q'"]))
            parts.append(rng.choice(spaces) * rng.randint(1, 3))
        texts.append(("".join(parts),))
    df = spark.createDataFrame(texts, "t string")
    rows = df.select((word_count("t") > 20).alias("a"), more_words_than("t", 20).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_json_export_keeps_nulls(spark, tmp_path):
    from reviewlake.sources import write_json_documents

    df = spark.createDataFrame([("p1", None, ["a"]), ("p2", "t", [])], "asin string, title string, topics array<string>")
    out = str(tmp_path / "docs")
    write_json_documents(df, out)
    import glob
    import json

    docs = [json.loads(line) for f in glob.glob(out + "/*.json") for line in open(f)]
    assert sorted(d["asin"] for d in docs) == ["p1", "p2"]
    assert all("title" in d for d in docs)


def test_csv_round_trip_keeps_text(spark, tmp_path):
    from reviewlake.sources import read_review_csv, write_review_csv

    # Made-up review text exercising the CSV escapes.
    text = 'He said "great", then\nleft, \\ and a tab\there ,  '
    rows = [(1, "0000000007", 4.0, text, "", True), (2, "B01", None, "plain", None, None)]
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    out = str(tmp_path / "csv")
    write_review_csv(df, out)
    back = sorted(read_review_csv(spark, out).collect(), key=lambda r: r.review_id)
    assert back[0].asin == "0000000007" and back[0].reviewText == text and back[0].summary == ""
    assert back[1].overall is None and back[1].summary is None and back[1].verified is None


def test_terms_are_counted_without_sending_them_to_other_tasks(spark):
    rows = [(1, "good cable good cable"), (2, "the"), (3, "")]
    found = terms.extract_terms(spark.createDataFrame(rows, "review_id bigint, text string"), ["the"])
    counted = {(r.review_id, r.term): r["count"] for r in found.collect()}
    assert counted == {(1, "good"): 2, (1, "cable"): 2, (1, "good cable"): 2, (1, "cable good"): 1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("term#" in line for line in shuffles)


def test_a_task_counts_the_terms_of_one_document_at_a_time(spark):
    rows = [(1, "a", "red cable red cable"), (1, "a", "cable"), (2, "b", None), (3, "b", "the")]
    docs = spark.createDataFrame(rows, "review_id bigint, asin string, text string")
    found = terms.extract_terms(docs, ["the"], also=("asin",))
    counted = {(r.review_id, r.asin, r.term, r.ngram): r["count"] for r in found.collect()}
    assert counted == {(1, "a", "red", 1): 2, (1, "a", "cable", 1): 3, (1, "a", "red cable", 2): 2, (1, "a", "cable red", 2): 1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not any("Aggregate(" in line and "term#" in line for line in plan.splitlines())
