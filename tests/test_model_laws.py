"""Laws the fitted models must satisfy on the stored tables (sf0.01)."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.plans import text_jobs


def _categories_hit(spark, data_dir, topic_terms) -> int:
    lex = sources.read_lexicon(spark, data_dir).where(F.col("kind") == "topic")
    words = topic_terms.select(F.explode(F.split("term", " ")).alias("keyword")).distinct()
    return lex.join(words, "keyword").select("label").distinct().count()


def test_topic_models_cover_complaint_categories(spark, sf001):
    t = text_jobs.TextTables(spark, sf001)
    for table in (t.lda_terms, t.nmf_terms):
        rows = table.collect()
        assert all(r.weight >= 0 for r in rows)
        for topic in {r.topic_id for r in rows}:
            ws = [r.weight for r in sorted((r for r in rows if r.topic_id == topic), key=lambda r: r.rank)]
            assert ws == sorted(ws, reverse=True)
        assert _categories_hit(spark, sf001, table) >= 4
    losses = t.nmf_model.losses
    assert all(b <= a * (1 + 1e-9) for a, b in zip(losses, losses[1:]))


def _rank_ok(values, v, q, tol=0.01):
    """Some rank k of value v lies within tol * n of the exact rank ceil(q n)."""
    import math

    n = len(values)
    r = sum(1 for x in values if x <= v)
    s = sum(1 for x in values if x < v)
    target = math.ceil(q * n)
    return v in values and any(abs(k - target) <= tol * n for k in range(s + 1, r + 1))


def test_approximate_profiles_within_bounds(spark, sf001):
    from reviewlake.functions import word_count
    from reviewlake.plans import stats_jobs
    from reviewlake.plans.tables import ReviewTables

    t = ReviewTables(spark, sf001)
    lengths = t.cleaned.select("overall", word_count("reviewText").alias("w")).toPandas()
    for r in stats_jobs.approx_length_quantiles(spark, sf001).collect():
        group = lengths[lengths["overall"] == r.overall]["w"].tolist()
        assert r.n == len(group)
        assert _rank_ok(group, r.value, r.q)
    counts = [r.reviews for r in t.cleaned.groupBy("asin").count().withColumnRenamed("count", "reviews").collect()]
    row = stats_jobs.approx_review_count_summary(spark, sf001).collect()[0]
    assert row.reviews == sum(counts)
    assert abs(row.products - len(counts)) <= 0.05 * len(counts)
    for q, v in ((0.5, row.p50), (0.75, row.p75), (0.99, row.p99)):
        assert _rank_ok(counts, v, q)


def test_product_topics_and_prevalence(spark, sf001):
    t = text_jobs.TextTables(spark, sf001)
    topics_ = t.product_topics.toPandas()
    bad = (
        t.analysed.where(F.col("overall") <= 2).groupBy("asin").count().toPandas().set_index("asin")["count"].to_dict()
    )
    for asin, rows in topics_.groupby("asin"):
        n = bad[asin]
        assert n >= 5
        assert rows["topic_id"].nunique() == min(4, max(1, n // 5))
        for _, topic in rows.groupby("topic_id"):
            assert topic["term"].is_unique and len(topic) <= 8
    prevalence = text_jobs.dominant_topic_prevalence(spark, sf001).toPandas()
    assert len(prevalence) == 12
    assert prevalence["reviews"].sum() == t.corpus.count()
    assert abs(prevalence["percentage"].sum() - 100.0) < 1e-6
    assert prevalence["is_most"].sum() == 1 and prevalence["is_least"].sum() == 1
