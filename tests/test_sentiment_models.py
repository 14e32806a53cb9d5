"""The support vector solver, kept models on all reviews, tuning and evaluation tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import AccumulatorParam

from reviewlake.operators import embeddings, features, terms
from reviewlake.operators.vectors import with_vectors


def test_folds_hold_every_class_evenly(spark):
    rows = spark.createDataFrame([(i, "positive" if i % 10 else "negative") for i in range(101)], "review_id long, sentiment string")
    sizes = {(r.sentiment, r.fold): r["count"] for r in features.with_folds(rows).groupBy("sentiment", "fold").count().collect()}
    assert sorted(sizes.values()) == [3, 4, 4, 30, 30, 30]


PREDICTIONS = [(1, "negative", "negative"), (2, "negative", "positive"), (3, "positive", "positive"), (4, "positive", "positive"), (5, "neutral", "positive")]


def test_planted_clusters_are_found_for_each_encoder(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(240):
        dims, model = (6, "new") if i % 2 else (4, "old")
        centre = np.eye(dims)[i // 2 % 3] * 5
        rows.append((i, f"text {i}", model, [float(x) for x in centre + rng.normal(size=dims) * 0.1]))
    rows += [(900, "odd", "new", [1.0]), (901, "odd", "new", None)]
    vectors = spark.createDataFrame(rows, "review_id long, text string, model string, embedding array<float>")
    usable = embeddings.usable_vectors(vectors)
    assert usable.count() == 240
    assigned = embeddings.cluster_topics(usable.join(vectors.select("review_id", "text"), "review_id"), k=3, min_topic_size=20)
    topics: dict[tuple, set] = {}
    for row in assigned.collect():
        topics.setdefault((row.review_id % 2, row.review_id // 2 % 3), set()).add(row.topic_id)
    assert all(len(found) == 1 for found in topics.values()) and len(set.union(*topics.values())) == 6


def test_long_documents_get_unit_vectors(spark):
    rows = spark.range(30_000).selectExpr("0L as review_id", "id as index", "2.0 as value")
    docs = spark.createDataFrame([(0,), (1,)], "review_id long")
    found = {r.review_id: r.features for r in with_vectors(docs, rows, 30_000, unit_length=True).collect()}
    assert np.allclose(found[0].values, 30_000**-0.5) and len(found[0].values) == 30_000 and not len(found[1].values)


class Largest(AccumulatorParam):
    def zero(self, value):
        return value

    def addInPlace(self, a, b):
        return max(a, b)
