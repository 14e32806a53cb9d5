"""Sharding, mixing, neighbours and the learnt operators on small rows."""

from __future__ import annotations

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import balanced_shards, fair_mix, language_id, site_quality, vector_graph
from tests.llm.conftest import SCHEMA, prose


def test_shards_are_even_and_keep_links_together(spark, odd_docs, no_docs):
    rows = [(i, f"pair {i // 2}") for i in range(160)] + [(i, "hot") for i in range(160, 260)] + [(i, None) for i in range(260, 330)]
    got = balanced_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, link string"), 8).collect()
    assert sorted(r.doc_id for r in got) == list(range(330))
    slots = collections.defaultdict(list)
    where = collections.defaultdict(set)
    for row in got:
        slots[row.shard].append(row.slot)
        where[row.link].add(row.shard)
    assert {len(s) for s in slots.values()} <= {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(where[f"pair {k}"]) > 1 for k in range(80)) <= 8
    odd = balanced_shards.shard_documents(odd_docs.select("doc_id", F.md5("text").alias("link")), 4)
    assert odd.count() == odd_docs.count()
    assert balanced_shards.shard_documents(no_docs.select("doc_id", F.md5("text").alias("link"))).count() == 0


def test_links_larger_than_a_shard_take_as_few_shards_as_they_can(spark):
    # A third of all rows in one link, a link of most of a shard, and no row without a neighbour.
    link = F.expr("CASE WHEN id < 1600 THEN 'third' WHEN id < 1850 THEN 'wide' ELSE concat('pair ', id div 2) END")
    placed = balanced_shards.shard_documents(spark.range(4800).select("id", link.alias("link"))).checkpoint()
    assert {r["count"] for r in placed.groupBy("shard").count().collect()} == {300}
    shards = {r.link: r.n for r in placed.groupBy("link").agg(F.count_distinct("shard").alias("n")).collect()}
    assert (shards["third"], shards["wide"]) == (6, 1)


def test_sharding_keeps_columns_with_its_own_names(spark):
    names = ["mixed", "one", "rank", "before", "by_link", "large", "spans", "given", "n", "members", "counts"]
    rows = spark.range(60).select(
        "id", F.concat(F.lit("pair "), F.expr("id div 2")).alias("link"), F.lit("old").alias("shard"),
        *[F.concat(F.lit(f"{name} "), "id").alias(name) for name in names],
    )
    got = balanced_shards.shard_documents(rows, 4)
    assert got.columns == ["id", "link", *names, "shard", "slot"]
    placed = got.collect()
    assert sorted(r.id for r in placed) == list(range(60))
    assert all(r[name] == f"{name} {r.id}" for r in placed for name in names)
    assert sorted((r.shard, r.slot) for r in placed) == [(shard, slot) for shard in range(4) for slot in range(15)]


def test_quotas_fill_a_shard_to_its_last_place():
    wanted = {(0, 3): 5, (1, 3): 5, (2, 3): 5, (3, 0): 1}
    admitted = balanced_shards.quotas(wanted, [0, 0, 0, 7])
    assert sum(admitted[a * 4 + 3] for a in range(4)) == 7 + 1
    assert all(admitted[a * 4 + b] <= wanted.get((a, b), 0) for a in range(4) for b in range(4))


def test_targets_share_out_what_capped_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 500), (None, 90), ("z", 0)], "source string, source_size long")
    got = {r.source: r.target for r in fair_mix.source_targets(sizes).collect()}
    # Weights in order: a 5, b 2, c 1, z 5, null 2. Only a (30) and null (270) reach three times their size.
    assert got["a"] == 30 and got["z"] == 0 and got[None] == 270
    assert got["b"] == pytest.approx(1300 * 2 / 3) and got["c"] == pytest.approx(1300 / 3)


def test_mix_takes_near_the_targets(spark, odd_docs, no_docs):
    rows = [(i, " ".join(prose(i, 5 + i % 9)), None, ["a", "b", "c", None][min(i % 6, 3)], 0) for i in range(1200)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = fair_mix.mix(docs).collect()
    taken = collections.Counter()
    target = {}
    for row in got:
        assert 0 <= row.copies <= 3
        taken[row.source_size] += row.copies * row.size
        target[row.source_size] = row.target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(got) == sorted(fair_mix.mix(docs.repartition(7)).collect())
    mixed = fair_mix.mixed_documents(docs.withColumn("Copies", F.lit(1)))
    assert mixed.columns == [*docs.columns, "Copies"]
    assert mixed.count() == sum(row.copies for row in got)
    queue = {}
    for row in got:
        queue[row.doc_id] = [row.finish + turn * row.source_size / row.target for turn in range(row.copies)]
    times = [queue[row.doc_id].pop(0) for row in mixed.collect()]
    assert times == pytest.approx(sorted(times)) and not any(queue.values())
    assert fair_mix.mix(odd_docs).count() == odd_docs.count()
    assert fair_mix.mix(no_docs).count() == 0


def test_neighbours_match_all_products(spark):
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))).astype(np.float32)
    points[200:500] = points[200]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    bad = [(9000, None), (9020, [0.0] * 12), (9040, [float("nan")] * 12), (9060, [1.0, None]), (None, [1.0] * 12), (9080, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    got = vector_graph.nearest_vectors(table, table.where("vec_id % 20 == 0"), 10).collect()
    found = collections.defaultdict(list)
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found[row.query_id].append(row.vec_id)
        assert row.score == pytest.approx(float(points[row.query_id].astype(float) @ points[row.vec_id].astype(float)))
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for query, ids in found.items():
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        assert len(ids) == 10 and query not in ids
        hits += len(set(best.tolist()) & set(ids))
    assert hits >= 0.95 * 10 * len(found)
    assert vector_graph.nearest_vectors(table.limit(0), table.limit(0)).count() == 0


def test_one_very_long_vector_does_not_hide_the_others(spark):
    points = np.random.default_rng(5).normal(size=(1500, 12)).astype(np.float32)
    points[7] *= 100_000
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<float>")
    found = collections.defaultdict(set)
    for row in vector_graph.nearest_vectors(table, table.where("vec_id % 20 == 0"), 10).collect():
        found[row.query_id].add(row.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = points.astype(float) @ points[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & found[query])
    assert hits >= 0.95 * 10 * 75


def test_network_gradients_match_differences():
    rng = np.random.default_rng(1)
    weights = {name: value.astype(np.float64) for name, value in language_id.new_weights(3, rng).items()}
    codes, languages = rng.integers(0, 256, (5, 4)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss() -> float:
        return -np.log(language_id.label(weights, codes)[0][np.arange(5), :, languages]).mean()

    for name, slope in language_id.gradients(weights, codes, languages).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        middle = weights[name][at]
        weights[name][at] = middle + 1e-5
        above = loss()
        weights[name][at] = middle - 1e-5
        below = loss()
        weights[name][at] = middle
        assert slope[at] == pytest.approx((above - below) / 2e-5, rel=1e-3)


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    alphabets = {"x": "abcdefgh", "y": "efghijkl", "z": "äöüßabno"}
    rows = [(i, " ".join(prose(i, 40, alphabets[k])), k, None, 0) for i, k in enumerate("xyz" * 60)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("held_out", F.col("doc_id") % 5 == 0)
    got = docs.join(language_id.predict_languages(docs).drop("held_out"), "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.9
    odd = language_id.predict_languages(odd_docs.withColumn("held_out", F.lit(False))).collect()
    assert len(odd) == odd_docs.count()
    signs = spark.createDataFrame([(1, "½ ² Ⅷ 12 !?", "x", None, 0)], SCHEMA).withColumn("held_out", F.lit(True))
    assert language_id.predict_languages(docs.unionByName(signs)).where("doc_id = 1").select("lang_pred").distinct().count() == 2
    assert {r.lang_pred for r in odd if r.doc_id in (30, 33, 36, 51)} == {"und"}
    assert all(0 <= r.score <= 1 for r in odd)
    assert language_id.predict_languages(no_docs.withColumn("held_out", F.lit(False))).count() == 0


def test_toxic_and_poor_documents_go(spark, odd_docs, no_docs):
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 80)
        quality, toxic = int(i % 7 != 0), int(i % 10 == 3)
        if not quality:
            words = [w.upper() + "!!" for w in words[:10]] * 8
        elif toxic:
            words[i % 80] = "vilest"
        rows.append((i, " ".join(words), "en", f"host{i % 4}", 0))
        labels.append((i, quality, toxic if quality else 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame(labels[:400], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in site_quality.judge_documents(docs, known, ["source", "lang"]).collect()}
    unseen = labels[400:]
    right = [got[i].kept == bool(quality and not toxic) for i, quality, toxic in unseen]
    assert np.mean(right) > 0.97
    odd = site_quality.judge_documents(odd_docs, known, ["source", "lang"])
    assert odd.count() == odd_docs.count()
    blank = site_quality.judge_documents(odd_docs, known.limit(0), ["source", "lang"]).collect()
    assert all(r.kept for r in blank)
    assert site_quality.judge_documents(no_docs, known, ["source", "lang"]).count() == 0


def test_sparse_sites_shrink_towards_the_whole(spark):
    rows = [(i, "good", 3.0) for i in range(200)] + [(i, "bad", -3.0) for i in range(200, 400)] + [(400, "new", -3.0)]
    scored = spark.createDataFrame(rows, "doc_id long, source string, quality double")
    posterior, overall = site_quality.site_posteriors(scored, ["source"], "quality")
    found = {r.source: r.posterior for r in posterior.collect()}
    assert found["bad"] < found["new"] < overall < found["good"]


def test_site_posteriors_agree_with_plain_sums(spark):
    """Posteriors with and without a document's own evidence, against loops over small sites of two levels."""
    rng = np.random.default_rng(11)
    rows = [(i, f"host {i % 5}" if i % 6 else None, f"path {i % 3}", float(rng.normal(i % 5 - 2, 1))) for i in range(70)]
    rows.append((70, "lonely", "path 0", 4.0))
    scored = spark.createDataFrame(rows, "doc_id long, source string, lang string, quality double")
    sites, overall = site_quality.site_posteriors(scored, ["source", "lang"], "quality")
    own = site_quality.probability(F.col("quality"))
    joined = scored.join(sites.withColumnsRenamed({"source": "s", "lang": "l"}), F.expr("source <=> s AND lang <=> l"))
    found = joined.withColumn("others", site_quality.posterior_of_others(F.col("levels"), own, overall)).collect()
    assert len(found) == len(rows)
    chance = {r[0]: 1 / (1 + np.exp(-r[3])) for r in rows}
    assert overall == pytest.approx(np.mean(list(chance.values())))
    for row in found:
        with_own = without = overall
        for depth, level in enumerate(row.levels, 1):
            same = [r[0] for r in rows if r[1 : depth + 1] == (row.source, row.lang)[:depth]]
            others = [chance[i] for i in same if i != row.doc_id]
            with_own = (sum(chance[i] for i in same) + level.strength * with_own) / (len(same) + level.strength)
            without = (sum(others) + level.strength * without) / (len(others) + level.strength)
        assert (row.posterior, row.others) == (pytest.approx(with_own), pytest.approx(without))
        if row.source == "lonely":
            assert row.others == pytest.approx(overall)
