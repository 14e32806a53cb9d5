"""Nearest vectors by inner product over hierarchical small-world graphs.

The distinct vectors are dealt over shards of bounded size, and only vectors of
similar length share one: beside a very long vector, the differences between
short ones would be lost to rounding. Each shard becomes a
navigable small-world graph in layers: every vector is on the ground layer, a
sixteenth of them on the next, and so on. A layer is a flat array of neighbour
numbers. A search descends greedily from the top and ends with a beam search on
the ground; the best of all shards are merged.

An extra coordinate lifts all vectors of a shard to the same length, which makes
the largest inner product the smallest distance. That length and the length of
every query are scaled to 1, which changes no order.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import ensure_checkpoint_dir, ship_package

SHARD_ROWS = 16384
QUERY_ROWS = 8192
"""Queries that share one copy of a shard's index on their way; the copy is then about as large as they are."""
SEARCHED_TOGETHER = 512
LINKS = 16
CANDIDATES = 48
BEAM = 96

INDEX_SCHEMA = "dim int, band long, shard int, vectors array<float>, members array<long>, sizes array<int>, layers array<int>, graph array<int>"


def nearest(vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of, and squared distances to, each row's nearest other rows, nearest first."""
    norms = (vectors**2).sum(axis=1)
    found, distances = [], []
    for start in range(0, len(vectors), 1024):
        block = norms[start : start + 1024, None] + norms - 2 * vectors[start : start + 1024] @ vectors.T
        block[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        near = np.argpartition(block, count - 1, axis=1)[:, :count]
        far = np.take_along_axis(block, near, axis=1)
        order = np.argsort(far, axis=1)
        found.append(np.take_along_axis(near, order, axis=1))
        distances.append(np.take_along_axis(far, order, axis=1))
    return np.concatenate(found), np.concatenate(distances)


def spread_out(vectors: np.ndarray, near: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Marks the neighbours to link: those nearer to the row than to any neighbour linked before."""
    chosen = np.zeros(near.shape, bool)
    for start in range(0, len(near), 1024):
        rows = slice(start, start + 1024)
        points = vectors[near[rows]]
        norms = (points**2).sum(axis=2)
        apart = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
        for at in range(near.shape[1]):
            blocked = (chosen[rows] & (apart[:, at] < distances[rows, at, None])).any(axis=1)
            chosen[rows, at] = ~blocked & (chosen[rows].sum(axis=1) < LINKS)
    # Places left over go to the nearest of the others.
    spare = ~chosen & (np.cumsum(~chosen, axis=1) <= LINKS - chosen.sum(axis=1, keepdims=True))
    return chosen | spare


def layer_graph(vectors: np.ndarray) -> np.ndarray:
    """Neighbour numbers of each row, ``2 * LINKS`` wide and filled up with the row itself."""
    n = len(vectors)
    graph = np.repeat(np.arange(n, dtype=np.int32)[:, None], 2 * LINKS, axis=1)
    if n > 1:
        near, distances = nearest(vectors, min(CANDIDATES, n - 1))
        linked = spread_out(vectors, near, distances)
        a, b, d = np.nonzero(linked)[0], near[linked], distances[linked]
        # Links go both ways; a row keeps its nearest ones.
        a, b, d = np.r_[a, b], np.r_[b, a], np.r_[d, d]
        _, once = np.unique(a * n + b, return_index=True)
        a, b, d = a[once], b[once], d[once]
        order = np.lexsort((d, a))
        a, b = a[order], b[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        kept = place < 2 * LINKS
        graph[a[kept], place[kept]] = b[kept]
    return graph


def build_index(key: tuple, shard: pa.Table) -> pa.Table:
    """One row that holds a shard's vectors, their ids and the graph of each layer."""
    dim = key[0].as_py()
    lists = shard.column("embedding").combine_chunks()
    vectors = lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim).astype(np.float32)
    height = np.random.default_rng(0).exponential(1 / math.log(LINKS), len(vectors)).astype(int)
    order = np.argsort(-height, kind="stable")  # upper layers are then the first rows
    vectors, height = vectors[order], height[order]
    members = shard.column("ids").combine_chunks().take(pa.array(order))
    lifted = lift(vectors)
    layers = [int((height >= level).sum()) for level in range(int(height.max()) + 1)]
    graph = np.concatenate([layer_graph(lifted[:n]).ravel() for n in layers])
    columns = {
        "vectors": (vectors.ravel(), pa.float32()),
        "members": (members.flatten(), pa.int64()),
        "sizes": (np.diff(members.offsets.to_numpy()), pa.int32()),
        "layers": (layers, pa.int32()),
        "graph": (graph, pa.int32()),
    }
    rows = {name: pa.array([values], pa.list_(kind)) for name, (values, kind) in columns.items()}
    names = {"dim": pa.int32(), "band": pa.int64(), "shard": pa.int32()}
    return pa.table({name: pa.array([value.as_py()], kind) for (name, kind), value in zip(names.items(), key)} | rows)


def lift(vectors: np.ndarray) -> np.ndarray:
    """The vectors in units of the longest one, with a coordinate that brings each to length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.sqrt((vectors**2).sum(axis=1).max())
    return np.c_[vectors, np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1)))].astype(np.float32)


def beam_search(queries: np.ndarray, vectors: np.ndarray, graphs: list[np.ndarray], beam: int) -> np.ndarray:
    """Row numbers of the ``beam`` best vectors met for each query; -1 fills up short results."""
    rows = np.arange(len(queries))[:, None]

    def distance(of: np.ndarray) -> np.ndarray:
        points = vectors[of]
        return (points**2).sum(axis=2) - 2 * np.einsum("qnd,qd->qn", points, queries)

    at = np.zeros((len(queries), 1), np.int64)
    for graph in graphs[:0:-1]:
        while True:
            around = np.c_[at, graph[at[:, 0]]]
            best = np.take_along_axis(around, distance(around).argmin(axis=1)[:, None], axis=1)
            if (best == at).all():
                break
            at = best

    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[rows, at] = True
    found, far, open_ = at, distance(at), np.ones(at.shape, bool)
    while open_.any():
        # The four nearest open vectors of each query are expanded together.
        step = np.argsort(np.where(open_, far, np.inf), axis=1)[:, :4]
        use = np.take_along_axis(open_, step, axis=1)
        np.put_along_axis(open_, step, False, axis=1)
        around = np.where(use[:, :, None], graphs[0][np.take_along_axis(found, step, axis=1)], -1).reshape(len(queries), -1)
        around.sort(axis=1)
        fresh = (around >= 0) & ~seen[rows, around]
        fresh[:, 1:] &= around[:, 1:] != around[:, :-1]
        seen[np.broadcast_to(rows, around.shape)[fresh], around[fresh]] = True
        reach = np.where(fresh, distance(around), np.inf)
        found, far, open_ = np.c_[found, around], np.c_[far, reach], np.c_[open_, fresh]
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found, far, open_ = (np.take_along_axis(x, order, axis=1) for x in (found, far, open_))
    return np.where(np.isfinite(far), found, -1)


def search_shard(count: int):
    def search(pair: pa.Table) -> pa.Table:
        row = {name: pair.column(name).combine_chunks() for name in pair.column_names}
        dim = row["dim"][0].as_py()
        flat = {name: row[name].flatten().to_numpy() for name in ("vectors", "members", "sizes", "layers", "graph", "query_ids")}
        queries = row["queries"].flatten().flatten().to_numpy().reshape(-1, dim)
        vectors = flat["vectors"].reshape(-1, dim)
        cuts = np.cumsum(flat["layers"][:-1] * 2 * LINKS)
        graphs = [g.reshape(-1, 2 * LINKS) for g in np.split(flat["graph"], cuts)]
        lifted = lift(vectors)
        ends = np.cumsum(flat["sizes"])

        def search_block(queries: np.ndarray, query_ids: np.ndarray) -> pa.Table:
            wide = queries.astype(np.float64)
            directions = wide / np.sqrt((wide**2).sum(axis=1, keepdims=True))
            turned = np.c_[directions, np.zeros(len(queries))].astype(np.float32)
            found = beam_search(turned, lifted, graphs, max(BEAM, 2 * count))

            query, place = np.nonzero(found >= 0)
            vector = found[query, place]
            scores = np.einsum("nd,nd->n", wide[query], vectors[vector].astype(np.float64))
            width = flat["sizes"][vector]
            entry = np.repeat(ends[vector] - width, width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            query, scores, ids = np.repeat(query, width), np.repeat(scores, width), flat["members"][entry]
            order = np.lexsort((ids, -scores, query))
            query, scores, ids = query[order], scores[order], ids[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < count
            return pa.table({"query": query_ids[query[kept]], "vec_id": ids[kept], "score": scores[kept]})

        blocks = [slice(start, start + SEARCHED_TOGETHER) for start in range(0, len(queries), SEARCHED_TOGETHER)]
        return pa.concat_tables([search_block(queries[rows], flat["query_ids"][rows]) for rows in blocks])

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, dim)`` of the vectors that have an id, a direction and only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    turned = F.exists("embedding", lambda x: x != 0)
    kept = vectors.where(F.col("vec_id").isNotNull() & finite & turned)
    return kept.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), F.size("embedding").alias("dim"))


def length_band() -> Column:
    """A number shared by embeddings whose lengths differ by less than 16 times; lengths near 1 have 0."""
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(F.floor(F.log2(square) / 8 + 0.5), F.lit(0).cast("long"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the largest inner product with each query.

    Both tables hold ``vec_id`` and ``embedding``. Returns query_id, rank (from
    1), vec_id and score (in double precision); ties go to the smaller vec_id,
    and a query never finds its own id. Vectors that are null, zero or hold
    null or non-finite numbers take no part; vectors of different lengths do
    not meet. Equal vectors are searched once: of each only the ``count + 1``
    smallest ids can ever be among the results.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    ship_package(vectors.sparkSession)
    place = F.row_number().over(Window.partitionBy("dim", "embedding").orderBy("vec_id"))
    distinct = (
        usable(vectors).withColumn("place", place).where(F.col("place") <= count + 1)
        .groupBy("dim", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")).checkpoint()
    )
    banded = distinct.withColumn("band", length_band())
    # One row for each number of dimensions and band of lengths, of which single precision has under 80.
    bands = banded.groupBy("dim", "band").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards")).checkpoint()
    dealt = banded.join(F.broadcast(bands), ["dim", "band"]).withColumn(
        "shard", F.pmod(F.xxhash64("embedding"), F.col("shards")).cast("int")
    )
    index = dealt.select("dim", "band", "shard", "embedding", "ids").groupBy("dim", "band", "shard")
    index = index.applyInArrow(build_index, INDEX_SCHEMA).checkpoint()

    asked = usable(queries).distinct().checkpoint()
    once = asked.groupBy("dim", "embedding").agg(F.min("vec_id").alias("query")).checkpoint()
    blocks = max(1, math.ceil(once.count() / QUERY_ROWS))
    grouped = (
        once.groupBy("dim", F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block"))
        .agg(F.collect_list(F.struct("query", "embedding")).alias("q"))
        .select("dim", "block", F.col("q.query").alias("query_ids"), F.col("q.embedding").alias("queries"))
        .join(F.broadcast(bands), "dim")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    pairs = grouped.join(index, ["dim", "band", "shard"])
    found = pairs.groupBy("dim", "band", "shard", "block").applyInArrow(search_shard(count + 1), "query long, vec_id long, score double")
    nearest_first = [F.col("score").desc(), F.col("vec_id")]
    merged = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(*nearest_first)))
    merged = merged.where(F.col("place") <= count + 1).drop("place").checkpoint()

    named = asked.join(once, ["dim", "embedding"]).select(F.col("vec_id").alias("query_id"), "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*nearest_first))
    others = named.join(merged, "query").where(F.col("query_id") != F.col("vec_id")).withColumn("rank", rank)
    return others.where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
