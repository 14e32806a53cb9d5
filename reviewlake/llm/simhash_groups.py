"""Near-duplicate groups by SimHash fingerprints and a Gray-order hierarchical index.

Two 64-bit fingerprints that differ in at most three bits agree on at least one
of any four disjoint blocks of bits. These masked patterns are the upper nodes
of the index: fingerprints that share one meet in a bucket, and a bucket that
grows too large is divided again by four blocks of the bits still free.

Inside a bucket the fingerprints are sorted by Gray rank, so that neighbours
differ in few bits. Each run of neighbours gets a node that holds the bits on
which all of them agree. A search walks down from the bucket, adds up the
differences on the bits that each node fixes anew, and drops a whole node as
soon as the sum passes the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.components import connected_components
from reviewlake.llm.words import free_name, row_key
from reviewlake.session import ensure_checkpoint_dir, ship_package

SEED = 42
FAN_OUT = 8
BUCKET_ROWS = 2048
MAX_DEPTH = 5

# Spreads the eight bits of a byte over the eight bytes of a 64-bit number.
_SPREAD = np.array([sum((byte >> bit & 1) << 8 * bit for bit in range(8)) for byte in range(256)], np.uint64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's lower-cased word shingles; 0 for a text without words."""
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends[size - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(starts))
    # 255 spread bytes can be summed before a counter of eight bits overflows.
    spread = _SPREAD[hashes.view(np.uint8)].reshape(-1, 8)
    counts = np.add.reduceat(spread, np.arange(0, len(spread), 255), axis=0)
    counts = counts.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each value in the reflected Gray code."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def bucket_roots(values: np.ndarray, buckets: np.ndarray, distance: int) -> np.ndarray:
    """For each value the index of one value that stands for all linked to it in its bucket.

    Values are linked if they lie within ``distance`` bits, directly or
    through others of the same bucket.
    """
    order = np.lexsort((gray_rank(values), buckets))
    values, buckets = values[order], buckets[order]
    everything = np.uint64(2**64 - 1)
    levels = [(np.full(len(values), everything), values, buckets, None)]
    while len(levels[-1][2]) > len(np.unique(levels[-1][2])):
        mask, pattern, owner, _ = levels[-1]
        first_of_bucket = np.r_[True, owner[1:] != owner[:-1]]
        place = np.arange(len(owner))
        place -= np.maximum.accumulate(np.where(first_of_bucket, place, 0))
        starts = np.flatnonzero(place % FAN_OUT == 0)
        parent = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(owner)]))
        agreed = np.bitwise_and.reduceat(mask & ~(pattern ^ pattern[starts][parent]), starts)
        levels.append((agreed, pattern[starts], owner[starts], starts))

    tops = levels[-1]
    root = np.arange(len(values))
    largest = int(np.bincount(np.searchsorted(tops[2], buckets)).max())
    block = max(64, 2_000_000 // largest)
    for begin in range(0, len(values), block):
        query = np.arange(begin, min(begin + block, len(values)))
        node = np.searchsorted(tops[2], buckets[query])
        seen = np.zeros(len(query), np.uint64)
        differences = np.zeros(len(query), np.int64)
        for depth in range(len(levels) - 1, -1, -1):
            mask, pattern, _, starts = levels[depth]
            fresh = mask[node] & ~seen
            differences = differences + np.bitwise_count((values[query] ^ pattern[node]) & fresh)
            near = differences <= distance
            query, node, differences = query[near], node[near], differences[near]
            if depth:
                seen = mask[node]
                ends = np.r_[starts[1:], len(levels[depth - 1][2])]
                width = (ends - starts)[node]
                child = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + np.repeat(starts[node], width)
                query, seen, differences = (np.repeat(x, width) for x in (query, seen, differences))
                node = child
        join_pairs(root, query, node)
    result = np.empty(len(values), np.int64)
    result[order] = order[root]
    return result


def join_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked entries one common root, in place."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def link_buckets(distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            values = members.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(values):
                buckets = np.repeat(np.arange(len(members)), np.diff(members.offsets.to_numpy()))
                root = bucket_roots(values.view(np.uint64), buckets, distance)
                linked = root != np.arange(len(root))
                yield pa.record_batch({"a": values[linked], "b": values[root[linked]]})

    return link


def block_masks(fixed: int, blocks: int) -> list[int]:
    """``fixed`` together with each of ``blocks`` equal parts of the other bits, as signed numbers."""
    free = [bit for bit in range(64) if not fixed >> bit & 1]
    masks = [fixed | sum(1 << int(bit) for bit in part) for part in np.array_split(free, blocks)]
    return [mask - (mask >> 63 << 64) for mask in masks]


def linked_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one row for each distinct ``fingerprint``. Within a bucket
    every member is linked to one other at most, so groups of any density
    give no more edges than members.
    """
    spark = prints.sparkSession
    edges = []
    masks = block_masks(0, distance + 1)
    waiting = prints.select("fingerprint", F.explode(F.array(*[F.lit(m) for m in masks])).alias("mask"))
    for depth in range(MAX_DEPTH):
        waiting = waiting.withColumn("pattern", F.col("fingerprint").bitwiseAND(F.col("mask"))).checkpoint()
        sizes = waiting.groupBy("mask", "pattern").agg(F.count("*").alias("n"))
        large = sizes.where(F.col("n") > BUCKET_ROWS).drop("n").checkpoint()
        last = depth == MAX_DEPTH - 1 or large.isEmpty()
        ready = waiting if last else waiting.join(large, ["mask", "pattern"], "left_anti")
        buckets = ready.groupBy("mask", "pattern").agg(F.collect_list("fingerprint").alias("members"))
        buckets = buckets.where(F.size("members") > 1).select("members")
        edges.append(buckets.mapInArrow(link_buckets(distance), "a long, b long").checkpoint())
        if last:
            break
        finer = [(m, block_masks(m % 2**64, distance + 1)) for m in masks]
        masks = [m for _, parts in finer for m in parts]
        finer = spark.createDataFrame(finer, "mask long, parts array<long>")
        waiting = (
            waiting.join(large, ["mask", "pattern"], "left_semi")
            .join(finer, "mask")
            .select("fingerprint", F.explode("parts").alias("mask"))
        )
    found = edges[0]
    for more in edges[1:]:
        found = found.unionByName(more)
    return found


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs(doc_id, text)`` its fingerprint and near-duplicate group.

    Returns doc_id, row_key, fingerprint (long), component (a fingerprint that
    stands for the group) and component_id (the smallest doc_id of the group;
    null if no member has an id). Texts without words share fingerprint 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)

    @F.pandas_udf("long")
    def fingerprints(texts):
        found = np.fromiter((fingerprint(text, shingle) for text in texts), np.uint64, len(texts))
        return texts.__class__(found.view(np.int64))

    rows = docs.select("doc_id", row_key().alias("row_key"), fingerprints("text").alias("fingerprint")).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    parts = connected_components(linked_fingerprints(prints, distance))
    placed = prints.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    names = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    names = placed.join(names, "component").select("fingerprint", "component", "component_id").checkpoint()
    return rows.join(names, "fingerprint").select("doc_id", "row_key", "fingerprint", "component", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group: the one with the smallest doc_id.

    Rows without a doc_id come last; of rows equal in doc_id and text any one
    stays. Null and blank texts form one group.
    """
    key, again = free_name(docs, "row_key"), free_name(docs, "again")
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).getField("row_key")
    kept = near_duplicates(docs, shingle, distance).groupBy("component").agg(first.alias(key)).select(key).checkpoint()
    keyed = docs.withColumn(key, row_key()).join(kept, key, "left_semi")
    number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return keyed.withColumn(again, number).where(F.col(again) == 1).select(*docs.columns)
