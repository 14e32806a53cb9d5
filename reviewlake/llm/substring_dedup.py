"""Removing passages that an earlier document already holds, by seed and extend.

A passage is any window of 50 consecutive words. The seed of a window is the
smallest hash among its 19-word sequences (winnowing), so equal windows have
equal seeds, and a text is a chain of runs: stretches of windows with one seed.

Documents meet on seeds. Where the whole run around a seed is equal, it is
extended in one step: every document but the first loses all of it. Only the
first document of each distinct run has to be compared further, window by
window, with the first documents of the other runs of its seed. A thousand
copies of a passage therefore cost a thousand rows, not a million pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import free_name, stored
from reviewlake.session import ensure_checkpoint_dir, ship_package

WINDOW = 50
SEED_WORDS = 19
CACHE_ENTRIES = 200_000
BLANKS = re.compile("([\x20\x09-\x0d]+)")

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of entries."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= CACHE_ENTRIES:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


class Rolling:
    """Hashes of any stretch of a text's words, from one pass of prefix sums."""

    def __init__(self, text: str, hashes: WordHashes):
        words = text.encode("utf-8", "surrogatepass").split()
        self.n = len(words)
        values = np.fromiter(map(hashes.__getitem__, words), np.uint64, self.n)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * powers(_BASE, self.n))))

    def stretch(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        mixed = (self.sums[ends] - self.sums[starts]) * powers(_INVERSE, self.n + 1)[starts]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = _POWERS.get(int(base))
    if known is None or len(known) < n:
        size = max(1024, 1 << int(n).bit_length())
        factors = np.full(size, base)
        factors[0] = 1
        known = _POWERS[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


def seed_runs(text: Rolling) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and seed of each run."""
    at = np.arange(text.n - SEED_WORDS + 1)
    smallest = text.stretch(at, at + SEED_WORDS)
    reach, step = 1, 1
    width = WINDOW - SEED_WORDS + 1
    while reach < width:
        step = min(reach, width - reach)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        reach += step
    starts = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    return starts, np.diff(np.r_[starts, len(smallest)]), smallest[starts]


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        found = []
        for row, text in enumerate(batch.column("text")):
            rolling = Rolling(text.as_py() or "", hashes)
            if rolling.n >= WINDOW:
                starts, lengths, seeds = seed_runs(rolling)
                region = rolling.stretch(starts, starts + lengths + WINDOW - 1)
                found.append((np.full(len(starts), row), starts, lengths, seeds.view(np.int64), region.view(np.int64)))
        if found:
            row, starts, lengths, seeds, region = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("text_hash").take(pa.array(row)),
                    *map(pa.array, (starts.astype(np.int32), lengths.astype(np.int32), seeds, region)),
                ],
                names=["doc_id", "text_hash", "start", "length", "seed", "region"],
            )


def find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text_hash, text, runs in zip(*(batch.column(c) for c in ("doc_id", "text_hash", "text", "runs"))):
            rolling = Rolling(text.as_py(), hashes)
            starts, lengths = (runs.values.field(i).to_numpy() for i in (0, 1))
            offsets = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            at = np.repeat(starts, lengths) + offsets
            windows = rolling.stretch(at, at + WINDOW).view(np.int64)
            owner = [pa.array(np.full(len(at), x.as_py(), np.int64)) for x in (doc_id, text_hash)]
            yield pa.RecordBatch.from_arrays(
                [*owner, pa.array(at.astype(np.int32)), pa.array(windows)], names=["doc_id", "text_hash", "start", "window"]
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, spans)``: the word ranges that an earlier document holds.

    A range ``[start, end)`` is packed into one number, ``start << 32 | end``.
    """
    named = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    schema = "doc_id long, text_hash long, start int, length int, seed long, region long"
    runs = stored(named.mapInArrow(find_runs, schema), "seed-runs")

    met = runs.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = stored(runs.join(met.select("seed"), "seed", "left_semi"), "shared-runs")
    same = ["seed", "region", "length"]
    first = shared.groupBy(*same).agg(F.min("doc_id").alias("first")).checkpoint()
    whole = shared.join(first, same).select("doc_id", "text_hash", "start", "length", "seed", "first")
    whole = stored(whole, "compared-runs")
    copied = whole.where(F.col("first") < F.col("doc_id")).select(
        "doc_id", "text_hash", "start", (F.col("start") + F.col("length") + WINDOW - 1).alias("end")
    )

    several = first.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    unsure = (
        whole.where(F.col("first") == F.col("doc_id"))
        .join(several, "seed", "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "length")).alias("runs"))
    )
    schema = "doc_id long, text_hash long, start int, window long"
    windows = stored(named.join(unsure, ["doc_id", "text_hash"]).mapInArrow(find_windows, schema), "windows")
    earliest = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    earliest = earliest.where("low < high").select("window", "low").checkpoint()
    extended = windows.join(earliest, "window").where(F.col("low") < F.col("doc_id")).select(
        "doc_id", "text_hash", "start", (F.col("start") + WINDOW).alias("end")
    )
    spans = copied.unionByName(extended).groupBy("doc_id", "text_hash")
    packed = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    return spans.agg(F.collect_set(packed).alias("spans"))


def covered(spans: np.ndarray, n_words: int) -> np.ndarray:
    """Marks the words that lie in any of the spans, each packed as ``start << 32 | end``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, spans >> 32, 1)
    np.add.at(steps, spans & 0xFFFFFFFF, -1)
    return np.cumsum(steps[:-1]) > 0


def without(text: str, spans: np.ndarray) -> tuple[str, int]:
    """The text without the words of the spans and the white space after them, and how many words went."""
    parts = BLANKS.split(text)
    head = "" if parts[0] else parts[1]
    first = 0 if parts[0] else 2
    words = parts[first::2]
    if words and not words[-1]:
        words.pop()
    gaps = parts[first + 1 :: 2] + [""]
    gone = covered(spans, len(words))
    return head + "".join(w + g for w, g, cut in zip(words, gaps, gone.tolist()) if not cut), int(gone.sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages of 50 or more words that a smaller doc_id holds, and ``n_removed``.

    All windows are judged on the input, not on what is left of it. The other
    words keep their white space. Rows with a null doc_id have no order, so
    they neither lose words nor take them from others; rows with the same
    doc_id do not affect each other. Null and short texts stay as they are.
    If ``docs`` has a column ``n_removed``, the new one gets an underscore.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    id_name, hash_name, spans_name, cut_name, removed_name = (
        free_name(docs, name) for name in ("repeats_id", "repeats_hash", "repeats_spans", "repeats_cut", "n_removed")
    )
    spans = repeated_spans(docs).toDF(id_name, hash_name, spans_name)
    found = docs.join(spans, (F.col("doc_id") == F.col(id_name)) & (F.xxhash64("text") == F.col(hash_name)), "left")

    @F.pandas_udf("text string, n_removed long")
    def cut(texts, spans):
        import pandas as pd

        kept = [(text, 0) if text is None else without(text, found) for text, found in zip(texts, spans)]
        return pd.DataFrame(kept, columns=["text", "n_removed"])

    # Texts that lose nothing do not travel to Python.
    repeats = F.col(spans_name).isNotNull()
    cleaned = found.withColumn(cut_name, cut(F.when(repeats, F.col("text")), spans_name))
    text = F.when(repeats, F.col(cut_name)["text"]).otherwise(F.col("text")).alias("text")
    removed = F.when(repeats, F.col(cut_name)["n_removed"]).otherwise(0).cast("long").alias(removed_name)
    return cleaned.select(*[text if c == "text" else F.col(c) for c in docs.columns], removed)
