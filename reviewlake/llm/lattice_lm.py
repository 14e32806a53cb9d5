"""Text likelihood over a subword lattice.

Every way to cut a text into vocabulary pieces is a path through a lattice. The
probability of the text is the sum over all paths, found by a forward
recursion in log space. Training starts from the scores stored in the
vocabulary and re-estimates the piece probabilities from expected piece counts
over all distinct training words.

A word known from training has one more path: a single arc that spans it whole,
weighted by its discounted frequency. What the discounts leave over is the
probability of the paths through the vocabulary's pieces, so new words are
scored by the pieces alone.

Pieces do not cross words, so the lattice of a text is a chain of word lattices
and each distinct word is scored once. The texts are read once: chunks of
documents become arrays of word numbers, and only the distinct words of a chunk
travel to be counted and scored.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.pieces import Vocabulary
from reviewlake.session import ensure_checkpoint_dir, output_folder, ship_package

CHUNK_BYTES = 32_000_000
CHUNK_SCHEMA = (
    "chunk long, doc_ids array<long>, held array<boolean>, lengths array<long>, "
    "tokens array<int>, words array<binary>, counts array<long>"
)


class Chunk:
    """Documents as numbers of the chunk's distinct words."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.doc_ids: list[int | None] = []
        self.held: list[bool] = []
        self.tokens: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, held: bool, text: str | None) -> None:
        words = (text or "").encode().lower().split()
        self.doc_ids.append(doc_id)
        self.held.append(held)
        self.tokens.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(text or "")

    def row(self, chunk: int) -> pa.RecordBatch:
        tokens = np.concatenate(self.tokens)
        lengths = np.array([len(x) for x in self.tokens])
        training = np.repeat(~np.array(self.held), lengths)
        counts = np.bincount(tokens[training], minlength=len(self.numbers))
        kinds = (pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary(), pa.int64())
        columns = (self.doc_ids, self.held, lengths, tokens, list(self.numbers), counts)
        lists = [
            pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c, kind)) for c, kind in zip(columns, kinds)
        ]
        names = ["chunk", "doc_ids", "held", "lengths", "tokens", "words", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([chunk], pa.int64()), *lists], names=names)


def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made = 0
    chunk = Chunk()
    for batch in batches:
        for doc_id, held, text in zip(*(batch.column(name) for name in ("doc_id", "held_out", "text"))):
            chunk.add(doc_id.as_py(), held.as_py(), text.as_py())
            if chunk.size >= CHUNK_BYTES:
                yield chunk.row(TaskContext.get().partitionId() << 24 | made)
                made, chunk = made + 1, Chunk()
    if chunk.doc_ids:
        yield chunk.row(TaskContext.get().partitionId() << 24 | made)


def log_add(a: float, b: float) -> float:
    if a < b:
        a, b = b, a
    return a + math.log1p(math.exp(b - a))


class Lattice:
    """All segmentations of single words under given piece log probabilities."""

    def __init__(self, vocabulary: Vocabulary, scores: list[float]):
        self.automaton = vocabulary.automaton
        self.spelling = vocabulary.spelling
        self.scores = scores
        self.single = vocabulary.single

    def arcs(self, word: str) -> list[tuple[int, int, float, tuple[int, ...]]]:
        """``(start, end, log probability, pieces)`` by end; characters without a piece are spelled in bytes."""
        scores = self.scores
        found = [(end + 1 - size, end + 1, scores[piece], (piece,)) for end, (size, piece, _) in self.automaton.iter(word)]
        unknown = [at for at, char in enumerate(word) if char not in self.single]
        if unknown:
            for at in unknown:
                spelled = tuple(self.spelling[b] for b in word[at].encode("utf-8", "surrogatepass"))
                found.append((at, at + 1, sum(scores[piece] for piece in spelled), spelled))
            found.sort(key=lambda arc: arc[1])
        return found

    def forward(self, word: str, arcs: list) -> list[float]:
        total = [-math.inf] * (len(word) + 1)
        total[0] = 0.0
        for start, end, score, _ in arcs:
            path = total[start] + score
            total[end] = path if total[end] == -math.inf else log_add(total[end], path)
        return total

    def log_probability(self, word: str) -> float:
        """The log of the summed probability of all segmentations."""
        return self.forward(word, self.arcs(word))[-1]

    def add_expected(self, word: str, into: np.ndarray) -> None:
        """Add how often each piece is expected in a word."""
        arcs = self.arcs(word)
        ahead = self.forward(word, arcs)
        behind = [-math.inf] * (len(word) + 1)
        behind[-1] = 0.0
        for start, end, score, pieces in reversed(arcs):
            path = behind[end] + score
            if path == -math.inf:
                continue
            weight = math.exp(ahead[start] + path - ahead[-1])
            for piece in pieces:
                into[piece] += weight
            behind[start] = path if behind[start] == -math.inf else log_add(behind[start], path)


def expected_counts(vocabulary: Vocabulary, scores: list[float]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary, scores)
        total = np.zeros(len(scores))
        for batch in batches:
            for word in batch.column("word").to_pylist():
                lattice.add_expected(" " + word.decode("utf-8", "replace"), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["piece", "n"])

    return run


def train(counted: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> list[float]:
    """Piece log probabilities from the words of ``counted(word, count)`` seen in training.

    Each round is one step of expectation maximisation. Every word counts
    once, since the pieces serve to spell words, not to repeat common ones.
    The driver sees one number per piece.
    """
    scores = list(vocabulary.scores)
    for _ in range(rounds):
        sums = counted.where("count > 0").mapInArrow(expected_counts(vocabulary, scores), "piece int, n double")
        expected = np.full(len(scores), 0.01)
        for piece, n in sums.groupBy("piece").agg(F.sum("n")).collect():
            expected[piece] += n
        scores = (np.log(expected) - math.log(expected.sum())).tolist()
    return scores


def word_scores(vocabulary: Vocabulary, scores: list[float], discount: float, distinct: int, total: int) -> Callable:
    """Adds the log10 probability of each word over its whole lattice."""
    spelled = math.log(max(discount * distinct, 0.1)) - math.log(max(total, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(vocabulary, scores)
        for batch in batches:
            found = []
            for word, count in zip(batch.column("word").to_pylist(), batch.column("count").to_pylist()):
                score = spelled + lattice.log_probability(" " + word.decode("utf-8", "replace"))
                if count:
                    score = log_add(score, math.log((count - discount) / total))
                found.append(score / math.log(10))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], names=["word", "count", "lattice"])

    return run


def score_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Score every text of ``docs(doc_id, held_out, text)``, learning from those not held out.

    Tokens are the words with A-Z lower-cased, and one end per text; a null
    text is an empty one. Returns doc_id, held_out, n_tokens, n_known (tokens
    seen in training), train_tokens, base_score (log10 likelihood under
    smoothed word frequencies) and score (log10 likelihood of the subword
    lattice). Every input row gives one output row.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    folder = output_folder(spark, "text-chunks")
    docs.select("doc_id", "held_out", "text").mapInArrow(to_chunks, CHUNK_SCHEMA).write.parquet(folder)
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(folder)

    words = chunks.select("chunk", F.arrays_zip("words", "counts").alias("w")).select("chunk", F.posexplode("w").alias("number", "w"))
    words = words.select("chunk", "number", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    counted = words.groupBy("word").agg(F.sum("n").alias("count")).checkpoint()
    often = [F.count_if(F.col("count") == n) for n in (1, 2)]
    seen = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), *often).first()
    training = chunks.select(F.explode("held").alias("held")).where(~F.col("held")).count()
    total, distinct = seen[0] + training, seen[1] + (training > 0)

    discount = (seen[2] + 0.5) / (seen[2] + 2 * seen[3] + 1)
    weigh = word_scores(vocabulary, train(counted, vocabulary), discount, seen[1], total)
    end = math.log10(max(training, 0.1) / max(total, 1))
    scored = counted.mapInArrow(weigh, "word binary, count long, lattice double").checkpoint()
    found = words.select("chunk", "number", "word").join(scored, "word").select("chunk", "number", "count", "lattice")

    def finish(chunk: pa.Table, words: pa.Table) -> pa.Table:
        lists = {name: chunk.column(name).combine_chunks().flatten() for name in ("doc_ids", "held", "lengths", "tokens")}
        number = words.column("number").to_numpy()
        count, lattice = np.zeros(len(number)), np.zeros(len(number))
        count[number] = words.column("count").to_numpy()
        lattice[number] = words.column("lattice").to_numpy()
        below = math.log10(total + 0.1 * (distinct + 1))
        tokens, lengths = lists["tokens"].to_numpy(), lists["lengths"].to_numpy()
        owner = np.repeat(np.arange(len(lengths)), lengths)

        def per_text(values: np.ndarray, of_end: float) -> np.ndarray:
            return np.bincount(owner, values[tokens], minlength=len(lengths)) + of_end

        return pa.table(
            {
                "doc_id": lists["doc_ids"],
                "held_out": lists["held"],
                "n_tokens": pa.array(lengths + 1),
                "n_known": pa.array(per_text(count > 0, training > 0).astype(np.int64)),
                "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
                "base_score": pa.array(per_text(np.log10(count + 0.1) - below, math.log10(training + 0.1) - below)),
                "score": pa.array(per_text(lattice, end)),
            }
        )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    arrays = spark.read.schema(CHUNK_SCHEMA).parquet(folder).select("chunk", "doc_ids", "held", "lengths", "tokens")
    return arrays.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(finish, schema)
