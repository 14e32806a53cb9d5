"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes from both ends and labels every position with
language probabilities; a document's probabilities are the mean over all of its
positions. Words are sequences of their own, so a word that a batch repeats is
labelled once and counted as often as it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import ship_package

HIDDEN = 16
LONGEST = 24
"""Bytes read as one sequence; longer words are read in pieces of this length."""

CACHE_ENTRIES = 300_000

Weights = dict[str, np.ndarray]


def new_weights(languages: int, random: np.random.Generator) -> Weights:
    def normal(*shape: int, scale: float) -> np.ndarray:
        return random.normal(0, scale, shape).astype(np.float32)

    weights = {"out_bias": np.zeros(languages, np.float32)}
    for way in ("ahead", "back"):
        weights[f"{way}_byte"] = normal(256, 3 * HIDDEN, scale=0.3)
        weights[f"{way}_state"] = normal(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5)
        weights[f"{way}_out"] = normal(HIDDEN, languages, scale=0.3)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read(weights: Weights, way: str, codes: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of equally long words, and what the way back needs."""
    state = np.zeros((len(codes), HIDDEN), np.float32)
    states, steps = [], []
    for at in range(codes.shape[1]):
        seen = weights[f"{way}_byte"][codes[:, at]]
        known = state @ weights[f"{way}_state"]
        gates = sigmoid(seen[:, : 2 * HIDDEN] + known[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        fresh = np.tanh(seen[:, 2 * HIDDEN :] + reset * known[:, 2 * HIDDEN :])
        steps.append((state, keep, reset, fresh, known[:, 2 * HIDDEN :]))
        state = fresh + keep * (state - fresh)
        states.append(state)
    return np.stack(states, axis=1), steps


def label(weights: Weights, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Language probabilities at every position of ``codes`` (words by bytes)."""
    ahead, ahead_steps = read(weights, "ahead", codes)
    back, back_steps = read(weights, "back", codes[:, ::-1])
    scores = ahead @ weights["ahead_out"] + back[:, ::-1] @ weights["back_out"] + weights["out_bias"]
    scores = np.exp(scores - scores.max(axis=2, keepdims=True))
    return scores / scores.sum(axis=2, keepdims=True), (ahead, ahead_steps, back, back_steps)


def gradients(weights: Weights, codes: np.ndarray, languages: np.ndarray) -> Weights:
    """Gradients of the mean cross entropy over positions, by backpropagation through time."""
    probabilities, (ahead, ahead_steps, back, back_steps) = label(weights, codes)
    error = probabilities.copy()
    error[np.arange(len(codes)), :, languages] -= 1
    error /= error.shape[0] * error.shape[1]
    found = {name: np.zeros_like(value) for name, value in weights.items()}
    found["out_bias"] = error.sum(axis=(0, 1))
    for way, states, steps, seen, wrong in (
        ("ahead", ahead, ahead_steps, codes, error),
        ("back", back, back_steps, codes[:, ::-1], error[:, ::-1]),
    ):
        found[f"{way}_out"] = np.einsum("nth,ntl->hl", states, wrong)
        later = np.zeros((len(codes), HIDDEN), np.float32)
        for at in range(codes.shape[1] - 1, -1, -1):
            before, keep, reset, fresh, known = steps[at]
            total = later + wrong[:, at] @ weights[f"{way}_out"].T
            into_fresh = total * (1 - keep) * (1 - fresh**2)
            into_keep = total * (before - fresh) * keep * (1 - keep)
            into_reset = into_fresh * known * reset * (1 - reset)
            into_seen = np.concatenate((into_keep, into_reset, into_fresh), axis=1)
            into_known = np.concatenate((into_keep, into_reset, into_fresh * reset), axis=1)
            np.add.at(found[f"{way}_byte"], seen[:, at], into_seen)
            found[f"{way}_state"] += before.T @ into_known
            later = total * keep + into_known @ weights[f"{way}_state"].T
    return found


def sequences(text: str) -> list[bytes]:
    """The byte sequences that the network reads of a text: its words, long ones in pieces."""
    words = text.encode("utf-8", "surrogatepass").split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [word[at : at + LONGEST] for word in words for at in range(0, len(word), LONGEST)]


def train(texts: Iterable[tuple[str, int]], languages: int, steps: int = 1500, batch: int = 256, seed: int = 0) -> Weights:
    """Fit the network to ``(text, language number)`` pairs with Adam."""
    random = np.random.default_rng(seed)
    groups: defaultdict[int, list] = defaultdict(list)
    for text, language in texts:
        for word in sequences(text):
            groups[len(word)].append((word, language))
    arrays = {
        size: (np.frombuffer(b"".join(w for w, _ in rows), np.uint8).reshape(-1, size), np.array([x for _, x in rows]))
        for size, rows in groups.items()
    }
    weights = new_weights(languages, random)
    if not arrays:
        return weights
    sizes = np.array(list(arrays))
    share = np.array([len(arrays[size][1]) * size for size in sizes], float)
    mean = {name: np.zeros_like(value) for name, value in weights.items()}
    square = {name: np.zeros_like(value) for name, value in weights.items()}
    for step, size in enumerate(random.choice(sizes, steps, p=share / share.sum()), 1):
        codes, known = arrays[size]
        rows = random.integers(0, len(codes), batch)
        rate = 0.01 * (1 - step / (steps + 1))
        for name, slope in gradients(weights, codes[rows], known[rows]).items():
            mean[name] += 0.1 * (slope - mean[name])
            square[name] += 0.001 * (slope**2 - square[name])
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            weights[name] -= (rate * move).astype(np.float32)
    return weights


class WordLabels:
    """Summed position probabilities of words, remembered up to a fixed number of words."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.clear()

    def clear(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.sums = np.zeros((0, len(self.weights["out_bias"])), np.float32)

    def learn(self, words: list[bytes]) -> None:
        """Label the words of a list that are not known yet."""
        if len(self.rows) > CACHE_ENTRIES:
            self.clear()
        new = sorted(set(words).difference(self.rows), key=len)
        found = [self.sums]
        start = 0
        while start < len(new):
            size = len(new[start])
            end = start
            while end < len(new) and end < start + 4096 and len(new[end]) == size:
                end += 1
            codes = np.frombuffer(b"".join(new[start:end]), np.uint8).reshape(-1, size)
            found.append(label(self.weights, codes)[0].sum(axis=1))
            start = end
        self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
        self.sums = np.concatenate(found)

    def documents(self, texts: list[str]) -> np.ndarray:
        """Mean language probabilities over all positions of each text; every text has a word."""
        words = [sequences(text) for text in texts]
        flat = [word for of_text in words for word in of_text]
        self.learn(flat)
        rows = np.fromiter(map(self.rows.__getitem__, flat), np.int64, len(flat))
        starts = np.cumsum([0, *map(len, words[:-1])])
        sums = np.add.reduceat(self.sums[rows], starts, axis=0, dtype=np.float64)
        return sums / sums.sum(axis=1, keepdims=True)


def labeller(weights: Weights, languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = WordLabels(weights)
        for whole in batches:
            for start in range(0, whole.num_rows, 250):
                batch = whole.slice(start, 250)
                texts = batch.column("text").to_pylist()
                spoken = [at for at, text in enumerate(texts) if languages and text and any(map(str.isalpha, text))]
                found, score = ["und"] * len(texts), np.zeros(len(texts))
                if spoken:
                    probabilities = labels.documents([texts[at] for at in spoken])
                    score[spoken] = probabilities.max(axis=1)
                    for at, best in zip(spoken, probabilities.argmax(axis=1)):
                        found[at] = languages[best]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array(score)],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    return run


def predict_languages(docs: DataFrame, texts_per_language: int = 300) -> DataFrame:
    """Predict the language of every text of ``docs(doc_id, held_out, text, lang)``.

    The network learns from at most ``texts_per_language`` texts of each
    ``lang``, drawn by a hash of their ids among those not held out;
    nothing but the text enters a prediction. Returns doc_id, held_out,
    lang_pred and score (the mean probability of that language). Texts that
    are null or have no letter, and all texts if nothing can be learnt, are
    ``und`` with score 0.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where(~F.col("held_out") & F.col("lang").isNotNull() & F.col("text").isNotNull())
    # A hash keeps about three times as many texts as are wanted, whatever the
    # size of the language, before they are put in order.
    sizes = labelled.groupBy(F.col("lang").alias("_lang")).agg(F.count("*").alias("_n"))
    # One row for each language, which the network has to know anyway.
    drawn = labelled.join(F.broadcast(sizes), F.col("lang") == F.col("_lang")).where(
        F.pmod(F.xxhash64("doc_id"), F.col("_n")) < 3 * texts_per_language
    )
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    sample = (
        drawn.select("lang", "text", "doc_id", F.row_number().over(first).alias("place"))
        .where(F.col("place") <= texts_per_language)
        .orderBy("lang", "place")
        .select("lang", "text")
        .collect()
    )
    languages = sorted({row.lang for row in sample})
    weights = train(((row.text, languages.index(row.lang)) for row in sample), len(languages)) if languages else new_weights(1, np.random.default_rng(0))
    return docs.select("doc_id", "held_out", "text").mapInArrow(
        labeller(weights, languages), "doc_id long, held_out boolean, lang_pred string, score double"
    )
