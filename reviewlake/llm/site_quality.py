"""Document quality from a text classifier and the record of the site it comes from.

A logistic classifier gives each document's own evidence. Sites are read as a
hierarchy, from hosts to paths: the mean evidence of a site is shrunk towards
that of the level above it, the more so the fewer documents it has. How much to
shrink is estimated from how far sites really differ (empirical Bayes). A
document's posterior joins both: its own odds, moved by those that the other
documents of its site give.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import ensure_checkpoint_dir, ship_package

TRAITS = ("quality", "toxic")
FEATURE_WORDS = 400
STRIP = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_KINDS = np.zeros(256, np.int64)
for _kind, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#*$%&|<>", b"0123456789", b"!?", b" \t\n\r\x0b\f", b"\n"), 1):
    _KINDS[list(_bytes)] = _kind


def signals(text: str) -> tuple[list[float], set[bytes]]:
    """Shares that describe a text's form, and its distinct words without case and punctuation."""
    data = text.encode("utf-8", "surrogatepass")
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7) / max(len(data), 1)
    words = data.lower().translate(None, STRIP).split()
    distinct = set(words)
    short = math.exp(-len(words) / 20)
    fresh = len(distinct) / (len(words) or 1) ** 0.9
    return [*kinds[1:5], 1 / (kinds[5] + kinds[6] + 0.05), kinds[6], fresh, short], distinct


@dataclass
class Classifier:
    """Logistic weights per trait over form signals and the presence of telling words."""

    words: list[bytes]
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def features(self, texts: list[str]) -> np.ndarray:
        place = {word: at for at, word in enumerate(self.words)}
        form, present = [], np.zeros((len(texts), len(self.words)))
        for row, text in enumerate(texts):
            shares, distinct = signals(text)
            form.append(shares)
            present[row, [place[word] for word in place.keys() & distinct]] = 1
        scaled = (np.array(form).reshape(len(texts), -1) - self.center) / self.spread
        return np.c_[np.ones(len(texts)), np.clip(scaled, -5, 5), present]

    def log_odds(self, texts: list[str]) -> np.ndarray:
        return np.clip(self.features(texts) @ self.weights, -20, 20)


def telling_words(found: list[set[bytes]], labels: np.ndarray, count: int) -> list[bytes]:
    """The words whose presence departs most from chance for any trait (chi-square over 12)."""
    total = Counter(word for distinct in found for word in distinct)
    best: Counter = Counter()
    for trait in labels.T:
        positive = Counter(word for distinct, y in zip(found, trait) if y for word in distinct)
        share = trait.mean()
        if 0 < share < 1:
            for word, n in total.items():
                if n >= 5:
                    expected = n * share
                    chi = (positive[word] - expected) ** 2 / (expected * (1 - share))
                    best[word] = max(best[word], chi)
    ranked = sorted((word for word, chi in best.items() if chi > 12), key=lambda word: (-best[word], word))
    return ranked[:count]


def fit(texts: list[str], labels: np.ndarray, rounds: int = 25) -> Classifier:
    """Fit the classifier to 0/1 ``labels`` (texts by traits) with Newton steps on the penalised likelihood."""
    described = [signals(text) for text in texts]
    form = np.array([shares for shares, _ in described]).reshape(len(texts), -1)
    words = telling_words([distinct for _, distinct in described], labels, FEATURE_WORDS)
    model = Classifier(words, form.mean(axis=0), form.std(axis=0) + 1e-6, np.empty(0))
    x = model.features(texts)
    penalty = np.full(x.shape[1], 0.3)
    penalty[0] = 1e-3
    columns = []
    for y in labels.T:
        w = np.zeros(x.shape[1])
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - y) + penalty * w
            bend = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(bend, slope)
            w -= step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
            if np.abs(step).max() < 1e-4:
                break
        columns.append(w)
    model.weights = np.array(columns).T
    return model


def evidence(docs: DataFrame, model: Classifier, sites: list[str]) -> DataFrame:
    """Per document the classifier's log odds of each trait; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                odds = model.log_odds([text or "" for text in batch.column("text").to_pylist()])
                columns = [batch.column(name) for name in ("doc_id", *sites)] + [pa.array(column) for column in odds.T]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *sites, *TRAITS])

    schema = "doc_id long, " + ", ".join([f"{s} string" for s in sites] + [f"{t} double" for t in TRAITS])
    return docs.select("doc_id", "text", *sites).mapInArrow(run, schema)


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_posteriors(scored: DataFrame, sites: list[str], trait: str) -> tuple[DataFrame, float]:
    """Shrunken mean probability of ``trait`` for every path, and the global mean.

    At each level the strength of the prior, counted in documents, follows
    from the variance between sites beyond what their sizes explain. ``levels``
    holds, from host to path, the documents, mean and strength behind a posterior.
    """
    overall = scored.agg(F.avg(probability(F.col(trait)))).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)
    above = None
    for depth in range(1, len(sites) + 1):
        keys = sites[:depth]
        level = scored.groupBy(*keys).agg(F.count("*").alias("n"), F.avg(probability(F.col(trait))).alias("mean"))
        if above is None:
            level = level.withColumn("prior", F.lit(overall))
        else:
            renamed = above.select(*[F.col(k).alias(f"_{k}") for k in keys[:-1]], F.col("posterior").alias("prior"), "levels")
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys[:-1]]
            level = level.join(renamed, same).drop(*[f"_{k}" for k in keys[:-1]])
        level = level.checkpoint()
        noise = F.col("prior") * (1 - F.col("prior"))
        seen = level.agg(
            F.sum(F.col("n") * (F.col("mean") - F.col("prior")) ** 2 - noise), F.sum("n"), F.sum(noise * F.col("n"))
        ).first()
        between = max((seen[0] or 0) / max(seen[1] or 0, 1), 1e-6)
        strength = max((seen[2] or 0) / max(seen[1] or 0, 1) / between - 1, 1.0)
        posterior = (F.col("n") * F.col("mean") + strength * F.col("prior")) / (F.col("n") + strength)
        here = F.array(F.struct("n", "mean", F.lit(strength).alias("strength")))
        levels = here if depth == 1 else F.concat("levels", here)
        above = level.select(*keys, inside(posterior).alias("posterior"), levels.alias("levels"))
    return above, overall


def inside(share: Column) -> Column:
    """A share kept off 0 and 1, so that its odds are finite."""
    return F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), share))


def posterior_of_others(levels: Column, own: Column, overall: float) -> Column:
    """The posterior of a document's path from all its documents but this one, whose probability is ``own``.

    A document that is alone on its site gets ``overall`` and is judged by its text alone.
    """

    def shrink(prior: Column, level: Column) -> Column:
        others = level["n"] - 1
        return (level["n"] * level["mean"] - own + level["strength"] * prior) / (others + level["strength"])

    return inside(F.aggregate(levels, F.lit(overall), shrink))


def judge_documents(
    docs: DataFrame, labels: DataFrame, sites: list[str], sample_rows: int = 8000, toxic_limit: float = 0.2
) -> DataFrame:
    """Quality and toxicity of ``docs(doc_id, text, <sites>)`` learnt from ``labels(doc_id, quality, toxic)``.

    ``sites`` names string columns from host to path; a null one is a site of
    its own. The classifier learns from at most ``sample_rows`` labelled
    documents, the first by a hash of their ids. Returns one row per input row:
    doc_id, quality_score and toxic_score (posterior probabilities) and kept
    (good, and toxic with a probability of ``toxic_limit`` at most; the limit is
    low since toxic documents are rare and cost more when missed). Without
    labels every score is 0.5 and all documents are kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    ship_package(docs.sparkSession)
    known = labels.dropna(subset=["doc_id", *TRAITS]).select("doc_id", *TRAITS)
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", *TRAITS).limit(sample_rows)
    # The sample has a fixed size, so it can be sent to every task.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").orderBy("doc_id").limit(sample_rows).collect()
    if rows:
        model = fit([row.text or "" for row in rows], np.array([[row[t] for t in TRAITS] for row in rows], float))
    else:
        model = Classifier([], np.zeros(8), np.ones(8), np.zeros((9, len(TRAITS))))
    scored = evidence(docs, model, sites).checkpoint()
    result = scored
    for trait in TRAITS:
        posterior, overall = site_posteriors(scored, sites, trait)
        posterior = posterior.select(*[F.col(s).alias(f"_{s}") for s in sites], "levels")
        same = [F.col(s).eqNullSafe(F.col(f"_{s}")) for s in sites]
        others = posterior_of_others(F.col("levels"), probability(F.col(trait)), overall)
        moved = F.col(trait) + odds(others) - math.log(overall / (1 - overall))
        result = result.join(posterior, same).withColumn(f"{trait}_score", probability(moved))
        result = result.drop("levels", *[f"_{s}" for s in sites])
    kept = (F.col("quality_score") >= 0.5) & (F.col("toxic_score") <= (toxic_limit if rows else 0.5))
    return result.select("doc_id", *[f"{trait}_score" for trait in TRAITS], kept.alias("kept"))
