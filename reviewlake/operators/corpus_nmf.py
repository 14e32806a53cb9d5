"""Non-negative matrix factorisation of a corpus that no single machine holds.

The matrix stays one long table ``(review_id, index, weight)``, stored once.
Its two factors are tables too: a short array of topic weights for each review
and for each term. The weights of one side that fit best to given weights of
the other solve a small non-negative least-squares problem per row, so a pass
is two rounds of join, sum and solve. Only topic-by-topic matrices reach the
driver, and nothing that grows with reviews or terms is broadcast by force:
Spark picks the join by measured sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.operators.nmf import EPS, least_squares
from reviewlake.session import ensure_checkpoint_dir, ship_package, stored

SIDES = ("review_id", "index")


@dataclass
class CorpusNMF:
    """Topic weights ``f`` of each term (``index``) and review (``review_id``), and the loss after each pass."""

    terms: DataFrame
    reviews: DataFrame
    losses: list[float]


def times(entries: DataFrame, factor: DataFrame, side: str, k: int) -> DataFrame:
    """``(side, f)``: the matrix, or its transpose, times a factor of the other side."""
    other = SIDES[1 - SIDES.index(side)]
    sums = [F.sum(F.col("weight") * F.col("f")[j]) for j in range(k)]
    return entries.join(factor, other).groupBy(side).agg(F.array(*sums).alias("f"))


def gram(factor: DataFrame, k: int) -> np.ndarray:
    """The k x k sums of products of a factor's columns over all rows, added up in each task first."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            rows = batch.column("f").flatten().to_numpy().reshape(-1, k)
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(range(k * k), pa.int32()), "value": pa.array(total.ravel())})

    sums = factor.select("f").mapInArrow(part, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros(k * k)
    for row in sums.collect():
        total[row["cell"]] = row["value"]
    return total.reshape(k, k)


def turned(factor: DataFrame, matrix: np.ndarray) -> DataFrame:
    """The factor times a small matrix."""

    @F.pandas_udf("array<double>")
    def turn(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.vstack(rows.to_list()) @ matrix)) if len(rows) else rows

    return factor.withColumn("f", turn("f"))


def orthonormal(factor: DataFrame, k: int) -> DataFrame:
    """The factor's columns turned into orthonormal ones; directions without length become zero."""
    sizes, axes = np.linalg.eigh(gram(factor, k))
    scale = np.where(sizes > sizes.max() * 1e-12, 1 / np.sqrt(np.maximum(sizes, 1e-300)), 0.0)
    return turned(factor, axes * scale)


def spectral_start(entries: DataFrame, k: int, mean: float, seed: int, rounds: int = 3) -> DataFrame:
    """Term weights from the leading singular vectors (NNDSVDa).

    Subspace iteration from seeded random weights finds the vectors. Of each
    pair, the parts of one sign that carry more weight are kept; zeros become
    the mean of the matrix.
    """
    random = [F.xxhash64("index", F.lit(j), F.lit(seed)) / float(2**63) for j in range(k)]
    right = entries.select("index").distinct().withColumn("f", F.array(*random))
    for _ in range(rounds):
        longer = stored(times(entries, times(entries, right, "review_id", k), "index", k), "nmf-terms")
        right = stored(orthonormal(longer, k), "nmf-terms")
    left = stored(times(entries, right, "review_id", k), "nmf-reviews")
    axes = np.linalg.eigh(gram(left, k))[1][:, ::-1]
    left, right = (turned(side, axes) for side in (left, right))

    def lengths(side: DataFrame, sign: int) -> np.ndarray:
        parts = [F.sqrt(F.sum(F.greatest(sign * F.col("f")[j], F.lit(0.0)) ** 2)) for j in range(k)]
        return np.array(side.agg(F.array(*parts).alias("parts")).first()["parts"])

    up, down = (lengths(left, sign) * lengths(right, sign) for sign in (1, -1))
    signs = np.where(up >= down, 1, -1)
    # The reviews' vectors still carry the singular values, so one root of them is already in the product.
    size = np.sqrt(np.maximum(up, down)) / np.maximum(np.where(signs > 0, lengths(right, 1), lengths(right, -1)), EPS)
    kept = [F.col("f")[j] * float(signs[j] * size[j]) for j in range(k)]
    return right.withColumn("f", F.array(*[F.when(c > EPS, c).otherwise(F.lit(mean)) for c in kept]))


def best_weights(products: DataFrame, other_gram: np.ndarray) -> DataFrame:
    """Add ``f``, the non-negative weights of each row that fit best to its ``products`` with the other side."""

    @F.pandas_udf("array<double>")
    def solve(rows: pd.Series) -> pd.Series:
        return pd.Series(list(least_squares(np.vstack(rows.to_list()), other_gram))) if len(rows) else rows

    return products.withColumnRenamed("f", "product").withColumn("f", solve("product"))


def fit_corpus_nmf(
    weights: DataFrame, vocab_size: int, k: int = 12, max_passes: int = 300, tol: float = 1e-4, seed: int = 42
) -> CorpusNMF:
    """Factorise ``weights(review_id, index, weight)`` into ``k`` topics.

    A pass finds the best review weights for the present term weights, then
    the best term weights for those, so the squared error never grows. It
    ends when a pass gains less than ``tol`` of the first error.
    """
    spark = weights.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    entries = stored(weights.select("review_id", "index", "weight"), "nmf-matrix")
    totals = entries.agg(F.sum("weight").alias("sum"), F.sum(F.col("weight") ** 2).alias("squares"), F.countDistinct("review_id").alias("n")).first()
    if not totals["n"]:
        raise ValueError("the corpus has no document with a vocabulary term")
    by_term = stored(spectral_start(entries, k, totals["sum"] / totals["n"] / vocab_size, seed), "nmf-terms")
    term_gram = gram(by_term, k)
    by_review, losses = None, []
    for _ in range(max_passes):
        reviews = stored(best_weights(times(entries, by_term.select("index", "f"), "review_id", k), term_gram), "nmf-reviews")
        review_gram = gram(reviews, k)
        terms = stored(best_weights(times(entries, reviews.select("review_id", "f"), "index", k), review_gram), "nmf-terms")
        crossed = terms.agg(F.sum(sum(F.col("f")[j] * F.col("product")[j] for j in range(k))).alias("sum")).first()["sum"]
        new_gram = gram(terms, k)
        loss = max(totals["squares"] - 2 * crossed + float((review_gram * new_gram).sum()), 0.0)
        if losses and loss > losses[-1]:
            break
        by_term, term_gram, by_review = terms, new_gram, reviews
        losses.append(loss)
        if len(losses) > 1 and losses[-2] - losses[-1] <= tol * losses[0]:
            break
    return CorpusNMF(by_term.select("index", "f"), by_review.select("review_id", "f"), losses)


def topic_terms(model: CorpusNMF, vocabulary: DataFrame, n: int) -> DataFrame:
    """The ``n`` heaviest terms of each topic, ties by term; every task sends at most ``n`` rows a topic on."""
    heaviest = Window.partitionBy("topic_id").orderBy(F.desc("weight"), "index")
    weights = model.terms.select("index", F.posexplode("f").alias("topic_id", "weight"))
    top = weights.withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= n)
    return top.join(vocabulary.select("term", "index"), "index").select("topic_id", "rank", "term", "weight")
