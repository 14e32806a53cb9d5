"""What each kind of complaint costs a product in stars."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import attach_scalars, word_tokens


def with_mentions(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Reviews with ``mentioned``, the sorted complaint categories whose keywords are among the words of ``text``.

    The lexicon is a short list kept by hand; it reaches every row as one
    value, so the reviews are neither exploded into words nor shuffled.
    """
    topics = lexicon.where(F.col("kind") == "topic").groupBy("label").agg(F.collect_set(F.lower("keyword")).alias("words"))
    one = topics.agg(F.sort_array(F.collect_list(F.struct("label", "words"))).alias("_categories"))

    def hit(tokens: F.Column) -> F.Column:
        found = F.filter("_categories", lambda c: F.coalesce(F.arrays_overlap(tokens, c["words"]), F.lit(False)))
        return F.transform(found, lambda c: c["label"])

    # As the element of an array the tokens are taken from a text once, not once for each category.
    mentioned = F.transform(F.array(F.array_distinct(word_tokens("text"))), hit)[0]
    return attach_scalars(reviews, one).withColumn("mentioned", mentioned).drop("_categories")


def star_effects(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Least-squares effect of each complaint category on ``overall``, with one constant per product.

    Reviews are first counted per product and set of categories. The sums that
    the fit needs follow from those counts, and only one number for each pair
    of categories leaves the cluster. A category that the data cannot tell from
    the products or from other categories has a null effect.
    """
    spark = reviews.sparkSession
    rated = reviews.where(F.col("overall").isNotNull())
    sets = with_mentions(rated, lexicon).groupBy("asin", "mentioned").agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("stars"))
    sets = sets.checkpoint()
    products = sets.groupBy("asin").agg(F.sum("n").alias("all_n"), F.sum("stars").alias("all_stars"))
    single = sets.select("asin", "n", "stars", "mentioned", F.explode("mentioned").alias("a"))
    pairs = single.select("a", F.explode("mentioned").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").cast("double").alias("value"))

    sums = single.groupBy("asin", "a").agg(F.sum("n").alias("n"), F.sum("stars").alias("stars")).join(products, "asin")
    other = sums.select("asin", F.col("a").alias("b"), F.col("n").alias("other_n"))
    shared = sums.join(other, "asin").groupBy("a", "b").agg(F.sum(-F.col("n") * F.col("other_n") / F.col("all_n")).alias("value"))
    slopes = sums.groupBy("a").agg(
        F.sum(F.col("stars") - F.col("n") * F.col("all_stars") / F.col("all_n")).alias("slope"), F.sum("n").alias("reviews")
    )

    labels = sorted(r.label for r in lexicon.where(F.col("kind") == "topic").select("label").distinct().collect())
    at = {label: i for i, label in enumerate(labels)}
    moments, slope, counts = np.zeros((len(labels), len(labels))), np.zeros(len(labels)), [0] * len(labels)
    for row in pairs.unionByName(shared).collect():
        moments[at[row.a], at[row.b]] += row.value
    for row in slopes.collect():
        slope[at[row.a]], counts[at[row.a]] = row.slope, row.reviews
    effects = solve(moments, slope, np.array(counts, float))
    rows = [(label, count, effect) for label, count, effect in zip(labels, counts, effects)]
    return spark.createDataFrame(rows, "category string, reviews bigint, star_effect double")


def solve(moments: np.ndarray, slope: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> list[float | None]:
    """Coefficients of the normal equations; None for each that is not determined by them."""
    if not len(slope):
        return []
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    values, vectors = np.linalg.eigh(moments * np.outer(scale, scale))
    free = values <= tolerance
    inverse = np.where(free, 0, 1 / np.where(free, 1, values))
    found = scale * (vectors @ (inverse * (vectors.T @ (scale * slope))))
    loose = (vectors[:, free] ** 2).sum(axis=1) > tolerance
    return [None if undetermined else float(value) for value, undetermined in zip(found, loose)]
