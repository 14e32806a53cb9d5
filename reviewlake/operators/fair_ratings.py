"""Product ratings without the habits of strict and lenient reviewers.

Each product has a rating and each reviewer a leniency; their sum should meet
the stars. Leniencies are shrunk towards zero, so a reviewer with few reviews
explains little. The reviewers can be taken out of the equations, which leaves
one linear system over the products. Conjugate gradients solve it with joins
and sums: a step sends the products' values to their reviewers and back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import ensure_checkpoint_dir, stored


def total(rows: DataFrame, **sums: Column) -> dict[str, float]:
    found = rows.agg(*[F.sum(c).alias(name) for name, c in sums.items()]).first()
    return {name: found[name] or 0.0 for name in sums}


def adjusted_ratings(
    reviews: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-10, max_steps: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Products ``(asin, reviews, avg_rating, adjusted_rating)`` and reviewers ``(reviewerID, reviews, leniency)``.

    Both minimise the squared error over ``reviews(asin, reviewerID, overall)``
    plus ``shrinkage`` times the squared leniencies. Reviews without stars take
    no part; those without a reviewer count with leniency zero. The steps end
    when the error of the equations has shrunk by ``tolerance``.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    rated = reviews.where(F.col("overall").isNotNull()).groupBy("asin", "reviewerID")
    pairs = stored(rated.agg(F.count("*").alias("n"), F.sum("overall").alias("stars")), "reviewer-pairs")

    def leniencies(products: DataFrame, stars: Column) -> DataFrame:
        """What each reviewer's ``stars`` exceed the products' ``value`` by, shrunk."""
        left = F.sum(stars - F.col("n") * F.col("value")) / (F.sum("n") + shrinkage)
        found = pairs.where(F.col("reviewerID").isNotNull()).join(products.select("asin", "value"), "asin")
        return found.groupBy("reviewerID").agg(F.sum("n").alias("reviews"), left.alias("leniency"))

    def given(reviewers: DataFrame) -> DataFrame:
        """The sum of leniencies over each product's reviews."""
        return pairs.join(reviewers.select("reviewerID", "leniency"), "reviewerID").groupBy("asin").agg(
            F.sum(F.col("n") * F.col("leniency")).alias("given")
        )

    products = pairs.groupBy("asin").agg(F.sum("n").alias("reviews"), (F.sum("stars") / F.sum("n")).alias("avg_rating"))
    products = stored(products, "product-means")
    # At the plain means, a product's equation is wrong by what its reviewers' leniencies add up to.
    start = given(leniencies(products.withColumn("value", F.col("avg_rating")), F.col("stars")))
    error = -F.coalesce("given", F.lit(0.0))
    state = products.join(start, "asin", "left").select(
        *products.columns, F.col("avg_rating").alias("rating"), error.alias("error"), (error / F.col("reviews")).alias("step")
    )
    state = stored(state, "fair-ratings")
    size = F.col("error") ** 2 / F.col("reviews")
    left = first = total(state, size=size)["size"]
    for _ in range(max_steps):
        if left <= tolerance**2 * first:
            break
        back = given(leniencies(state.withColumn("value", F.col("step")), F.lit(0.0)))
        turned = F.col("reviews") * F.col("step") + F.coalesce("given", F.lit(0.0))
        moved = stored(state.join(back, "asin", "left").withColumn("turned", turned).drop("given"), "fair-ratings")
        length = left / total(moved, along=F.col("step") * F.col("turned"))["along"]
        state = moved.withColumns({
            "rating": F.col("rating") + length * F.col("step"), "error": F.col("error") - length * F.col("turned"),
        }).drop("turned")
        before, left = left, total(state, size=size)["size"]
        state = state.withColumn("step", F.col("error") / F.col("reviews") + left / before * F.col("step"))
    reviewers = leniencies(state.withColumn("value", F.col("rating")), F.col("stars"))
    return state.select(*products.columns, F.col("rating").alias("adjusted_rating")), reviewers
