"""How the complaints about a product change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import rnd
from reviewlake.operators.risk import risk_score

LEVELS = ["LOW RISK", "MEDIUM RISK", "HIGH RISK"]


def _is_bad() -> F.Column:
    return F.coalesce(F.col("overall") <= 2, F.lit(False))


def _per_time(reviews: DataFrame, time: str, min_reviews: int) -> DataFrame:
    """Sums of each product and time, those of all earlier times and those of the whole product.

    Reviews are summed before the window, which therefore holds one row for
    each time at which a product was reviewed, however many reviews it has.
    """
    sums = reviews.groupBy("asin", time).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_bad()).alias("bad"),
        F.sum("overall").alias("stars"), F.count("overall").alias("rated"),
    )
    whole = Window.partitionBy("asin")
    before = whole.orderBy(time).rowsBetween(Window.unboundedPreceding, -1)
    names = ["n", "bad", "stars", "rated"]
    return sums.select(
        "*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in names],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in names],
    ).where(F.col("n_all") >= min_reviews)


def quality_shifts(reviews: DataFrame, min_reviews: int = 200, min_side: int = 30) -> DataFrame:
    """The day that divides each product's reviews into the most different shares of bad ones.

    ``reviews`` is ``(asin, overall, day)``. Any day with a review may divide
    them, if ``min_side`` lie before it and as many from it on. The strength is
    the chi-square statistic of a review's side against its being bad.
    """
    days = _per_time(reviews, "day", min_reviews)
    n1, b1, n, b = (F.col(c) for c in ("n_before", "bad_before", "n_all", "bad_all"))
    n2, b2 = n - n1, b - b1
    # Days are ranked before the factors that all days of a product share, so that equal divisions stay exactly equal.
    gap = (b1 * n2 - b2 * n1).cast("double")
    contrast = gap * gap / (n1.cast("double") * n2)
    strength = F.when((b == 0) | (b == n), 0.0).otherwise(contrast * n / (b.cast("double") * (n - b)))
    sides = days.where((n1 >= min_side) & (n2 >= min_side)).select(
        "asin", F.col("day").alias("shift_day"), n1.alias("rows_before"), n2.alias("rows_after"),
        (b1 / n1).alias("bad_rate_before"), (b2 / n2).alias("bad_rate_after"), strength.alias("strength"), contrast.alias("_contrast"),
    )
    order = Window.partitionBy("asin").orderBy(F.col("_contrast").desc(), "shift_day")
    return sides.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank", "_contrast")


def halves(reviews: DataFrame, min_reviews: int = 200) -> DataFrame:
    """Bad-review rates of each product's older and newer reviews, and the mean rating of the older ones.

    ``reviews`` is ``(review_id, asin, overall, unixReviewTime)``. The older half
    ends at some time of the product; only reviews of that very time are ranked
    by id to divide them, the others are summed.
    """
    times = _per_time(reviews, "unixReviewTime", min_reviews).withColumn("wanted", F.floor(F.col("n_all") / 2) - F.col("n_before"))
    middle = times.where((F.col("wanted") >= 0) & (F.col("wanted") < F.col("n")))
    place = F.row_number().over(Window.partitionBy("asin").orderBy("review_id"))
    at_middle = reviews.join(middle.select("asin", "unixReviewTime", "wanted"), ["asin", "unixReviewTime"])
    older = at_middle.withColumn("place", place).where(F.col("place") <= F.col("wanted")).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is_bad()).alias("bad"),
        F.sum("overall").alias("stars"), F.count("overall").alias("rated"),
    )
    joined = middle.drop("n", "bad", "stars", "rated").join(older, "asin", "left")
    n, bad, stars, rated = (F.col(f"{c}_before") + F.coalesce(F.col(c), F.lit(0)) for c in ("n", "bad", "stars", "rated"))
    return joined.select(
        "asin", (bad / n).alias("older_bad_rate"), ((F.col("bad_all") - bad) / (F.col("n_all") - n)).alias("newer_bad_rate"),
        rnd(F.coalesce(F.try_divide(stars, rated), F.lit(0.0)), 3).alias("avg_rating"),
    )


def risk_levels_of_halves(products: DataFrame) -> DataFrame:
    """The risk level that each product's older reviews give it, beside the rates of both halves."""
    scores = risk_score(products.select("asin", "avg_rating"), products.select("asin", F.col("older_bad_rate").alias("bad_rate")))
    return products.join(scores, "asin").select("asin", "risk_level", "older_bad_rate", "newer_bad_rate")


def backtest(levels: DataFrame) -> DataFrame:
    """Mean bad-review rates before and after per risk level; levels without a product keep their row."""
    spark = levels.sparkSession
    means = levels.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("products"), F.avg("older_bad_rate").alias("older_bad_rate"),
        F.avg("newer_bad_rate").alias("newer_bad_rate"),
    )
    every = spark.createDataFrame([(level,) for level in LEVELS], "risk_level string")
    return every.join(means, "risk_level", "left").select(
        "risk_level", F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "older_bad_rate", "newer_bad_rate"
    )
