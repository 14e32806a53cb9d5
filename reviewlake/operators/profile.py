"""Review-level profiles: sentiment mix, rates, lengths and the verified split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import rate, rnd

BAD_GROUP = "bad_review(overall<=2)"
NON_BAD_GROUP = "non_bad_review(overall>2)"


def sentiment_share(features: DataFrame) -> DataFrame:
    """Reviews per sentiment class and their share of all reviews (4 dp)."""
    counts = features.groupBy("sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return counts.select("sentiment", "reviews", rnd(F.col("reviews") / total, 4).alias("share"))


def review_rates(features: DataFrame) -> DataFrame:
    """Overall bad and good review shares (4 dp); null ratings count as neither."""
    return features.agg(
        F.count(F.lit(1)).alias("reviews"),
        rnd(rate(F.col("overall") <= 2), 4).alias("bad_rate"),
        rnd(rate(F.col("overall") >= 4), 4).alias("good_rate"),
    )


def _length_summary(features: DataFrame, group: F.Column, name: str) -> DataFrame:
    return features.groupBy(group.alias(name)).agg(
        F.count(F.lit(1)).alias("n"),
        rnd(F.avg("word_len"), 2).alias("avg_word_len"),
        F.median("word_len").cast("double").alias("med_word_len"),
        rnd(rate(F.col("verified")), 4).alias("verified_rate"),
    )


def feature_summary_by_sentiment(features: DataFrame) -> DataFrame:
    """Per sentiment: count, mean and exact median body length, verified share."""
    return _length_summary(features, F.col("sentiment"), "sentiment")


def feature_summary_by_bad_flag(features: DataFrame) -> DataFrame:
    """Bad against non-bad reviews: count, mean and median length, verified share."""
    group = F.when(F.col("is_bad_review"), BAD_GROUP).otherwise(NON_BAD_GROUP)
    return _length_summary(features, group, "group")


def verified_summary(features: DataFrame) -> DataFrame:
    """Per verified flag (Yes/No): count, mean rating, bad rate and mean length."""
    return features.groupBy(F.when(F.col("verified"), "Yes").otherwise("No").alias("verified")).agg(
        F.count(F.lit(1)).alias("review_count"),
        rnd(F.avg("overall"), 3).alias("mean_rating"),
        rnd(rate(F.col("overall") <= 2), 4).alias("bad_review_rate"),
        rnd(F.avg("word_len"), 2).alias("mean_word_len"),
    )


def verified_gap(features: DataFrame) -> DataFrame:
    """Verified share and the verified-minus-unverified gaps, in one aggregate."""
    v = F.col("verified")
    bad = F.coalesce(F.col("overall") <= 2, F.lit(False)).cast("double")

    def gap(x):
        return F.avg(F.when(v, x)) - F.avg(F.when(~v, x))

    agg = features.agg(
        F.count_if(v).alias("verified_reviews"),
        F.count_if(~v).alias("unverified_reviews"),
        F.count(F.lit(1)).alias("_n"),
        gap(F.col("overall")).alias("_rating"),
        gap(bad).alias("_bad"),
        gap(F.col("word_len").cast("double")).alias("_len"),
    )
    return agg.select(
        F.col("verified_reviews").cast("bigint"),
        F.col("unverified_reviews").cast("bigint"),
        rnd(F.try_divide(F.lit(100.0) * F.col("verified_reviews"), F.col("_n")), 1).alias("verified_pct"),
        rnd(F.col("_rating"), 3).alias("rating_gap"),
        rnd(F.lit(100.0) * F.col("_bad"), 2).alias("bad_rate_gap_points"),
        rnd(F.col("_len"), 2).alias("word_len_gap"),
    )


def rating_share_by_verified(features: DataFrame) -> DataFrame:
    """Reviews per (verified, star) and their share of the verified group.

    Combinations that do not occur are filled with 0; the denominator
    includes rows without a rating.
    """
    counts = features.groupBy("verified", "overall").agg(F.count(F.lit(1)).alias("reviews"))
    # Both inputs of the grid are aggregates: at most two flags times the
    # distinct star values, so the set of stars travels inside each group row.
    stars = F.collect_set("overall").over(Window.partitionBy())
    groups = (
        counts.withColumn("_stars", stars)
        .groupBy("verified")
        .agg(F.sum("reviews").alias("_total"), F.first("_stars").alias("_stars"))
    )
    grid = groups.select("verified", "_total", F.explode("_stars").alias("overall"))
    rated = counts.where(F.col("overall").isNotNull())
    filled = grid.join(rated, ["verified", "overall"], "left")
    return filled.select(
        "verified",
        "overall",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
        (F.coalesce(F.col("reviews"), F.lit(0)) / F.col("_total")).alias("proportion"),
    )
