"""Cleaning: word filter, volume threshold, per-product cap, catalog join.

The chain is raw dump -> cleaned reviews (C) -> analysis reviews (A) ->
product metadata (M). Every step is a filter, a partial aggregate or a
ranking window keyed by product, so Spark shuffles on ``asin`` only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import digest_key, more_words_than

REVIEW_COLUMNS = ["review_id", "asin", "overall", "reviewText", "summary", "verified"]


def clean_reviews(raw: DataFrame, more_than: int = 20, also: tuple[str, ...] = ()) -> DataFrame:
    """Keep reviews whose body has more than ``more_than`` words (table C), with ``also`` as further columns.

    Rows with a null body are dropped; text is copied byte for byte.
    The filter is a narrow transformation, so it runs inside the scan stage.
    """
    return raw.where(F.col("reviewText").isNotNull() & more_words_than("reviewText", more_than)).select(
        *REVIEW_COLUMNS, *also
    )


def reviews_per_product(cleaned: DataFrame) -> DataFrame:
    """Row count per product id (exact string match)."""
    return cleaned.groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))


def cap_per_product(reviews: DataFrame, n: int = 500, seed: int = 42, purpose: str = "cap") -> DataFrame:
    """Keep the ``n`` rows of each product with the smallest seeded digest.

    ``row_number() <= n`` over a window keyed by product lets Spark insert a
    partial per-partition group limit before the shuffle, so even a product
    holding a large share of all rows sends at most ``n`` rows per map task.
    """
    order = Window.partitionBy("asin").orderBy(F.col("_key"), F.col("review_id"))
    return (
        reviews.withColumn("_key", digest_key("review_id", purpose, seed))
        .withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") <= n)
        .drop("_key", "_rn")
    )


def analysis_reviews(cleaned: DataFrame, min_reviews: int = 200, cap: int = 500, seed: int = 42) -> DataFrame:
    """Reviews of products with at least ``min_reviews`` cleaned rows, capped (table A).

    Products are ranked on ids alone. The chosen ids then fetch their texts
    through a join on the review id, which spreads a hot product over all
    tasks; only the chosen texts meet by product. There the cap counts again,
    for ids that repeat.
    """
    enough = max(cap, min_reviews)
    ids = cap_per_product(cleaned.select("asin", "review_id"), enough, seed)
    sized = ids.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("asin"))).where(F.col("_n") >= min_reviews)
    kept = cap_per_product(sized, cap, seed).select(F.col("asin").alias("_asin"), F.col("review_id").alias("_id"))
    chosen = cleaned.join(kept, F.col("review_id").eqNullSafe(F.col("_id")) & (F.col("asin") == F.col("_asin")), "left_semi")
    return cap_per_product(chosen, cap, seed).select(*REVIEW_COLUMNS)


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One catalog row per id: smallest title, then smallest brand, nulls last.

    A grouped ``min`` over a struct whose null flags come first keeps the
    choice a map-side combinable aggregate; strings compare by code point.
    """
    pick = F.min(
        F.struct(
            F.col("title").isNull().alias("tn"),
            F.col("title").alias("title"),
            F.col("brand").isNull().alias("bn"),
            F.col("brand").alias("brand"),
        )
    )
    return catalog.groupBy("asin").agg(pick.alias("_p")).select("asin", "_p.title", "_p.brand")


def product_metadata(catalog: DataFrame, analysed: DataFrame) -> DataFrame:
    """Deduplicated catalog inner-joined to each product's mean rating and count (table M).

    Reviews are aggregated to one row per product before the join.
    """
    stats = analysed.groupBy("asin").agg(
        F.avg("overall").alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
    )
    return dedupe_catalog(catalog).join(stats, "asin", "inner").select(
        "asin", "title", "brand", "avg_rating", "review_count"
    )


def cleaning_funnel(cleaned: DataFrame, min_reviews: int = 200, cap: int = 500) -> DataFrame:
    """Rows surviving the word filter, the volume threshold and the cap.

    One pass over the per-product counts gives all three figures.
    """
    counts = reviews_per_product(cleaned)
    big = F.col("reviews") >= min_reviews
    totals = counts.agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("word_filter"),
        F.coalesce(F.sum(F.when(big, F.col("reviews"))), F.lit(0)).cast("bigint").alias("min_reviews"),
        F.coalesce(F.sum(F.when(big, F.least(F.col("reviews"), F.lit(cap)))), F.lit(0))
        .cast("bigint")
        .alias("cap"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("word_filter").alias("stage"), F.col("word_filter").alias("reviews")),
                F.struct(F.lit("min_reviews").alias("stage"), F.col("min_reviews").alias("reviews")),
                F.struct(F.lit("cap").alias("stage"), F.col("cap").alias("reviews")),
            )
        ).alias("s")
    ).select("s.stage", "s.reviews")
