"""Brand rankings and per-scope product leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import rnd


def _top(df: DataFrame, order: list, n: int, partition: list | None = None) -> DataFrame:
    """First ``n`` rows by ``order`` (per ``partition``) with a 1-based rank.

    ``row_number() <= n`` plans as a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def brand_bad_products(normalized: DataFrame, min_products: int = 3, n: int = 15) -> DataFrame:
    """Brands (except 'Unknown') ranked by the share of their products in the bad band."""
    per_brand = (
        normalized.where(F.col("brand") != "Unknown")
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("products"),
            F.count_if(F.col("quality_band") == "bad_product").alias("bad_products"),
            rnd(F.avg("avg_rating"), 2).alias("avg_rating"),
        )
        .where(F.col("products") >= min_products)
        .withColumn("bad_pct", rnd(F.lit(100.0) * F.col("bad_products") / F.col("products"), 1))
    )
    ranked = _top(per_brand, [F.col("bad_pct").desc(), F.col("brand").asc()], n)
    return ranked.select(
        "rank", "brand", "products", F.col("bad_products").cast("bigint"), "avg_rating", "bad_pct"
    )


def brand_bad_reviews(quality: DataFrame, min_reviews: int = 200, n: int = 10) -> DataFrame:
    """Brands with the highest unweighted mean bad-review rate of their products (table B).

    Rounded inputs are summed as integer thousandths so the ranking does not
    depend on the order in which partial sums are combined.
    """
    thousandths = F.rint(F.col("bad_review_rate") * 1000).cast("bigint")
    rating_k = F.rint(F.col("avg_rating") * 1000).cast("bigint")
    per_brand = (
        quality.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.countDistinct("asin").alias("products"),
            F.sum("reviews").alias("total_reviews"),
            (F.sum(thousandths) / F.count("bad_review_rate") / 1000.0).alias("avg_bad_rate"),
            (F.sum(rating_k) / F.count("avg_rating") / 1000.0).alias("avg_rating"),
        )
        .where(F.col("total_reviews") >= min_reviews)
    )
    order = [F.col("avg_bad_rate").desc_nulls_last(), F.col("total_reviews").desc(), F.col("brand").asc()]
    ranked = _top(per_brand, order, n)
    return ranked.select(
        "rank",
        "brand",
        "products",
        F.col("total_reviews").cast("bigint"),
        rnd(F.col("avg_bad_rate"), 3).alias("avg_bad_rate"),
        rnd(F.col("avg_rating"), 3).alias("avg_rating"),
    )


def brand_profile(brands: DataFrame, min_reviews: int = 500, n: int = 15) -> DataFrame:
    """High-volume brands of a brand table, by bad rate then volume."""
    order = [F.col("avg_bad_rate").desc_nulls_last(), F.col("total_reviews").desc(), F.col("brand").asc()]
    kept = brands.where(F.col("total_reviews") >= min_reviews)
    return _top(kept, order, n).select("brand", "avg_rating", "avg_bad_rate", "total_reviews")


def brand_facets(quality: DataFrame, n: int = 300) -> DataFrame:
    """Sorted distinct non-empty brands, cut after sorting."""
    brands = quality.where(F.col("brand").isNotNull() & (F.col("brand") != "")).select("brand").distinct()
    return _top(brands, [F.col("brand").asc()], n).select("rank", "brand")


def negative_leaderboard(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Top products by negative share, over all rows ('ALL') and within each brand.

    A product has a single brand, so its statistics are the same in both
    scopes: they are aggregated once and ranked twice.
    """
    rows = enriched.where(F.col("title").isNotNull() & F.col("brand").isNotNull())
    stats = rows.groupBy("asin", "title", "brand").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("avg_rating"),
        F.avg((F.col("sentiment") == "negative").cast("double")).alias("neg_rate"),
        F.avg(F.col("verified").cast("double")).alias("verified_rate"),
        F.avg("word_len").alias("avg_word_len"),
    )
    scoped = stats.withColumn("scope", F.explode(F.array_distinct(F.array(F.lit("ALL"), F.col("brand")))))
    order = [F.col("neg_rate").desc_nulls_last(), F.col("reviews").desc(), F.col("asin").asc()]
    ranked = _top(scoped, order, n, ["scope"])
    return ranked.select(
        "scope",
        "rank",
        "asin",
        "title",
        "brand",
        "reviews",
        rnd(F.col("avg_rating"), 3).alias("avg_rating"),
        rnd(F.col("neg_rate"), 3).alias("neg_rate"),
        rnd(F.col("verified_rate"), 3).alias("verified_rate"),
        rnd(F.col("avg_word_len"), 2).alias("avg_word_len"),
    )


def filter_facets(df: DataFrame, brand: str = "ALL", band: str = "ALL", sentiment: str = "ALL") -> DataFrame:
    """Exact, case-sensitive facet equality; 'ALL' skips a facet.

    Facets missing from ``df`` are ignored, so the same call serves product
    tables (brand, band) and review tables (brand, sentiment).
    """
    for col, value in (("brand", brand), ("quality_band", band), ("sentiment", sentiment)):
        if value != "ALL" and col in df.columns:
            df = df.where(F.col(col) == value)
    return df


def facet_counts(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Products and reviews behind every choice of brand, quality band and sentiment that has any.

    Each facet also offers 'ALL', which every review matches; a brand that is
    null, empty or spelled 'ALL' counts only there. ``products`` holds one row
    per product, so reviews are summed per product and sentiment first, and
    each product then meets at most two choices per facet.
    """
    everything = F.lit("ALL")
    per_product = reviews.groupBy("asin", "sentiment").agg(F.count(F.lit(1)).alias("reviews"))
    total = per_product.groupBy("asin").agg(F.sum("reviews").alias("reviews")).select("asin", everything.alias("sentiment"), "reviews")
    named = per_product.where(F.col("sentiment").isNotNull()).unionByName(total).join(
        products.select("asin", "brand", "quality_band"), "asin", "left"
    )
    brand = F.when(F.col("brand") != "", F.col("brand"))
    for name, value in (("brand", brand), ("quality_band", F.col("quality_band"))):
        choices = F.array_distinct(F.array_compact(F.array(everything, value)))
        named = named.withColumn(name, F.explode(choices))
    return named.groupBy("brand", "quality_band", "sentiment").agg(
        F.count(F.lit(1)).alias("products"), F.sum("reviews").alias("reviews")
    )


def sentiment_leaderboard(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Products with the most reviews of each sentiment, over all rows ('ALL') and within each brand."""
    rows = enriched.where(F.col("title").isNotNull() & F.col("brand").isNotNull())
    stats = rows.groupBy("sentiment", "asin", "title", "brand").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("avg_rating"),
        F.avg(F.col("verified").cast("double")).alias("verified_rate"),
        F.avg("word_len").alias("avg_word_len"),
    )
    # A brand spelled like the whole-catalog scope has no scope of its own.
    scopes = F.array_distinct(F.array(F.lit("ALL"), F.col("brand")))
    ranked = _top(
        stats.withColumn("scope", F.explode(scopes)), [F.col("reviews").desc(), F.col("asin").asc()], n, ["scope", "sentiment"]
    )
    return ranked.select(
        "scope", "sentiment", "rank", "asin", "title", "brand", "reviews",
        rnd(F.col("avg_rating"), 3).alias("avg_rating"),
        rnd(F.col("verified_rate"), 3).alias("verified_rate"),
        rnd(F.col("avg_word_len"), 2).alias("avg_word_len"),
    )


def brand_verified_gap(enriched: DataFrame, margin: float = 5.0) -> DataFrame:
    """Verified-minus-unverified gaps per brand; beyond ``margin`` points of bad reviews they diverge."""
    verified = F.col("verified")
    bad = F.coalesce(F.col("overall") <= 2, F.lit(False)).cast("double")

    def gap(value: F.Column) -> F.Column:
        return F.avg(F.when(verified, value)) - F.avg(F.when(~verified, value))

    gaps = enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count_if(verified).alias("verified_reviews"),
        F.count_if(~verified).alias("unverified_reviews"),
        rnd(gap(F.col("overall")), 3).alias("rating_gap"),
        rnd(100 * gap(bad), 2).alias("bad_rate_gap_points"),
    )
    return gaps.withColumn("diverges", F.coalesce(F.abs("bad_rate_gap_points") > margin, F.lit(False)))
