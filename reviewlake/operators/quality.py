"""Product quality: per-product statistics, bands, labels and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import rate, rnd

BANDS = ["bad_product", "mid_product", "good_product"]
LABELS = ["bad", "mediocre", "good"]


def quality_band(avg_rating, bad: float = 2.0, good: float = 4.0):
    """Band of a (rounded) mean rating: <= bad, >= good, else mid (null is mid)."""
    r = F.col(avg_rating) if isinstance(avg_rating, str) else avg_rating
    return F.when(r <= bad, "bad_product").when(r >= good, "good_product").otherwise("mid_product")


def product_label(avg_rating, bad_below: float = 3.0, good: float = 4.0):
    """Label of an unrounded mean: < bad_below bad, >= good good, else mediocre."""
    r = F.col(avg_rating) if isinstance(avg_rating, str) else avg_rating
    return F.when(r < bad_below, "bad").when(r >= good, "good").otherwise("mediocre")


def product_stats(analysed: DataFrame) -> DataFrame:
    """Per product: reviews, mean rating and bad/good/verified rates at 3 dp, band."""
    o = F.col("overall")
    stats = analysed.groupBy("asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        rnd(F.avg(o), 3).alias("avg_rating"),
        rnd(rate(o <= 2), 3).alias("bad_review_rate"),
        rnd(rate(o >= 4), 3).alias("good_review_rate"),
        rnd(rate(F.col("verified")), 3).alias("verified_rate"),
    )
    return stats.withColumn("quality_band", quality_band("avg_rating"))


def product_quality(analysed: DataFrame, metadata: DataFrame) -> DataFrame:
    """Product statistics named by title and brand (table P, unordered).

    Products missing from the metadata keep null title and brand.
    """
    names = metadata.select("asin", "title", "brand")
    return product_stats(analysed).join(names, "asin", "left").select(
        "asin",
        "title",
        "brand",
        "reviews",
        "avg_rating",
        "bad_review_rate",
        "good_review_rate",
        "verified_rate",
        "quality_band",
    )


def order_quality_table(quality: DataFrame) -> DataFrame:
    """Band alphabetically, rating ascending, reviews descending, then id."""
    return quality.orderBy(
        F.col("quality_band").asc_nulls_last(),
        F.col("avg_rating").asc_nulls_last(),
        F.col("reviews").desc_nulls_last(),
        F.col("asin").asc(),
    )


def normalized_products(metadata: DataFrame) -> DataFrame:
    """Dashboard metadata (table N): filled brand and title, rounded mean, band."""
    avg = rnd(F.coalesce(F.col("avg_rating"), F.lit(0.0)), 3)
    return metadata.select(
        "asin",
        F.coalesce(F.col("title"), F.col("asin")).alias("title"),
        F.coalesce(F.col("brand"), F.lit("Unknown")).alias("brand"),
        avg.alias("avg_rating"),
        F.col("review_count").alias("reviews"),
    ).withColumn("quality_band", quality_band("avg_rating"))


def label_mix(metadata: DataFrame) -> DataFrame:
    """Count and share (1 dp) of each unrounded-mean label that occurs."""
    labelled = metadata.select(product_label("avg_rating").alias("label"))
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy())
    return counts.select("label", "products", rnd(F.lit(100.0) * F.col("products") / total, 1).alias("pct"))


def label_threshold_sensitivity(cleaned: DataFrame, minimums=(100, 200)) -> DataFrame:
    """Label mix among products meeting each minimum count, on uncapped reviews.

    Every label appears (with 0) for a minimum that has any product.
    """
    per_product = cleaned.groupBy("asin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("overall").alias("mean")
    )
    mins = F.explode(F.array(*[F.lit(int(m)) for m in minimums])).alias("min_reviews")
    labels = F.explode(F.array(*[F.lit(x) for x in LABELS])).alias("label")
    flagged = per_product.select("n", product_label("mean").alias("product_label"), mins).where(
        F.col("n") >= F.col("min_reviews")
    )
    expanded = flagged.select("min_reviews", "product_label", labels)
    counts = expanded.groupBy("min_reviews", "label").agg(
        F.count_if(F.col("product_label") == F.col("label")).alias("products"),
    )
    total = F.sum("products").over(Window.partitionBy("min_reviews"))
    return counts.select(
        F.col("min_reviews").cast("int"),
        "label",
        F.col("products").cast("bigint"),
        rnd(F.lit(100.0) * F.col("products") / total, 1).alias("pct"),
    )


def band_counts(quality: DataFrame) -> DataFrame:
    """Products per band that occurs."""
    return quality.groupBy("quality_band").agg(F.count(F.lit(1)).alias("n_products"))


def catalog_kpis(normalized: DataFrame) -> DataFrame:
    """Distinct products, products per band and the bad-product rate (1 dp)."""
    band = F.col("quality_band")
    agg = normalized.agg(
        F.countDistinct("asin").alias("total_products"),
        F.count_if(band == "bad_product").alias("bad_products"),
        F.count_if(band == "mid_product").alias("mid_products"),
        F.count_if(band == "good_product").alias("good_products"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "total_products",
        "bad_products",
        "mid_products",
        "good_products",
        rnd(F.try_divide(F.lit(100.0) * F.col("bad_products"), F.col("_rows")), 1).alias("bad_product_pct"),
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """First ``n`` rows by ``order`` with a 1-based rank (a distributed top-k)."""
    w = Window.orderBy(*order)
    return df.orderBy(*order).limit(n).withColumn("rank", F.row_number().over(w).cast("int"))


def worst_products(quality: DataFrame, n: int = 30, max_rating: float = 2.0) -> DataFrame:
    """Lowest-rated products with mean <= ``max_rating``."""
    order = [
        F.col("avg_rating").asc_nulls_last(),
        F.col("reviews").desc_nulls_last(),
        F.col("bad_review_rate").desc_nulls_last(),
        F.col("asin").asc(),
    ]
    ranked = _ranked(quality.where(F.col("avg_rating") <= max_rating), order, n)
    return ranked.select(
        "rank", "asin", "title", "brand", "reviews", "avg_rating", "bad_review_rate", "quality_band"
    )


def best_products(quality: DataFrame, n: int = 30, min_rating: float = 4.0) -> DataFrame:
    """Highest-rated products with mean >= ``min_rating``."""
    order = [F.col("avg_rating").desc_nulls_last(), F.col("reviews").desc_nulls_last(), F.col("asin").asc()]
    ranked = _ranked(quality.where(F.col("avg_rating") >= min_rating), order, n)
    return ranked.select(
        "rank", "asin", "title", "brand", "reviews", "avg_rating", "good_review_rate", "quality_band"
    )


def highest_bad_rate(quality: DataFrame, n: int = 20, label_chars: int = 45) -> DataFrame:
    """Products with the highest bad-review share, labelled by a short title."""
    order = [F.col("bad_review_rate").desc_nulls_last(), F.col("asin").asc()]
    ranked = _ranked(quality, order, n)
    return ranked.select(
        "rank",
        "asin",
        F.coalesce(F.substring("title", 1, label_chars), F.col("asin")).alias("label"),
        "bad_review_rate",
        "reviews",
    )


def bad_rate_by_product(analysed: DataFrame) -> DataFrame:
    """Unrounded share of bad reviews per product; a null rating is not bad."""
    return analysed.groupBy("asin").agg(rate(F.col("overall") <= 2).alias("bad_rate"))


def product_bad_rate(normalized: DataFrame, analysed: DataFrame) -> DataFrame:
    """Bad-review share of each dashboard product; null without reviews."""
    return normalized.select("asin").join(bad_rate_by_product(analysed), "asin", "left")


def band_baselines(spark: SparkSession, normalized: DataFrame, analysed: DataFrame) -> DataFrame:
    """Unweighted mean bad rate of the products in each band; always three rows."""
    rates = bad_rate_by_product(analysed).join(normalized.select("asin", "quality_band"), "asin", "inner")
    means = rates.groupBy("quality_band").agg(F.avg("bad_rate").alias("band_avg_bad_rate"))
    bands = spark.createDataFrame([(b,) for b in BANDS], "quality_band string")
    return bands.join(F.broadcast(means), "quality_band", "left").select(
        "quality_band", F.coalesce(F.col("band_avg_bad_rate"), F.lit(0.0)).alias("band_avg_bad_rate")
    )


def product_rating_distribution(normalized: DataFrame, analysed: DataFrame) -> DataFrame:
    """Zero-filled star counts '1'..'5' per product, with a metadata fallback.

    Ratings are truncated to integers and a null rating counts as 3. When a
    product has no counted review but metadata reports some, the whole count
    goes to its rounded (half to even) mean, clamped to 1..5.
    """
    star = F.coalesce(F.col("overall"), F.lit(3.0)).cast("int")
    counts = analysed.groupBy("asin").agg(*[F.count_if(star == s).alias(f"s{s}") for s in range(1, 6)])
    joined = normalized.select("asin", "avg_rating", "reviews").join(counts, "asin", "left")
    cells = [F.coalesce(F.col(f"s{s}"), F.lit(0)).cast("bigint") for s in range(1, 6)]
    empty = sum(cells[1:], cells[0]) == 0
    fallback_star = F.greatest(F.lit(1), F.least(F.lit(5), F.rint(F.col("avg_rating")).cast("int")))
    use_fallback = empty & (F.col("reviews") > 0)
    entries = []
    for s, cell in zip(range(1, 6), cells):
        value = F.when(use_fallback, F.when(fallback_star == s, F.col("reviews")).otherwise(F.lit(0))).otherwise(cell)
        entries += [F.lit(str(s)), value.cast("bigint")]
    return joined.select("asin", F.create_map(*entries).alias("rating_dist"))


def rating_distribution(analysed: DataFrame) -> DataFrame:
    """Reviews per non-null star value and their share of rated reviews."""
    counts = analysed.where(F.col("overall").isNotNull()).groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews")
    )
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy()))
