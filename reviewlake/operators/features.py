"""Per-review features, enrichment, samples and the train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import digest_key, numbered, strip_ws, word_count
from reviewlake.session import ensure_checkpoint_dir

SENTIMENTS = ["negative", "neutral", "positive"]


def full_text() -> F.Column:
    """Headline and body in one text without outer white space; a missing part is empty."""
    return strip_ws(F.concat(F.coalesce("summary", F.lit("")), F.lit(" "), F.coalesce("reviewText", F.lit(""))))


def review_features(analysed: DataFrame) -> DataFrame:
    """Filled text fields, combined text, lengths, sentiment and flags (table F).

    ``word_len`` and ``char_len`` measure the body only. A null rating is
    'positive' and neither bad nor good.
    """
    summary = F.coalesce(F.col("summary"), F.lit(""))
    body = F.coalesce(F.col("reviewText"), F.lit(""))
    overall = F.col("overall")
    return analysed.select(
        "review_id",
        "asin",
        "overall",
        summary.alias("summary"),
        body.alias("reviewText"),
        F.coalesce(F.col("verified"), F.lit(False)).alias("verified"),
        full_text().alias("text"),
        word_count(body).cast("int").alias("word_len"),
        F.char_length(body).cast("int").alias("char_len"),
        F.when(overall <= 2, "negative").when(overall == 3, "neutral").otherwise("positive").alias("sentiment"),
        F.coalesce(overall <= 2, F.lit(False)).alias("is_bad_review"),
        F.coalesce(overall >= 4, F.lit(False)).alias("is_good_review"),
    )


def enrich_reviews(features: DataFrame, metadata: DataFrame) -> DataFrame:
    """Attach title, brand, product mean and count to every review (left join).

    ``metadata`` holds one row per product, so the join never repeats a review.
    """
    meta = metadata.select(
        "asin",
        "title",
        "brand",
        F.col("avg_rating").alias("product_avg_rating"),
        F.col("review_count").alias("product_review_count"),
    )
    return features.join(meta, "asin", "left").select(
        "review_id",
        "asin",
        "overall",
        "sentiment",
        "verified",
        "word_len",
        "title",
        "brand",
        "product_avg_rating",
        "product_review_count",
    )


def complaint_corpus(features: DataFrame, more_than_chars: int = 30) -> DataFrame:
    """Bad reviews whose combined text is longer than ``more_than_chars`` (table K)."""
    return features.where(F.col("is_bad_review") & (F.char_length("text") > more_than_chars)).select(
        "review_id", "asin", "text"
    )


def sample_rows(df: DataFrame, n: int, purpose: str, seed: int = 42, id_col: str = "review_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows with the smallest seeded digest.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each partition
    keeps its own best ``n`` and only those reach the final merge.
    """
    key = digest_key(id_col, purpose, seed)
    return df.withColumn("_key", key).orderBy("_key", id_col).limit(n).drop("_key")


def stratified_split(
    features: DataFrame, label: str = "sentiment", test: float = 0.2, seed: int = 42, purpose: str = "split"
) -> DataFrame:
    """Mark ``rint(test * class size)`` rows per class as 'test', the rest 'train'.

    Ranking inside one window per class would run each class in one task.
    Instead rows are bucketed by the first three hex digits of their digest:
    counts per (class, bucket) form a table of at most 4,096 rows per class
    whose running totals give each bucket's offset, and rows are ranked only
    inside their bucket.
    """
    base = features.where(F.col("text").isNotNull() & F.col(label).isNotNull()).select(
        "review_id", F.col(label).alias("_label")
    )
    keyed = base.withColumn("_key", digest_key("review_id", purpose, seed)).withColumn(
        "_bucket", F.substring("_key", 1, 3)
    )
    buckets = keyed.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_label")
    offsets = buckets.select(
        "_label",
        "_bucket",
        F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
        F.rint(F.lit(test) * F.sum("_n").over(whole)).alias("_test_n"),
    )
    inner = Window.partitionBy("_label", "_bucket").orderBy("_key", "review_id")
    ranked = keyed.withColumn("_rank", F.row_number().over(inner)).join(
        F.broadcast(offsets), ["_label", "_bucket"]
    )
    return ranked.select(
        "review_id",
        F.col("_label").alias(label),
        F.when(F.col("_offset") + F.col("_rank") <= F.col("_test_n"), "test").otherwise("train").alias("split"),
    )


def with_folds(rows: DataFrame, folds: int = 3, label: str = "sentiment", seed: int = 42, purpose: str = "folds") -> DataFrame:
    """Add ``fold`` from 0: each class is dealt out in the order of its rows' digests, as evenly as possible."""
    ensure_checkpoint_dir(rows.sparkSession)
    keyed = rows.withColumn("_key", digest_key("review_id", purpose, seed))
    dealt = numbered(keyed, ["_key", "review_id"], "_place", within=(label,))
    return dealt.withColumn("fold", (F.col("_place") % folds).cast("int")).drop("_key", "_place")
