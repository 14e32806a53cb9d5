"""Topic mining: corpus LDA, per-product NMF, labels and actions.

LDA is MLlib's online variational LDA over the whole corpus per pass; the NMF
of the corpus is in ``corpus_nmf``. Per-product models are small dense fits
run per product group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import word_tokens
from reviewlake.operators import nmf
from reviewlake.operators.vectors import heaviest_terms
from reviewlake.session import ship_package

# ---------------------------------------------------------------- LDA


def fit_lda(vectors: DataFrame, k: int = 12, max_iter: int = 20, seed: int = 42):
    """Variational LDA with both priors 1/k, every document in every pass."""
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=seed,
        optimizer="online",
        subsamplingRate=1.0,
        learningOffset=1.0,
        learningDecay=0.51,
        docConcentration=[1.0 / k] * k,
        topicConcentration=1.0 / k,
        optimizeDocConcentration=False,
        featuresCol="features",
    )
    return lda.fit(vectors)


def lda_topic_terms(model, vocabulary: DataFrame, n: int = 12) -> DataFrame:
    """Each topic's ``n`` heaviest terms with their normalised weight, ties by term."""
    mat = model.topicsMatrix().toArray().T  # k x V
    return heaviest_terms(mat / mat.sum(axis=1, keepdims=True), vocabulary, n).withColumnRenamed("row", "topic_id")


def assigned_topics(model, vectors: DataFrame) -> DataFrame:
    """Each document's heaviest topic (lowest id on ties) and its share in the document."""
    weights = model.transform(vectors).withColumn("_w", vector_to_array("topicDistribution"))
    return weights.select(
        "review_id",
        (F.array_position("_w", F.array_max("_w")) - 1).cast("int").alias("topic_id"),
        F.array_max("_w").alias("weight"),
    )


def topic_prevalence_by_band(assigned: DataFrame, bands: DataFrame, k: int) -> DataFrame:
    """Zero-filled share of each topic among the reviews of each quality band.

    ``bands`` is ``(review_id, quality_band)``.
    """
    counts = assigned.join(bands, "review_id").groupBy("quality_band", "topic_id").agg(F.count(F.lit(1)).alias("reviews"))
    totals = counts.groupBy("quality_band").agg(F.sum("reviews").alias("band_reviews"))
    grid = totals.withColumn("topic_id", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    reviews = F.coalesce("reviews", F.lit(0)).cast("bigint")
    return grid.join(counts, ["quality_band", "topic_id"], "left").select(
        "quality_band", "topic_id", reviews.alias("reviews"), "band_reviews", (reviews / F.col("band_reviews")).alias("share")
    )


def topic_examples(assigned: DataFrame, texts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` reviews in which each topic weighs most; equal texts count once, by smallest id."""
    first = texts.groupBy(F.md5(F.coalesce("text", F.lit(""))).alias("_text")).agg(F.min("review_id").alias("review_id"))
    w = Window.partitionBy("topic_id").orderBy(F.col("weight").desc(), "review_id")
    ranked = assigned.join(first.select("review_id"), "review_id").withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).join(texts, "review_id").select(
        "topic_id", "rank", "review_id", "asin", "text", "weight"
    )


def complaint_trends(reviews: DataFrame, lexicon: DataFrame, min_reviews: int = 200) -> DataFrame:
    """Share of each product's bad reviews that mention each complaint category, by review year.

    ``reviews`` is ``(review_id, asin, overall, year, text)``. Years without a
    bad review are skipped; ``previous_share`` is that of the latest year before.
    """
    busy = reviews.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_reviews).select("asin")
    bad = reviews.where(F.coalesce(F.col("overall") <= 2, F.lit(False))).join(busy, "asin", "left_semi")
    keywords = lexicon.where(F.col("kind") == "topic").select(F.lower("keyword").alias("word"), F.col("label").alias("category"))
    words = bad.select("review_id", "asin", "year", F.explode(F.array_distinct(word_tokens("text"))).alias("word"))
    hits = words.join(keywords, "word").select("review_id", "asin", "year", "category").distinct()
    mentions = hits.groupBy("asin", "year", "category").agg(F.count(F.lit(1)).alias("mentions"))
    years = bad.groupBy("asin", "year").agg(F.count(F.lit(1)).alias("bad_reviews"))
    grid = years.crossJoin(F.broadcast(keywords.select("category").distinct()))  # a handful of categories
    counted = F.coalesce("mentions", F.lit(0)).cast("bigint")
    shares = grid.join(mentions, ["asin", "year", "category"], "left").select(
        "asin", "year", "category", "bad_reviews", counted.alias("mentions"), (counted / F.col("bad_reviews")).alias("share")
    )
    return shares.withColumn("previous_share", F.lag("share").over(Window.partitionBy("asin", "category").orderBy("year")))


def dominant_topics(spark: SparkSession, assigned: DataFrame, k: int) -> DataFrame:
    """Share of documents assigned to each topic."""
    counts = assigned.groupBy("topic_id").agg(F.count(F.lit(1)).alias("reviews"))
    topics = spark.range(k).select(F.col("id").cast("int").alias("topic_id"))
    filled = topics.join(counts, "topic_id", "left").select(
        "topic_id", F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews")
    )
    total = F.sum("reviews").over(Window.partitionBy())
    most = F.row_number().over(Window.orderBy(F.col("reviews").desc(), "topic_id"))
    least = F.row_number().over(Window.orderBy(F.col("reviews").asc(), "topic_id"))
    return filled.select(
        "topic_id",
        "reviews",
        (F.lit(100.0) * F.col("reviews") / total).alias("percentage"),
        (most == 1).alias("is_most"),
        (least == 1).alias("is_least"),
    )


# ---------------------------------------------------------------- per product


def product_topics(
    weights: DataFrame, group_sizes: DataFrame, max_topics: int = 4, words: int = 8, per_topic_docs: int = 5,
    max_iter: int = 200,
) -> DataFrame:
    """Fit a small NMF per product on its TF-IDF rows and list topic words.

    ``weights`` is ``(asin, review_id, term, weight)``; ``group_sizes`` gives
    each product's document count ``n`` (documents without vocabulary terms
    are zero rows). k = min(max_topics, max(1, n // per_topic_docs)).
    Groups are bounded by the per-product review cap.
    """
    ship_package(weights.sparkSession)
    rows = weights.join(group_sizes.select("asin", "n"), "asin")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        asin = pdf["asin"].iloc[0]
        n = int(pdf["n"].iloc[0])
        terms = sorted(pdf["term"].unique())
        if not terms:
            return pd.DataFrame(columns=["asin", "topic_id", "rank", "term"])
        col = {t: i for i, t in enumerate(terms)}
        docs = {d: i for i, d in enumerate(sorted(pdf["review_id"].unique()))}
        x = np.zeros((max(n, len(docs)), len(terms)))
        x[pdf["review_id"].map(docs).to_numpy(), pdf["term"].map(col).to_numpy()] = pdf["weight"].to_numpy()
        k = min(max_topics, max(1, n // per_topic_docs))
        _, h, _ = nmf.factorize(x, k, max_iter=max_iter)
        out = []
        for t in range(k):
            order = sorted(range(len(terms)), key=lambda i: (-h[t, i], terms[i]))[:words]
            out += [(asin, t, r + 1, terms[i]) for r, i in enumerate(order)]
        return pd.DataFrame(out, columns=["asin", "topic_id", "rank", "term"])

    return rows.groupBy("asin").applyInPandas(fit, "asin string, topic_id int, rank int, term string")


def _topic_words(topics: DataFrame, keys: list[str]) -> DataFrame:
    return topics.select(*keys, F.explode(F.split("term", " ")).alias("word"))


def label_topics(topics: DataFrame, lexicon: DataFrame, prefix: str = "Likely complaint: ") -> DataFrame:
    """The first (lowest priority) complaint category whose keyword a topic mentions."""
    cats = lexicon.where(F.col("kind") == "topic").select(F.col("keyword").alias("word"), "priority", "label")
    keys = ["asin", "topic_id"]
    matched = _topic_words(topics, keys).join(cats, "word").groupBy(*keys).agg(
        F.min_by("label", F.struct("priority", "label")).alias("_label")
    )
    return topics.select(*keys).distinct().join(matched, keys, "left").select(
        *keys, F.when(F.col("_label").isNotNull(), F.concat(F.lit(prefix), F.col("_label"))).alias("label")
    )


def improvement_actions(topics: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every action whose keyword appears among a product's topic words, by priority."""
    acts = lexicon.where(F.col("kind") == "action").select(F.col("keyword").alias("word"), "priority", "label")
    matched = (
        _topic_words(topics, ["asin"])
        .join(acts, "word")
        .groupBy("asin")
        .agg(F.sort_array(F.collect_set(F.struct("priority", "label"))).alias("_a"))
    )
    return topics.select("asin").distinct().join(matched, "asin", "left").select(
        "asin",
        F.coalesce(F.transform("_a", lambda s: s["label"]), F.array().cast("array<string>")).alias("actions"),
    )


def topic_catalog(lda_terms: DataFrame, nmf_terms: DataFrame, sep: str = " | ") -> DataFrame:
    """Both models' topics with their words in rank order and an empty label."""
    both = lda_terms.withColumn("model", F.lit("LDA")).unionByName(nmf_terms.withColumn("model", F.lit("NMF")))
    return both.groupBy("model", "topic_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]), sep)
        .alias("top_words")
    ).withColumn("suggested_label", F.lit(""))


def topic_diversity(lda_terms: DataFrame, nmf_terms: DataFrame, top_k: int = 10) -> DataFrame:
    """Distinct words over all words among every topic's top ``top_k``, per model."""
    both = lda_terms.withColumn("model", F.lit("LDA")).unionByName(nmf_terms.withColumn("model", F.lit("NMF")))
    top = both.where(F.col("rank") <= top_k)
    return top.groupBy("model").agg((F.countDistinct("term") / F.count(F.lit(1))).alias("diversity"))


def one_star_reasons(analysed: DataFrame, lexicon: DataFrame, n: int = 3, stars: float = 1.0) -> DataFrame:
    """The ``n`` complaint categories mentioned by most one-star reviews of each product.

    A review mentions a category when one of its lower-cased word tokens
    equals one of the category's keywords; each review counts once per
    category. Ties go to the category of smaller priority. ``share`` is the
    fraction of the product's one-star reviews that mention the category.
    """
    cats = lexicon.where(F.col("kind") == "topic").select(F.col("keyword").alias("token"), "priority", "label")
    low = analysed.where(F.col("overall") == stars)
    totals = low.groupBy("asin").agg(F.count(F.lit(1)).alias("_n"))
    tokens = low.select(
        "review_id", "asin", F.explode(F.array_distinct(word_tokens(F.coalesce(F.col("reviewText"), F.lit(""))))).alias("token")
    )
    mentions = tokens.join(cats, "token").select("review_id", "asin", "priority", "label").distinct()
    counts = mentions.groupBy("asin", "priority", "label").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("asin").orderBy(F.col("reviews").desc(), F.col("priority").asc(), F.col("label").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return top.join(totals, "asin").select(
        "asin", "rank", F.col("label").alias("category"), F.col("reviews").cast("bigint"),
        (F.col("reviews") / F.col("_n")).alias("share"),
    )
