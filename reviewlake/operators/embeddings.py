"""Topics from review embeddings: clustering plus class-based TF-IDF terms.

Vectors are L2-normalised, reduced and clustered with MLlib's bisecting k-means; clusters under
the minimum size become the outlier topic -1. Each topic is described by the
terms that are frequent in it but rare across topics (class-based TF-IDF,
Grootendorst 2022), computed with grouped sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import attach_scalars


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """One vector per review: no null element, latest encoder first.

    Vectors of another length than most of their encoder do not compare with
    the rest and are dropped.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x), F.lit(False)))
    whole = vectors.where(F.col("embedding").isNotNull() & finite).withColumn("dims", F.size("embedding"))
    lengths = whole.groupBy("model", "dims").count()
    usual = lengths.groupBy("model").agg(F.max(F.struct("count", "dims"))["dims"].alias("dims"))
    ok = whole.join(usual, ["model", "dims"])
    pick = Window.partitionBy("review_id").orderBy(F.col("model").desc())
    return ok.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") == 1).select("review_id", "model", "embedding")


def cluster_topics(
    docs: DataFrame, k: int = 20, seed: int = 42, min_topic_size: int = 100, components: int = 10
) -> DataFrame:
    """Assign each embedded document one of up to ``k`` topics; small clusters become -1.

    Vectors are reduced to their principal components before they are
    clustered. Encoders do not share a space, so each one has topics of its
    own. Clusters are divided only while they can give two topics of the
    minimum size, so a small corpus ends with fewer topics.
    """
    sizes = docs.groupBy("model").agg(F.first(F.size("embedding")).alias("dims")).orderBy("model").collect()
    parts = []
    for encoder, (model, dims) in enumerate(sizes):
        part = docs.where(F.col("model") == model)
        vec = part.withColumn("_v", array_to_vector(F.col("embedding").cast("array<double>")))
        normed = Normalizer(p=2.0, inputCol="_v", outputCol="_n").transform(vec)
        reduced = PCA(k=min(components, dims), inputCol="_n", outputCol="features").fit(normed).transform(normed)
        clusters = BisectingKMeans(
            k=k, seed=seed, featuresCol="features", predictionCol="cluster", minDivisibleClusterSize=2.0 * min_topic_size
        ).fit(reduced)
        number = F.col("cluster").cast("int") + encoder * k
        parts.append(clusters.transform(reduced).select("review_id", "text", number.alias("cluster")))
    assigned = reduce(DataFrame.unionByName, parts)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_size"))
    return assigned.join(F.broadcast(counts), "cluster").select(
        "review_id", "text", F.when(F.col("_size") >= min_topic_size, F.col("cluster")).otherwise(-1).alias("topic_id")
    )


def topic_descriptions(assigned: DataFrame, doc_terms: DataFrame, n: int = 10) -> DataFrame:
    """Size and the ``n`` most distinctive terms (class-based TF-IDF) of each topic."""
    per_topic = doc_terms.join(assigned.select("review_id", "topic_id"), "review_id").groupBy("topic_id", "term").agg(
        F.sum("count").alias("tf")
    )
    topic_len = per_topic.groupBy("topic_id").agg(F.sum("tf").alias("_len"))
    term_freq = per_topic.groupBy("term").agg(F.sum("tf").alias("_f"))
    avg_len = topic_len.agg(F.avg("_len").alias("_avg"))
    scored = (
        per_topic.join(topic_len, "topic_id")
        .join(term_freq, "term")
        .transform(lambda d: attach_scalars(d, avg_len))
        .withColumn("score", F.col("tf") / F.col("_len") * F.log(1.0 + F.col("_avg") / F.col("_f")))
    )
    w = Window.partitionBy("topic_id").orderBy(F.col("score").desc(), F.col("term").asc())
    top = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    words = top.groupBy("topic_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "term"))), lambda s: s["term"]).alias("terms")
    )
    sizes = assigned.groupBy("topic_id").agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy())
    return sizes.join(words, "topic_id", "left").select(
        "topic_id",
        F.col("reviews").cast("bigint"),
        (F.lit(100.0) * F.col("reviews") / total).alias("percentage"),
        F.coalesce(F.col("terms"), F.array().cast("array<string>")).alias("terms"),
    )
