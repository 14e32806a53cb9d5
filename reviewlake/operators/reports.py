"""Per-product drill-down reports and catalog-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import attach_scalars, rnd
from reviewlake.operators.profile import BAD_GROUP, NON_BAD_GROUP


def product_reports(
    scorecards: DataFrame,
    rating_dist: DataFrame,
    topics: DataFrame,
    topic_labels: DataFrame,
    actions: DataFrame,
    complaint_terms: DataFrame,
) -> DataFrame:
    """Scorecard plus topics, their labels, star counts, actions and terms.

    Complaint terms are listed only for products without topics. Labels stand
    at the positions of their topics, null where a topic has none. Every list
    is empty rather than null. All parts are keyed by product and joined
    once each, after being reduced to one row per product.
    """
    topic_lists = topics.groupBy("asin", "topic_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("words")
    ).join(topic_labels, ["asin", "topic_id"], "left")
    per_product = topic_lists.groupBy("asin").agg(
        F.sort_array(F.collect_list(F.struct("topic_id", "words", "label"))).alias("_t")
    ).select(
        "asin",
        F.transform("_t", lambda s: s["words"]).alias("topics"),
        F.transform("_t", lambda s: s["label"]).alias("topic_labels"),
    )
    term_lists = complaint_terms.groupBy("asin").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]).alias("_terms")
    )
    empty = F.array().cast("array<string>")
    joined = (
        scorecards.join(rating_dist, "asin", "left")
        .join(per_product, "asin", "left")
        .join(actions, "asin", "left")
        .join(term_lists, "asin", "left")
    )
    has_topics = F.coalesce(F.size("topics"), F.lit(0)) > 0
    return joined.select(
        "asin",
        "title",
        "brand",
        "avg_rating",
        "reviews",
        "quality_band",
        F.coalesce(F.col("topics"), F.array().cast("array<array<string>>")).alias("topics"),
        F.coalesce(F.col("topic_labels"), empty).alias("topic_labels"),
        F.when(has_topics, empty).otherwise(F.coalesce(F.col("_terms"), empty)).alias("top_terms"),
        "rating_dist",
        "bad_rate_pct",
        "band_avg_pct",
        "vs_avg",
        "risk_label",
        "risk_score",
        "risk_level",
        "recommendation",
        F.coalesce(F.col("actions"), empty).alias("topic_recommendations"),
    )


def headline_metrics(features: DataFrame, quality: DataFrame, diversity: DataFrame) -> DataFrame:
    """Eight (metric, value) figures of the analysis."""
    f = features.agg(
        F.count(F.lit(1)).cast("double").alias("reviews"),
        F.countDistinct("asin").cast("double").alias("products"),
        rnd(F.avg(F.coalesce(F.col("overall") <= 2, F.lit(False)).cast("double")), 4).alias("bad_review_rate"),
        rnd(F.avg(F.coalesce(F.col("overall") >= 4, F.lit(False)).cast("double")), 4).alias("good_review_rate"),
    )
    p = quality.agg(
        F.count_if(F.col("quality_band") == "bad_product").cast("double").alias("bad_products"),
        F.count_if(F.col("quality_band") == "good_product").cast("double").alias("good_products"),
    )
    d = diversity.agg(
        rnd(F.max(F.when(F.col("model") == "LDA", F.col("diversity"))), 4).alias("lda_diversity"),
        rnd(F.max(F.when(F.col("model") == "NMF", F.col("diversity"))), 4).alias("nmf_diversity"),
    )
    wide = attach_scalars(attach_scalars(f, p), d)
    names = ["reviews", "products", "bad_review_rate", "good_review_rate", "bad_products", "good_products",
             "lda_diversity", "nmf_diversity"]
    return wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("m")
    ).select("m.metric", "m.value")


def insight_summary(
    rates: DataFrame,
    bands: DataFrame,
    brands: DataFrame,
    diversity: DataFrame,
    lengths: DataFrame,
    gap: DataFrame,
    correlation: DataFrame,
    prevalence: DataFrame,
    lda_terms: DataFrame,
    brand_reach: DataFrame,
) -> DataFrame:
    """Nine written findings, each built from computed values only.

    Every input is a small result table; each finding is one formatted row,
    and the rows are stacked in a fixed order.
    """
    def one(n: int, theme: str, df: DataFrame, text: F.Column) -> DataFrame:
        return df.select(F.lit(n).alias("finding"), F.lit(theme).alias("theme"), text.alias("text"))

    band_text = bands.agg(
        F.concat_ws(", ", F.sort_array(F.collect_list(F.format_string("%s: %d", F.col("quality_band"), F.col("n_products"))))).alias("t")
    )
    worst = brands.where(F.col("rank") == 1)
    div_text = diversity.agg(
        F.concat_ws(", ", F.sort_array(F.collect_list(F.format_string("%s %.3f", F.col("model"), F.col("diversity"))))).alias("t")
    )
    bad, other = (F.max(F.when(F.col("group") == group, F.col("mean"))) for group in (BAD_GROUP, NON_BAD_GROUP))
    ratio = lengths.agg(F.try_divide(bad, other).alias("r"))
    top_topic = prevalence.where(F.col("is_most")).join(
        lda_terms.where(F.col("rank") <= 5).groupBy("topic_id").agg(
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "term"))), lambda s: s["term"]), ", ").alias("words")
        ),
        "topic_id",
        "left",
    )
    parts = [
        one(1, "review rates", rates, F.format_string("%.2f%% of reviews are bad (<= 2 stars) and %.2f%% good (>= 4 stars)",
                                                      F.col("bad_rate") * 100, F.col("good_rate") * 100)),
        one(2, "band mix", band_text, F.concat(F.lit("Products per quality band: "), F.col("t"))),
        one(3, "worst brand", worst, F.format_string("%s has the highest average bad-review rate (%.3f over %d reviews)",
                                                     F.col("brand"), F.col("avg_bad_rate"), F.col("total_reviews"))),
        one(4, "topic diversity", div_text, F.concat(F.lit("Topic diversity: "), F.col("t"))),
        one(5, "length ratio", ratio, F.format_string("Bad reviews are %.2f times as long as other reviews", F.col("r"))),
        one(6, "verified gap", gap, F.format_string(
            "Verified reviews differ by %+.3f stars, %+.2f points of bad rate and %+.2f words", F.col("rating_gap"),
            F.col("bad_rate_gap_points"), F.col("word_len_gap"))),
        one(7, "correlation", correlation, F.format_string("Mean rating and bad-review rate correlate at %.4f over %d products",
                                                           F.col("correlation"), F.col("products"))),
        one(8, "dominant topic", top_topic, F.format_string("Topic %d holds %.1f%% of complaints: %s", F.col("topic_id"),
                                                            F.col("percentage"), F.col("words"))),
        one(9, "brand coverage", brand_reach, F.format_string("%d of the ranked brands have at least 500 reviews", F.col("n"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
