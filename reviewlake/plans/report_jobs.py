"""Report jobs: product drill-downs, their JSON export and analysis summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.operators import brands, embeddings, profile, quality, reports, stats, terms, topics
from reviewlake.plans.dashboard_jobs import DashboardTables
from reviewlake.plans.text_jobs import TOPICS, TextTables
from reviewlake.session import output_folder
from reviewlake.sources.files import json_schema_of


class ReportTables(TextTables, DashboardTables):
    """Text tables together with the dashboard scorecards."""


def build_reports(t: ReportTables) -> DataFrame:
    """The drill-down report of every dashboard product."""
    topic_rows = t.keep(t.product_topics)
    return reports.product_reports(
        t.scorecards,
        quality.product_rating_distribution(t.normalized, t.analysed),
        topic_rows,
        topics.label_topics(topic_rows, t.lexicon),
        topics.improvement_actions(topic_rows, t.lexicon),
        terms.product_complaint_terms(t.analysed, t.all_stop_words),
    )


def product_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_reports(ReportTables(spark, data_dir))


def export_product_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write one JSON document per product (null fields kept); returns the documents read back."""
    path = output or output_folder(spark, "product_reports")
    table = build_reports(ReportTables(spark, data_dir))
    sources.write_json_documents(table.repartition("asin").sortWithinPartitions("asin"), path)
    return spark.read.schema(json_schema_of(table)).json(path)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReportTables(spark, data_dir)
    return reports.headline_metrics(t.features, t.quality, topics.topic_diversity(t.lda_terms, t.nmf_terms))


def insight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ReportTables(spark, data_dir)
    ranked = brands.brand_bad_reviews(t.quality)
    reach = ranked.agg(F.count_if(F.col("total_reviews") >= 500).alias("n"))
    return reports.insight_summary(
        profile.review_rates(t.features),
        quality.band_counts(t.quality),
        ranked,
        topics.topic_diversity(t.lda_terms, t.nmf_terms),
        profile.feature_summary_by_bad_flag(t.features).withColumnRenamed("avg_word_len", "mean"),
        profile.verified_gap(t.features),
        stats.rating_correlation(t.quality),
        topics.dominant_topics(spark, t.assigned_topics, TOPICS),
        t.lda_terms,
        reach,
    )


def embedding_topics(spark: SparkSession, data_dir: str, topics: int = 20, min_topic_size: int = 100) -> DataFrame:
    """Up to ``topics`` topics of embedded complaints with their size and distinctive terms."""
    t = TextTables(spark, data_dir)
    docs = t.keep(t.corpus.join(embeddings.usable_vectors(t.vectors), "review_id"))
    if docs.isEmpty():
        return spark.createDataFrame([], "topic_id int, reviews bigint, percentage double, terms array<string>")
    assigned = embeddings.cluster_topics(docs, topics, min_topic_size=min_topic_size)
    doc_terms = terms.extract_terms(docs, t.english, ngrams=1)
    return embeddings.topic_descriptions(assigned, doc_terms)
