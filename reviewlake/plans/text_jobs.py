"""Text and topic jobs over the analysed reviews and the complaint corpus."""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.functions import utc_day
from reviewlake.operators import complaint_effects, corpus_nmf, features, terms, topics
from reviewlake.operators.vectors import with_vectors
from reviewlake.plans.tables import ReviewTables
from reviewlake.session import kept_models, latest_version, new_version

# Vectoriser settings per use: (min_df, max_df fraction, n-grams).
LIFT_VOCAB = (10, 0.8, 2)
TOPIC_VOCAB = (20, 0.7, 1)
PRODUCT_VOCAB_MIN_DF = 2
PRODUCT_VOCAB_SIZE = 500
TOPICS = 12
TOPIC_WORDS = 12


class TextTables(ReviewTables):
    """Adds term tables, vocabularies and fitted topic models."""

    keep_features = True

    @cached_property
    def english(self) -> list[str]:
        return terms.stop_word_list(self.stop_list(("english",)))

    @cached_property
    def all_stop_words(self) -> list[str]:
        return terms.stop_word_list(self.stop_words)

    @cached_property
    def review_terms(self) -> DataFrame:
        """How often each review holds each of its unigrams and bigrams, stop words removed."""
        return self.keep(terms.extract_terms(self.features, self.english))

    @cached_property
    def lift_vocabulary(self) -> DataFrame:
        min_df, max_df, _ = LIFT_VOCAB
        return terms.build_vocabulary(self.review_terms, terms.doc_count(self.features), min_df, max_df)

    @cached_property
    def class_counts(self) -> DataFrame:
        return terms.class_term_counts(self.review_terms, self.lift_vocabulary, self.features)

    @cached_property
    def corpus_terms(self) -> DataFrame:
        return terms.extract_terms(self.corpus, self.english, ngrams=1)

    @cached_property
    def corpus_size(self) -> DataFrame:
        return terms.doc_count(self.corpus)

    @cached_property
    def topic_vocabulary(self) -> DataFrame:
        min_df, max_df, _ = TOPIC_VOCAB
        return terms.build_vocabulary(self.corpus_terms, self.corpus_size, min_df, max_df)

    @cached_property
    def topic_vocabulary_size(self) -> int:
        size = self.topic_vocabulary.count()
        if not size:
            raise ValueError("the complaint corpus has no vocabulary term")
        return size

    @cached_property
    def corpus_counts(self) -> DataFrame:
        return terms.count_vectors(self.corpus_terms, self.topic_vocabulary)

    @cached_property
    def corpus_tfidf(self) -> DataFrame:
        return terms.tfidf(self.corpus_counts, self.topic_vocabulary, self.corpus_size)

    @cached_property
    def corpus_vectors(self) -> DataFrame:
        """Count vectors of every complaint (empty vectors included) for LDA."""
        counts = self.corpus_counts.withColumnRenamed("count", "value")
        return with_vectors(self.corpus.select("review_id"), counts, self.topic_vocabulary_size)

    def models_folder(self, name: str) -> str:
        """The folder of models fitted to the present reviews and stop words."""
        return kept_models(self.spark, name, *[sources.table_path(self.data_dir, t) for t in ("raw_reviews", "stop_words")])

    @cached_property
    def lda_folder(self) -> str:
        return self.models_folder("complaint-lda")

    def fit_lda(self) -> None:
        """Fit the topic model and keep it, its vocabulary last, for later jobs."""
        self.lda_model = topics.fit_lda(self.corpus_vectors, k=TOPICS)
        version = new_version(self.lda_folder)
        self.lda_model.write().save(f"{version}/model")
        self.topic_vocabulary.write.parquet(f"{version}/vocabulary")

    @cached_property
    def lda_model(self):
        """The kept topic model; it is fitted only if there is none for the present data."""
        version = latest_version(self.spark, self.lda_folder, "vocabulary")
        if version is None:
            self.fit_lda()
            return self.__dict__["lda_model"]
        self.topic_vocabulary = self.spark.read.parquet(f"{version}/vocabulary")
        return LocalLDAModel.load(f"{version}/model")

    @cached_property
    def assigned_topics(self) -> DataFrame:
        model = self.lda_model  # sets the vocabulary that the vectors need
        return topics.assigned_topics(model, self.corpus_vectors)

    @cached_property
    def lda_terms(self) -> DataFrame:
        model = self.lda_model
        return topics.lda_topic_terms(model, self.topic_vocabulary, TOPIC_WORDS)

    @cached_property
    def nmf_model(self) -> corpus_nmf.CorpusNMF:
        return corpus_nmf.fit_corpus_nmf(self.corpus_tfidf, self.topic_vocabulary_size, k=TOPICS)

    @cached_property
    def nmf_terms(self) -> DataFrame:
        return corpus_nmf.topic_terms(self.nmf_model, self.topic_vocabulary, TOPIC_WORDS)

    @cached_property
    def product_topics(self) -> DataFrame:
        return product_topic_rows(self)


def product_topic_rows(t: TextTables, min_bad: int = 5) -> DataFrame:
    """Per-product NMF topics of bad review bodies (TF-IDF over the product's own reviews)."""
    rated_bad = t.analysed.where(F.coalesce(F.col("overall") <= 2, F.lit(False)))
    bad = t.keep(rated_bad.select("review_id", "asin", F.coalesce(F.col("reviewText"), F.lit("")).alias("body")))
    sizes = bad.groupBy("asin").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bad)
    docs = bad.join(sizes.select("asin"), "asin", "left_semi")
    occ = t.keep(terms.extract_terms(docs, t.english, text_col="body", also=("asin",)))
    per_term = occ.groupBy("asin", "term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))
    rank = Window.partitionBy("asin").orderBy(F.col("total").desc(), F.col("term").asc())
    vocab = (
        per_term.where(F.col("df") >= PRODUCT_VOCAB_MIN_DF)
        .withColumn("_r", F.row_number().over(rank))
        .where(F.col("_r") <= PRODUCT_VOCAB_SIZE)
        .join(sizes, "asin")
        .select("asin", "term", (F.log((1.0 + F.col("n")) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    )
    raw = occ.join(vocab, ["asin", "term"]).withColumn("_raw", F.col("count") * F.col("idf"))
    norm = Window.partitionBy("asin", "review_id")
    weights = raw.select(
        "asin", "review_id", "term", (F.col("_raw") / F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(norm))).alias("weight")
    )
    return topics.product_topics(weights, sizes)


def extract_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).review_terms


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).lift_vocabulary


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).corpus_counts


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).corpus_tfidf.select("review_id", "term", "weight")


def top_terms_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.top_terms_by_class(TextTables(spark, data_dir).class_counts)


def term_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return terms.term_lift(t.class_counts, t.lift_vocabulary)


def product_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return terms.product_complaint_terms(t.analysed, t.all_stop_words)


def lda_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit LDA topics of the complaint corpus; the model is kept for the jobs that assign reviews to topics."""
    t = TextTables(spark, data_dir)
    t.fit_lda()
    return t.lda_terms


def nmf_complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).nmf_terms


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return topics.topic_catalog(t.lda_terms, t.nmf_terms)


def topic_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return topics.topic_diversity(t.lda_terms, t.nmf_terms)


def dominant_topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return topics.dominant_topics(spark, t.assigned_topics, TOPICS)


def topic_prevalence_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """What buyers of good and of bad products complain about."""
    t = TextTables(spark, data_dir)
    bands = t.features.select("review_id", "asin").join(t.quality.select("asin", "quality_band"), "asin")
    return topics.topic_prevalence_by_band(t.assigned_topics, bands.select("review_id", "quality_band"), TOPICS)


def topic_examples(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most typical complaints of each topic, for a person who names the topics."""
    t = TextTables(spark, data_dir)
    return topics.topic_examples(t.assigned_topics, t.corpus.select("review_id", "asin", "text"), n)


def complaint_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint categories of each busy product from year to year."""
    t = ReviewTables(spark, data_dir)
    texts = t.dated.select(
        "review_id", "asin", "overall", F.year(utc_day("unixReviewTime")).alias("year"), features.full_text().alias("text")
    )
    return topics.complaint_trends(texts, t.lexicon)


def complaint_star_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stars that each kind of complaint costs, compared within products over all cleaned reviews."""
    t = ReviewTables(spark, data_dir)
    return complaint_effects.star_effects(t.cleaned.select("asin", "overall", features.full_text().alias("text")), t.lexicon)


def product_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TextTables(spark, data_dir).product_topics


def label_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return topics.label_topics(t.product_topics, t.lexicon)


def improvement_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = TextTables(spark, data_dir)
    return topics.improvement_actions(t.product_topics, t.lexicon)


def one_star_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three complaint categories among each analysed product's one-star reviews."""
    t = ReviewTables(spark, data_dir)
    return topics.one_star_reasons(t.analysed, t.lexicon)
