"""The shared derived tables of one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.operators import cleaning, features, quality
from reviewlake.session import output_folder


class ReviewTables:
    """Lazily derived tables over ``data_dir``; each is built at most once.

    Jobs that read the review features many times (model fits, several
    branches of one report) set ``keep_features``: the features are then
    stored once in the shared checkpoint folder, which also replaces
    their long lineage by a plain scan, instead of being recomputed from the
    dump for every branch. ``keep_analysed`` does the same for the analysis
    reviews, which the dashboard jobs read in several branches.
    """

    keep_features = False
    keep_analysed = False

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def keep(self, df: DataFrame) -> DataFrame:
        """Store ``df`` as Parquet in the shared checkpoint folder and read it back.

        The files survive the loss of an executor, later plans start from
        them instead of re-planning the whole chain, and each job reads only
        the columns that it needs.
        """
        folder = output_folder(self.spark, "table")
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    @cached_property
    def raw(self) -> DataFrame:
        return sources.read_raw_reviews(self.spark, self.data_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return sources.read_catalog(self.spark, self.data_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return sources.read_requests(self.spark, self.data_dir)

    @cached_property
    def lexicon(self) -> DataFrame:
        return sources.read_lexicon(self.spark, self.data_dir)

    @cached_property
    def stop_words(self) -> DataFrame:
        return sources.read_stop_words(self.spark, self.data_dir)

    @cached_property
    def vectors(self) -> DataFrame:
        return sources.read_review_vectors(self.spark, self.data_dir)

    @cached_property
    def cleaned(self) -> DataFrame:
        """C: reviews with more than 20 words."""
        return cleaning.clean_reviews(self.raw)

    @cached_property
    def dated(self) -> DataFrame:
        """C with the time of each review, in Unix seconds, and who wrote it."""
        return cleaning.clean_reviews(self.raw, also=("unixReviewTime", "reviewerID"))

    @cached_property
    def analysed(self) -> DataFrame:
        """A: reviews of products with >= 200 cleaned reviews, capped at 500."""
        a = cleaning.analysis_reviews(self.cleaned)
        return self.keep(a) if self.keep_analysed else a

    @cached_property
    def metadata(self) -> DataFrame:
        """M: one catalog row per analysed product with its mean and count."""
        return cleaning.product_metadata(self.catalog, self.analysed)

    @cached_property
    def features(self) -> DataFrame:
        """F: filled fields, text, lengths, sentiment and flags per review."""
        f = features.review_features(self.analysed)
        return self.keep(f) if self.keep_features else f

    @cached_property
    def quality(self) -> DataFrame:
        """P: per-product statistics with title, brand and band."""
        return quality.product_quality(self.analysed, self.metadata)

    @cached_property
    def normalized(self) -> DataFrame:
        """N: dashboard products."""
        return quality.normalized_products(self.metadata)

    @cached_property
    def corpus(self) -> DataFrame:
        """K: bad reviews with enough text for topic mining."""
        return features.complaint_corpus(self.features)

    def stop_list(self, lists: tuple[str, ...] = ("english",)) -> DataFrame:
        return self.stop_words.where(F.col("list").isin(*lists)).select("word")
