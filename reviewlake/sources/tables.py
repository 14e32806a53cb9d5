"""Declared schemas of the stored tables and their readers.

Every reader passes an explicit schema, so nothing is inferred and a column
that changes type in the files fails the scan instead of changing results.
Product ids stay strings, keeping leading zeros.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("vote", T.StringType()),
        T.StructField(
            "style",
            T.StructType(
                [
                    T.StructField("color", T.StringType()),
                    T.StructField("size", T.StringType()),
                    T.StructField("format", T.StringType()),
                ]
            ),
        ),
        T.StructField("image", T.ArrayType(T.StringType())),
        T.StructField("src_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("main_cat", T.StringType()),
        T.StructField("category", T.ArrayType(T.StringType())),
        T.StructField("price", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("asin2", T.StringType()),
        T.StructField("band", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("sort", T.StringType()),
        T.StructField("n", T.StringType()),
    ]
)

LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("keyword", T.StringType()),
    ]
)

STOP_WORD_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("list", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed review dump, one row per landed line."""
    return _read(spark, table_path(data_dir, "raw_reviews"), RAW_REVIEW_SCHEMA)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product catalog; ids may repeat."""
    return _read(spark, table_path(data_dir, "product_meta"), CATALOG_SCHEMA)


def read_review_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text embeddings keyed by review id."""
    return _read(spark, table_path(data_dir, "review_vectors"), VECTOR_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard request log."""
    return _read(spark, table_path(data_dir, "dashboard_requests"), REQUEST_SCHEMA)


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaint categories ('topic') and improvement actions ('action')."""
    return _read(spark, table_path(data_dir, "complaint_lexicon"), LEXICON_SCHEMA)


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words with the list they belong to ('english' or 'extra')."""
    return _read(spark, table_path(data_dir, "stop_words"), STOP_WORD_SCHEMA)
