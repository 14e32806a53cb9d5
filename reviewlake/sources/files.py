"""File sinks and the CSV reader for exchanged review tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlake.functions import with_record_ids

CLEAN_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("review_count", T.LongType()),
    ]
)

# Options that make a headed CSV round-trip text exactly: quoted multi-line
# fields, doubled quotes as the escape and no trimming of outer white space.
# A null is an empty field and an empty string a quoted one.
_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write a Parquet table (the default exchange format between jobs)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_review_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV table whose text survives a round trip unchanged."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_review_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = CLEAN_REVIEW_SCHEMA,
    columns: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a headed CSV table with a declared schema, all of it unless ``columns`` or ``limit`` say otherwise.

    A missing path and a header other than the schema's columns are errors.
    """
    # Empty fields are read as a marker that no text can hold by chance, and only the marker counts as null.
    options = {**_CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": "false", "nullValue": uuid.uuid4().hex}
    df = spark.read.schema(schema).options(**options).csv(path)
    df = df.select(*columns) if columns else df
    return df if limit is None else df.limit(limit)


def write_json_documents(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one JSON document per row, keeping null fields as ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def json_schema_of(df: DataFrame) -> T.StructType:
    """Schema for reading back JSON written from ``df`` (map keys stay strings)."""
    return df.schema


def read_review_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read (gzip) JSON Lines review dumps with a declared schema; a malformed line fails the job.

    Records without a ``review_id`` get one from a hash of their content, with
    exact duplicates numbered, so samples and splits repeat on every reading.
    """
    from reviewlake.sources.tables import RAW_REVIEW_SCHEMA

    rows = spark.read.schema(schema or RAW_REVIEW_SCHEMA).option("mode", "FAILFAST").json(path)
    if "review_id" not in rows.columns:
        return rows
    named = with_record_ids(rows, ignore=("review_id", "src_file", "landed_at"))
    return named.withColumn("review_id", F.coalesce("review_id", "dump_id")).select(*rows.columns)


def read_catalog_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read (gzip) JSON Lines catalog dumps with a declared schema; a malformed line fails the job."""
    from reviewlake.sources.tables import CATALOG_SCHEMA

    return spark.read.schema(schema or CATALOG_SCHEMA).option("mode", "FAILFAST").json(path)
