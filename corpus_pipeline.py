"""From raw documents to token ids for training, in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
stored and read again as the next one's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import fair_mix, pieces, quality_rules, simhash_groups, substring_dedup
from reviewlake.llm.words import free_name, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects, null and empty texts among them."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Of rows that agree in id and text one stays; rows without an id come last.
    """
    return simhash_groups.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id holds, and drop documents of which nothing is left.

    Rows without an id keep their text. ``n_chars`` follows where words went.
    """
    cut = substring_dedup.remove_repeats(docs)
    touched = F.col(free_name(docs, "n_removed")) > 0
    length = F.when(touched, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~touched | F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's share of documents; one taken more than once is repeated.

    A null source counts as a source. Documents without words are left out.
    """
    return fair_mix.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of every text, and whether they decode to it exactly."""
    return pieces.encode(docs, pieces.read_vocabulary())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
