"""Jobs that apply the document operators to stored tables.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns one DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    balanced_shards,
    fair_mix,
    language_id,
    lattice_lm,
    merkle_manifest,
    personal_data,
    pieces,
    quality_rules,
    simhash_groups,
    site_quality,
    substring_dedup,
    vector_graph,
    whitening,
)
from reviewlake.llm.words import lower_ascii, stored, words
from reviewlake.session import ensure_checkpoint_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(read(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 16, with equal texts together and row counts even.

    A null text counts as an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    items = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).cast("long").alias("text_crc32"),
        F.md5(text).alias("link"),
    )
    return balanced_shards.shard_documents(items).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources at weights 5, 2 and 1 takes from each document."""
    return fair_mix.mix(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the first document of its near-duplicate group."""
    return simhash_groups.near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def text_likelihoods(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The subword-lattice likelihood of every document, learnt from nine in ten of them."""
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10
    docs = read(spark, data_dir, "documents").withColumn("held_out", tenth == 0)
    return lattice_lm.score_texts(docs, pieces.read_vocabulary(model_file))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether decoding them gave back its exact text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, pieces.read_vocabulary(model_file))
    return encoded.select("doc_id", F.array_size("piece_ids").alias("n_pieces"), "piece_ids", "restored")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages of earlier ones, and a digest of what stays."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_words", F.size(words(F.col("text"))).cast("long"))
    return substring_dedup.remove_repeats(counted).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.array_join(words(F.col("text")), " "), 256).alias("kept_sha256")
    )


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, searched among all of them."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_graph.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four in five of them."""
    fifth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return language_id.predict_languages(read(spark, data_dir, "documents").withColumn("held_out", fifth == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is good and not toxic, by its text, its source and the source's part in its language."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return site_quality.judge_documents(docs, labels, ["source", "lang"])


def whitened_vectors(spark: SparkSession, data_dir: str, components: int = 8) -> DataFrame:
    """Every usable embedding on the directions of largest variance, one row for each direction.

    Entries are first put on a grid of 1/1024 and shifted to positive whole
    numbers, so that sums and deviations are exact; they are cut off at 2^52.
    Vectors that are null, empty, hold null or non-finite entries or have
    another length than most take no part. A deviation beyond a long is null.
    """
    ensure_checkpoint_dir(spark)
    vector, limit = F.col("embedding").cast("array<double>"), F.lit(2.0**52)
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    grid = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c * 1024, limit), -limit)) + 100_000)
    vectors = stored(read(spark, data_dir, "embeddings").where(finite).select("vec_id", grid.alias("x")), "grid-vectors")
    usual = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    vectors = vectors.where(F.size("x") == (usual["size"] if usual else 0))

    fit = whitening.fit_whitening(vectors, "x", components)
    if fit is None or not len(fit.variances):
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    apart = F.zip_with("x", F.lit(list(fit.total)), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(fit.rows)), total))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda found, d: F.try_add(found, F.try_multiply(d, d)))
    shares = F.lit((fit.variances / fit.trace).tolist())
    error = whitening.identity_error(vectors, "x", fit)
    rows = whitening.whiten(vectors.withColumn("deviation", deviation), "x", fit)
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle manifest of all documents, tried on every third one with its capitals lowered.

    Each document is proved up to the root with the digest of its row as it is
    found, so the lowered ones that had capitals fail.
    """
    docs = read(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    found = merkle_manifest.row_digest(*fields, lower_ascii(F.col("text")))
    leaf = merkle_manifest.row_digest(*fields, F.col("text"))
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, found).alias("found"))
    return merkle_manifest.check_rows(merkle_manifest.build_manifest(leaves, "lang", "doc_id"), "found", "doc_id")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, by strict patterns and by what their contexts reveal.

    Spans are written ``kind:start:end`` in order of their start. Null and
    clean texts have none.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("text_key"))
    rank = F.array_position(F.lit(personal_data.KINDS), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = personal_data.find_personal_data(read(spark, data_dir, "documents")).groupBy("text_key").agg(
        *[F.count_if(F.col("strict") & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.KINDS],
        listed(F.collect_list(F.when(F.col("strict"), span))).alias("base"),
        listed(F.collect_list(span)).alias("spans"),
    )
    return docs.join(found, "text_key", "left").select(
        "doc_id", *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"),
    )


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.sort_array(spans), lambda s: s["span"]), ",")
