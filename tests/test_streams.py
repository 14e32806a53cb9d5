"""Replayed streams end in the tables that the batch jobs give."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reviewlake import sources, streaming
from reviewlake.plans import cleaning_jobs, stream_jobs
from reviewlake.session import output_folder
from reviewlake.streaming import upsert


def _rows(df, key):
    return sorted(tuple(r) for r in df.orderBy(key).collect())


def test_stream_ingest_equals_batch(spark, sf001):
    streamed = stream_jobs.ingest_review_stream(spark, sf001)
    batch = cleaning_jobs.load_review_dump(spark, sf001)
    cols = batch.columns
    assert streamed.count() == streamed.select("review_id").distinct().count()
    assert _rows(streamed.select(*cols), "review_id") == _rows(batch, "review_id")


def test_stream_metadata_equals_batch(spark, sf001):
    streamed = stream_jobs.upsert_product_metadata(spark, sf001)
    batch = cleaning_jobs.build_product_metadata(spark, sf001)
    assert _rows(streamed.select(*batch.columns), "asin") == _rows(batch, "asin")


def test_stream_rating_counts_sum_to_cleaned_rows(spark, sf001):
    counts = stream_jobs.stream_rating_counts(spark, sf001)
    total = sum(r.reviews for r in counts.collect())
    assert total == cleaning_jobs.load_review_dump(spark, sf001).count()


def test_ingest_survives_crash_between_write_and_commit(spark, sf001):
    landing, out, ck = (output_folder(spark, name).removeprefix("file:") for name in ("landing", "out", "ck"))
    stream_jobs.land_files(spark, sf001, landing, range(4))
    streaming.ingest_reviews(spark, landing, out, ck, max_files_per_trigger=3)
    commits = os.path.join(ck, "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    # Simulate a crash after the last batch was written but before it was recorded as done.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    stream_jobs.land_files(spark, sf001, landing, range(4, 8))
    result = streaming.ingest_reviews(spark, landing, out, ck, max_files_per_trigger=3)
    batch = cleaning_jobs.load_review_dump(spark, sf001)
    assert result.count() == result.select("review_id").distinct().count() == batch.count()


def test_files_land_in_order_and_stay_whole(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    stream_jobs.land_files(spark, sf001, landing, range(8))
    files = sorted((os.stat(f"{landing}/{name}").st_mtime_ns, f"{landing}/{name}") for name in os.listdir(landing) if name.endswith(".parquet"))
    assert len(files) == 8
    first = sources.read_raw_reviews(spark, sf001).groupBy("src_file").agg(F.min("landed_at").alias("first"))
    first = {row.src_file: row["first"] for row in first.collect()}
    landed = [{row.src_file for row in spark.read.parquet(path).select("src_file").distinct().collect()} for _, path in files]
    assert sum(map(len, landed)) == len(first)
    for earlier, later in zip(landed, landed[1:]):
        assert max(first[name] for name in earlier) <= min(first[name] for name in later)


def test_parts_of_large_dumps_land_as_several_files(spark, tmp_path, monkeypatch):
    # Reviews made up for this test: 40 source files of 5 rows, landed one after the other.
    made = spark.range(200).selectExpr(
        "id as review_id", "'a' as asin", "concat('file-', id div 5) as src_file", "timestamp_seconds(id) as landed_at"
    )
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in sources.tables.RAW_REVIEW_SCHEMA if f.name not in made.columns]
    made.select("*", *absent).write.parquet(str(tmp_path / "raw_reviews.parquet"))
    monkeypatch.setattr(stream_jobs, "FILE_BYTES", 300)
    landing = str(tmp_path / "landing")
    stream_jobs.land_files(spark, str(tmp_path), landing, range(2))
    rows = spark.read.parquet(landing).select("review_id", "src_file", F.input_file_name().alias("file"))
    assert rows.select("file").distinct().count() > 2
    assert rows.groupBy("src_file").agg(F.countDistinct("file").alias("n")).where("n > 1").isEmpty()
    assert sorted(r.review_id for r in rows.collect()) == list(range(50))


def test_a_merge_reads_its_batch_once_for_reviews_and_once_for_file_names(spark):
    state, read = output_folder(spark, "state"), spark.sparkContext.accumulator(0)
    catalog = spark.createDataFrame([(a, a.upper(), None) for a in "abc"], "asin string, title string, brand string")
    merge = upsert._merge_batch(spark, catalog, state, min_reviews=2, cap=2, seed=42)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def land(number: int, *reviews: tuple) -> dict:
        # Reviews made up for this test, each with more than 20 words.
        rows = [(i, asin, stars, "word " * 25, None, True) for i, asin, stars in reviews]
        schema = "review_id long, asin string, overall double, reviewText string, summary string, verified boolean"
        before = read.value
        merge(spark.createDataFrame(rows, schema).coalesce(1).mapInArrow(counted, schema), number)
        assert read.value - before <= 2 * len(rows)
        return {r.asin: (r.avg_rating, r.review_count) for r in upsert.latest_metadata(spark, state).collect()}

    assert land(0, (1, "a", 1.0), (2, "a", 3.0), (3, "b", 5.0), (3, "b", 5.0), (4, None, 1.0)) == {"a": (2.0, 2)}
    assert land(1, (5, "b", 4.0), (6, "c", 2.0)) == {"a": (2.0, 2), "b": (4.5, 2)}
    assert land(2, (1, "a", 1.0), (3, "b", 5.0), (7, "c", 2.0)) == {"a": (2.0, 2), "b": (4.5, 2), "c": (2.0, 2)}
