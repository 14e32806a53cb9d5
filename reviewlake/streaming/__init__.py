"""Structured Streaming jobs over landed dump files.

Each job reads a landing folder of Parquet files with the declared raw
schema, so files are picked up in arrival order and progress is recorded in
a checkpoint folder: a stopped job resumes where it left off, and a run with
no new file does nothing.
"""

from reviewlake.streaming.ingest import ingest_reviews
from reviewlake.streaming.running import running_product_stats, running_rating_counts
from reviewlake.streaming.upsert import upsert_product_metadata

__all__ = ["ingest_reviews", "running_product_stats", "running_rating_counts", "upsert_product_metadata"]
