"""Declared schemas, table readers and file sinks."""

from reviewlake.sources.tables import (
    CATALOG_SCHEMA,
    LEXICON_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REQUEST_SCHEMA,
    STOP_WORD_SCHEMA,
    VECTOR_SCHEMA,
    read_catalog,
    read_lexicon,
    read_raw_reviews,
    read_requests,
    read_review_vectors,
    read_stop_words,
    table_path,
)
from reviewlake.sources.files import (
    CLEAN_REVIEW_SCHEMA,
    PRODUCT_SCHEMA,
    read_catalog_json,
    read_review_csv,
    read_review_json,
    write_json_documents,
    write_review_csv,
    write_table,
)
from reviewlake.sources.publishing import published

__all__ = [
    "CATALOG_SCHEMA",
    "CLEAN_REVIEW_SCHEMA",
    "LEXICON_SCHEMA",
    "PRODUCT_SCHEMA",
    "RAW_REVIEW_SCHEMA",
    "REQUEST_SCHEMA",
    "STOP_WORD_SCHEMA",
    "VECTOR_SCHEMA",
    "published",
    "read_catalog",
    "read_catalog_json",
    "read_lexicon",
    "read_raw_reviews",
    "read_requests",
    "read_review_csv",
    "read_review_json",
    "read_review_vectors",
    "read_stop_words",
    "table_path",
    "write_json_documents",
    "write_review_csv",
    "write_table",
]
