"""All pipeline stages in a row, on odd documents, on none, and with columns that operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose

CLASHES = ["spans", "n_removed", "_id", "_row", "row_key", "again", "copies", "time", "text_hash", "piece_ids", "fingerprint", "_hash"]


def run(spark, docs, folder):
    docs.write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


@pytest.fixture(scope="module")
def kept(spark, odd_docs, tmp_path_factory):
    passage = " ".join(prose(11, 60))
    more = [
        (901, " ".join(prose(12, 80)) + " " + passage, "en", "a", 0),
        (902, passage + " " + " ".join(prose(13, 80)), "en", "a", 0),
        (903, " ".join(prose(12, 80)) + " " + passage, "en", "b", 0),
    ]
    docs = odd_docs.unionByName(spark.createDataFrame(more, odd_docs.schema))
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(CLASHES)])
    return run(spark, docs, tmp_path_factory.mktemp("odd")).collect()


def test_stages_take_effect_together(kept):
    by_id = {}
    for row in kept:
        by_id.setdefault(row.doc_id, row)
    assert {901, 902} <= set(by_id) and 903 not in by_id
    assert by_id[901].text.endswith(" ".join(prose(11, 60))) and by_id[902].text == " ".join(prose(13, 80))
    assert by_id[902].n_chars == len(by_id[902].text)
    assert {9, 12, 18} & set(by_id) == {9}, "one of the copies stays"
    assert by_id[15].text.strip() == "extra", "a longer copy keeps what is new in it"
    assert not {27, 30, 33, 36, 42, 51, 54} & set(by_id), "blank, short and junk texts go"


def test_texts_decode_and_other_columns_stay(kept):
    assert kept and all(row.restored and row._piece_ids for row in kept)
    assert {tuple(row[name] for name in CLASHES) for row in kept} == {tuple(range(len(CLASHES)))}


def test_no_documents_give_none(spark, no_docs, tmp_path):
    assert run(spark, no_docs, tmp_path).count() == 0
