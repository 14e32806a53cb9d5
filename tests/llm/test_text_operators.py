"""The text operators against plain Python versions on small rows."""

from __future__ import annotations

import collections
import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import lattice_lm, pieces, quality_rules, simhash_groups, substring_dedup
from reviewlake.llm.components import connected_components
from reviewlake.llm.running import running_total

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary()


def test_quality_measures_match_plain_counts(odd_docs):
    for row in odd_docs.join(quality_rules.quality_report(odd_docs), "doc_id").collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row.base_failed and row.kept)


def test_rule_order_does_not_change_the_verdict(odd_docs):
    rules = {**quality_rules.BASE_RULES, **quality_rules.RULES}
    bound = quality_rules.bind(quality_rules.words(F.col("text")), lambda w: F.array(
        *[quality_rules.cascade(rules, order, quality_rules.signals(F.col("text"), w)) for order in (list(rules), list(rules)[::-1])]
    ))
    assert all(a == b for (a, b), in odd_docs.select(bound).collect())


def test_good_documents_keep_their_columns(odd_docs, no_docs):
    kept = quality_rules.keep_good(odd_docs.withColumn("Words", F.lit(1)))
    assert kept.columns == [*odd_docs.columns, "Words"]
    assert {3, 6, 9, 12}.issubset({row.doc_id for row in kept.collect()})
    assert not {27, 30, 33, 36, 42, 51, 54} & {row.doc_id for row in kept.collect()}
    assert quality_rules.keep_good(no_docs).count() == 0
    assert quality_rules.quality_report(no_docs).count() == 0


def plain_groups(prints: dict[int, int], distance: int = 3) -> dict[int, int]:
    group = {key: key for key in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= distance and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_near_duplicate_groups_match_all_pairs(odd_docs, no_docs):
    rows = simhash_groups.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows if r.doc_id is not None}
    expected = plain_groups(prints)
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == expected
    assert prints[30] == prints[33] == prints[36] == 0
    kept = simhash_groups.one_of_each_group(odd_docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert simhash_groups.near_duplicates(no_docs).count() == 0


def test_index_links_every_close_pair(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**63, 40).tolist()
    prints = {c ^ sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for c in centres for _ in range(12)}
    prints = [p % 2**63 for p in prints]
    monkeypatch.setattr(simhash_groups, "BUCKET_ROWS", 8)  # forces buckets to be divided
    table = spark.createDataFrame([(p,) for p in set(prints)], "fingerprint long")
    found = {r.node: r.component for r in connected_components(simhash_groups.linked_fingerprints(table)).collect()}
    expected = plain_groups({p: p for p in set(prints)})
    assert {p: found.get(p, p) for p in expected} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_running_totals_of_null_and_large_groups(spark):
    rows = [(None if i % 3 else "k", i, i % 7) for i in range(500)]
    table = spark.createDataFrame(rows, "k string, i long, v long").withColumn("h", F.xxhash64("i")).checkpoint()
    got = running_total(table, ["k"], "h", "v", "before").collect()
    for key in (None, "k"):
        total = 0
        # Hashes are cut into cells by their bits, so negative ones come last.
        for row in sorted((r for r in got if r.k == key), key=lambda r: (r.h % 2**64 >> 52, r.h)):
            assert row.before == total
            total += row.v


def test_repeated_passages_match_a_plain_search(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.where("doc_id is not null").collect()}
    first: dict[tuple, int] = {}
    for doc_id in sorted(texts):
        words = WORD.findall(texts[doc_id])
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), doc_id)
    for row in substring_dedup.remove_repeats(odd_docs).collect():
        words = WORD.findall(texts.get(row.doc_id, "")) if row.doc_id is not None else []
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < row.doc_id for k in range(50)}
        assert row.n_removed == len(gone)
        if row.doc_id is not None:
            assert WORD.findall(row.text or "") == [w for at, w in enumerate(words) if at not in gone]
        if not gone and row.doc_id is not None:
            assert (row.text or "") == texts[row.doc_id]
    assert substring_dedup.remove_repeats(no_docs).count() == 0


def test_encoding_restores_every_text(odd_docs, no_docs, vocabulary):
    encoded = pieces.encode(odd_docs.withColumn("PIECE_IDS", F.lit(1)), vocabulary)
    assert encoded.columns[-3:] == ["PIECE_IDS", "_piece_ids", "restored"]
    decoded = pieces.decode(encoded.select("text", "restored", "_piece_ids"), vocabulary, "_piece_ids").collect()
    assert all(r.restored and r.decoded == r.text for r in decoded)
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_best_pieces_have_the_highest_score(vocabulary):
    numbers = {piece: n for n, piece in enumerate(vocabulary.pieces) if piece}

    def best(word: str) -> float:
        options = [vocabulary.scores[numbers[word[:k]]] + (best(word[k:]) if word[k:] else 0) for k in range(1, len(word) + 1) if word[:k] in numbers]
        return max(options, default=-math.inf)

    for word in (" the", " banana", " unrelated", "aaaa"):
        found = pieces.best_pieces(vocabulary, word)
        assert "".join(vocabulary.pieces[n] for n in found) == word
        assert sum(vocabulary.scores[n] for n in found) == pytest.approx(best(word))


def test_lattice_sums_all_segmentations(vocabulary):
    numbers = {piece: n for n, piece in enumerate(vocabulary.pieces) if piece}
    lattice = lattice_lm.Lattice(vocabulary, list(vocabulary.scores))

    def total(word: str) -> float:
        return 1.0 if not word else sum(
            math.exp(vocabulary.scores[numbers[word[:k]]]) * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in numbers
        )

    for word in (" the", " banana", " tests"):
        assert lattice.log_probability(word) == pytest.approx(math.log(total(word)))
    assert math.isfinite(lattice.log_probability(" " + "xq" * 3000 + "日"))
    expected = np.zeros(len(vocabulary.scores))
    lattice.add_expected(" banana", expected)
    assert sum(n * len(vocabulary.pieces[i]) for i, n in enumerate(expected) if n) == pytest.approx(7)


def test_text_likelihoods_count_training_words(odd_docs, no_docs, vocabulary):
    docs = odd_docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)))
    words = {True: collections.Counter(), False: collections.Counter()}
    tokens = {}
    for row in docs.collect():
        found = [w.encode().lower() for w in WORD.findall(row.text or "")] + [None]
        words[row.held_out].update(found)
        tokens[row.doc_id, row.text] = found
    known = words[False]
    total, below = sum(known.values()), sum(known.values()) + 0.1 * (len(known) + 1)
    expected = sorted(
        (len(t), sum(w in known for w in t), round(sum(math.log10((known[w] + 0.1) / below) for w in t), 6))
        for t in (tokens[r.doc_id, r.text] for r in docs.collect())
    )
    got = lattice_lm.score_texts(docs, vocabulary).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in got)
    assert lattice_lm.score_texts(no_docs.withColumn("held_out", F.lit(False)), vocabulary).count() == 0
