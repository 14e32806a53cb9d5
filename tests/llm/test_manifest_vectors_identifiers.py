"""The dataset manifest, whitening and personal data against plain Python versions on small rows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import jobs, merkle_manifest, personal_data, whitening


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], at: int) -> tuple[str, list[str]]:
    """The digest above all ``nodes``, and the siblings met on the way from one of them."""
    siblings = []
    while len(nodes) > 1:
        start = at // 8 * 8
        siblings += [node for i, node in enumerate(nodes[start : start + 8], start) if i != at]
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 65, "b": 8, "c": 1}, {f"l{i:02}": i + 1 for i in range(11)}])
def test_manifest_proves_unchanged_rows_only(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle_manifest, "SHARED_LEVELS", 1)
    rows = [(i, lang, digest(f"{lang}{i}"), None if i % 3 else digest(f"{lang}{i}!"), 7) for lang, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows[::-1], "id long, lang string, leaf string, now string, branch int")
    manifest = merkle_manifest.build_manifest(leaves, "lang", "id")
    found = {(r.lang, r.id): r for r in merkle_manifest.check_rows(manifest, "now", "id", "lang", "branch").collect()}
    assert len(found) == len(rows)

    names = sorted(sizes, key=lambda name: (name is not None, name))
    trees = [[digest(f"{lang}{i}") for i in range(sizes[lang])] for lang in names]
    subroots = [climb(tree, 0)[0] for tree in trees]
    for at, (lang, tree) in enumerate(zip(names, trees)):
        root, upper = climb(subroots, at)
        for i, leaf in enumerate(tree):
            row = found[lang, i]
            assert (row.leaf, row.subroot, row.root, row.branch) == (leaf, subroots[at], root, 7)
            assert row.proof_sha256 == digest(*climb(tree, i)[1], *upper)
            assert row.verified == (row.folded_root == root) == (i % 3 != 0)


def test_row_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.createDataFrame([(None, "", "é")], "a string, b string, c string")
    assert row.select(merkle_manifest.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()[0] == digest("-", "0:", "2:é")


def test_manifest_of_no_rows_and_of_repeated_keys(spark):
    leaves = spark.createDataFrame([], "id long, lang string, leaf string, now string")
    manifest = merkle_manifest.build_manifest(leaves, "lang", "id")
    assert manifest.root is None and merkle_manifest.check_rows(manifest, "now", "id").count() == 0
    leaves = spark.createDataFrame([(None, None, digest(str(i % 5)), None) for i in range(10)], leaves.schema)
    checked = merkle_manifest.check_rows(merkle_manifest.build_manifest(leaves, "lang", "id"), "now", "id")
    assert [r.verified for r in checked.collect()] == [True] * 10


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    deviations = np.array([900.0, 30.0, 2.0, 1e-3, 1e-5])
    rows = rng.normal(size=(400, 5)) * deviations @ np.linalg.qr(rng.normal(size=(5, 5)))[0] + 1e6
    vectors = spark.createDataFrame([(i, row.tolist(), "kept") for i, row in enumerate(rows)], "id long, x array<double>, whitened string")
    fit = whitening.fit_whitening(vectors, "x", 4)
    left, sigma, right = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    assert fit.variances == pytest.approx(sigma[:4] ** 2 / 400, rel=1e-6)
    found = np.array([row._whitened for row in whitening.whiten(vectors, "x", fit).orderBy("id").collect()])
    assert np.abs(found) == pytest.approx(np.abs(left[:, :4]) * 20, abs=1e-4)
    assert whitening.identity_error(vectors, "x", fit) < 1e-4


def test_whitening_leaves_constant_directions_out(spark):
    plane = [(i, [float(i), 2.0 * i + (i % 3), 5.0, 3.0 * i + (i % 3)]) for i in range(50)]
    vectors = spark.createDataFrame(plane, "id long, x array<double>")
    fit = whitening.fit_whitening(vectors, "x")
    assert fit.directions.shape == (4, 2)
    assert whitening.identity_error(vectors, "x", fit) < 1e-9
    same = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "id long, x array<double>")
    assert len(whitening.fit_whitening(same, "x").variances) == 0
    assert whitening.fit_whitening(vectors.limit(0), "x") is None


@pytest.fixture
def table(spark, tmp_path):
    """Stores rows as the table that a job reads, and returns the folder."""

    def store(name: str, rows: list[tuple], schema: str) -> str:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return store


def test_whitened_vectors_drop_unusable_rows_and_keep_exact_deviations(spark, table):
    rng = np.random.default_rng(4)
    good = [(i, [float(x) for x in np.float32(rng.normal(size=3))]) for i in range(30)]
    odd = [(90, None), (91, [1.0, None, 2.0]), (92, [float("nan")] * 3), (93, [float("-inf"), 0.0, 0.0]), (94, []), (95, [1.0])]
    folder = table("embeddings", good + odd, "vec_id long, embedding array<float>")
    rows = jobs.whitened_vectors(spark, folder).collect()
    grid = [[int(np.floor(1024 * x)) + 100_000 for x in vector] for _, vector in good]
    totals = [sum(column) for column in zip(*grid)]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in range(30) for c in (1, 2, 3)}
    for row in rows:
        assert row.n == 30 and row.identity_error < 1e-9
        assert row.deviation == sum((30 * x - total) ** 2 for x, total in zip(grid[row.vec_id], totals))
    assert sum(r.explained for r in rows if r.vec_id == 0) == pytest.approx(1)
    assert jobs.whitened_vectors(spark, table("embeddings", odd[:4], "vec_id long, embedding array<float>")).count() == 0


# All identifiers below are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, found: str) -> bool:
    number = re.sub("[^0-9]", "", found)
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
    checks = {"ip": lambda: all(int(part) < 256 for part in found.split(".")), "phone": lambda: 9 <= len(number) <= 15}
    checks["card"] = lambda: 12 <= len(number) <= 19 and sum(doubled) % 10 == 0
    return checks.get(kind, lambda: True)()


ODD_TEXTS = [
    "write to a.b@c.de.f_x@y.org, a@b@c.d or @x.y and é1@é.fr",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000000255.01.1.9. 1.2.3",
    "4111 1111 1111 1111 4111-1111-1111-1111 4111  1111 1 2",
    "+1 (555) 123-4567 ... +49.30 +49 30 1234567 ( +1+22 333 444 55",
    "🎉🎉 +1 555 123 4567\n4111111111111111é10.0.0.1",
    "@" * 3000 + "9" * 3000 + "." + "a" * 3000 + ".1" * 3000,
    "", " ", None, "no data", None,
]


def test_strict_matches_equal_plain_search(spark, table):
    rows = [(i, text) for i, text in enumerate([*ODD_TEXTS, ODD_TEXTS[0]])]
    found = {r.doc_id: r for r in jobs.document_personal_data(spark, table("documents", rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans = [
            (m.start(), at, f"{kind}:{m.start()}:{m.end()}")
            for at, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text or "") if is_valid(kind, m.group())
        ]
        base = ",".join(span for *_, span in sorted(spans))
        assert found[i].base_sha256 == digest(base) and found[i].spans == base
        assert [found[i][f"n_{kind}"] for kind in PLAIN] == [sum(at == k for _, at, _ in spans) for k in range(4)]


def test_contexts_reveal_identifiers_that_no_strict_pattern_matches(spark):
    texts = [f"Please call me at +1 (555) 010-{n:04} today" for n in range(8)]
    texts += ["so call me at (555) 010-7777!", "built in 2019, see (555) 010-7777.", "the year 5550109999 was long", *[f"the year {n}" for n in range(9)]]
    texts += ["call me at noon", "call me at 5"]
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, kind int")
    rows = personal_data.find_personal_data(docs).collect()
    assert sorted(r.found for r in rows if not r.strict) == ["(555) 010-7777"] * 2
    assert {r.kind for r in rows} == {"phone"} and sum(r.strict for r in rows) == 8
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
