"""Checks on a dump, CSV exchange, and what changes about products, on hand-made rows."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from reviewlake.operators import brands, complaint_effects, dump_checks, history
from reviewlake.plans import exchange_jobs
from reviewlake.sources import CLEAN_REVIEW_SCHEMA, read_review_csv, write_review_csv

TEXTS = [
    None, "", " ", "\\N", "null", '"', '""', "\\", 'a "b" \\" c', "x,y", "a\nb", "a\rb", "a\r\nb\r\n", "\n", "\r", " outer ", "\t", "#first",
    "007", "café \U0001f600", " ", "\x00", "a\x00b", " ", "'",
]


def test_csv_keeps_every_text(spark, tmp_path):
    rows = [(i, f"{i:010d}", i / 3, text, TEXTS[-i], [True, False, None][i % 3]) for i, text in enumerate(TEXTS)]
    write_review_csv(spark.createDataFrame(rows, CLEAN_REVIEW_SCHEMA).repartition(3), str(tmp_path / "t"))
    back = read_review_csv(spark, str(tmp_path / "t"))
    assert sorted(tuple(r) for r in back.collect()) == rows
    part = read_review_csv(spark, str(tmp_path / "t"), columns=["summary", "asin"], limit=4)
    assert part.columns == ["summary", "asin"] and part.count() == 4
    assert {(r.summary, r.asin) for r in part.collect()} <= {(r[4], r[1]) for r in rows}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_review_csv(spark, str(tmp_path / "missing"))


def test_newest_complete_export_is_read(spark, odd, tmp_path):
    with pytest.raises(FileNotFoundError):
        exchange_jobs.csv_tables(spark, str(tmp_path / "out"))
    first = exchange_jobs.export_csv_tables(spark, odd, str(tmp_path / "out")).count()
    assert exchange_jobs.export_csv_tables(spark, odd, str(tmp_path / "out")).count() == first > 0
    reviews, products = exchange_jobs.csv_tables(spark, str(tmp_path / "out"), {"products": ["asin"]}, limit=2)
    assert (reviews.count(), products.columns) == (2, ["asin"])


RAW = (
    "review_id long, asin string, reviewerID string, unixReviewTime long, overall double, reviewText string, "
    "reviewTime string, landed_at timestamp"
)


def test_each_rule_sets_its_lines_aside(spark):
    # Made-up lines, most of them damaged on purpose.
    day, late = 1425686400, datetime.datetime(2015, 3, 8)
    early = datetime.datetime(2015, 3, 6, 23, 59, 59)
    rows = [
        (1, "a", "r", day, 5.0, "fine", "03 7, 2015", late, []),
        (2, "a", "r", day, 5.0, "fine", "3 07, 2015", late, ["repeat"]),
        (3, "a", None, day, 4.5, "fine", "03 7, 2015", late, ["rating"]),
        (4, "a", None, day, 4.5, "fine", "03 8, 2015", late, ["rating", "date", "repeat"]),
        (5, "b", "r", day, None, "  \n", "03 7, 2015", late, ["rating", "body"]),
        (6, "b", "r", day, 1.0, "", "99 99999999999999999999, 2015", late, ["body", "date"]),
        (7, "b", "r", day, 1.0, None, None, early, ["body", "date", "landing"]),
        (8, "b", "r", day, float("nan"), "x", "yesterday", late, ["rating", "date"]),
    ]
    raw = spark.createDataFrame([r[:-1] for r in rows], RAW)
    marked = dump_checks.with_reasons(raw, dump_checks.repeated_lines(raw))
    assert marked.columns == [*raw.columns, "reasons"]
    assert {r.review_id: r.reasons for r in marked.collect()} == {r[0]: r[-1] for r in rows}


def test_accepted_and_set_aside_lines_are_all_lines(spark, odd, tmp_path):
    aside = exchange_jobs.validate_review_dump(spark, odd, str(tmp_path))
    (folder,) = tmp_path.iterdir()
    raw = spark.read.parquet(f"{odd}/raw_reviews.parquet")
    accepted = spark.read.parquet(f"{folder}/accepted")
    whole = accepted.unionByName(spark.read.parquet(f"{folder}/set_aside").drop("reasons"))
    assert whole.exceptAll(raw.select(*whole.columns)).isEmpty() and whole.count() == raw.count()
    lines = {r.rule: r.lines for r in spark.read.parquet(f"{folder}/broken_rules").collect()}
    assert sum(lines.values()) == sum(len(r.reasons) for r in aside.collect())


def test_facets_agree_with_the_filters(spark):
    products = [("a", "X", "good_product"), ("b", "ALL", "good_product"), ("c", None, "bad_product"), ("d", "x", "bad_product"), ("e", "", "bad_product")]
    reviews = [("a", "positive")] * 3 + [("a", "negative"), ("b", "negative"), ("c", "neutral"), ("d", "negative"), ("e", "positive")]
    products = spark.createDataFrame(products, "asin string, brand string, quality_band string")
    reviews = spark.createDataFrame(reviews, "asin string, sentiment string")
    joined = reviews.join(products, "asin").cache()
    found = brands.facet_counts(reviews, products).collect()
    assert len({r[:3] for r in found}) == len(found)
    assert {r.brand for r in found} == {"ALL", "X", "x"}
    for row in found:
        matching = brands.filter_facets(joined, *row[:3])
        assert (row.products, row.reviews) == (matching.select("asin").distinct().count(), matching.count())
    assert sum(r.reviews for r in found if r.brand == r.quality_band == "ALL") == 2 * joined.count()


def test_shift_day_and_halves(spark):
    rows = [(i, "a", 1.0 if i >= 60 else 5.0, i // 3) for i in range(100)] + [(i, "b", None, 0) for i in range(100, 200)]
    days = spark.createDataFrame(rows, "review_id long, asin string, overall double, unixReviewTime long")
    shifts = history.quality_shifts(days.withColumnRenamed("unixReviewTime", "day"), 100).collect()
    assert [(r.asin, r.shift_day, r.rows_before, r.bad_rate_before, r.bad_rate_after, r.strength) for r in shifts] == [("a", 20, 60, 0, 1, pytest.approx(100))]
    found = {r.asin: r for r in history.halves(days, 100).collect()}
    assert (found["a"].older_bad_rate, found["a"].newer_bad_rate, found["a"].avg_rating) == (0, 0.8, 5)
    assert (found["b"].older_bad_rate, found["b"].avg_rating) == (0, 0)


def test_star_effects_are_those_of_a_fit_with_product_constants(spark):
    rng = np.random.default_rng(5)
    words = {"battery": ["battery", "Charge"], "sound": ["noise"], "never": ["zeppelin"], "twin": ["noise"], "alone": ["once"]}
    lexicon = [("topic", word, label) for label, listed in words.items() for word in listed] + [("action", "x", "other")]
    rows = []
    for i in range(300):
        text = " ".join(w for w in ("battery", "CHARGE", "noise", "fine") if rng.random() < 0.4)
        rows.append((f"p{i % 7}", float(rng.integers(1, 6)), text))
    rows += [("single", 1.0, "once"), ("p1", None, "noise")]
    got = complaint_effects.star_effects(
        spark.createDataFrame(rows, "asin string, overall double, text string"),
        spark.createDataFrame(lexicon, "kind string, keyword string, label string"),
    )
    found = {r.category: (r.reviews, r.star_effect) for r in got.collect()}
    rated = [r for r in rows[:300]]
    noise = np.array(["noise" in r[2] for r in rated], float)
    battery = np.array(["battery" in r[2].lower() or "charge" in r[2].lower() for r in rated], float)
    constants = np.array([[r[0] == f"p{k}" for k in range(7)] for r in rated], float)
    fitted = np.linalg.lstsq(np.c_[battery, noise, constants], np.array([r[1] for r in rated]), rcond=None)[0]
    assert found["battery"] == (battery.sum(), pytest.approx(fitted[0]))
    assert found["sound"] == found["twin"] == (noise.sum(), None)
    assert (found["never"], found["alone"]) == ((0, None), (1, None))
