"""Adjusted ratings against a direct solution of the same equations."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake.operators import fair_ratings
from reviewlake.plans import cleaning_jobs, dashboard_jobs

SCHEMA = "asin string, reviewerID string, overall double"


def test_ratings_and_leniencies_minimise_the_penalised_error(spark):
    rng = np.random.default_rng(4)
    rows = [(f"p{rng.integers(12) ** 2 // 12}", f"r{rng.integers(20)}", float(rng.integers(1, 6))) for _ in range(150)]
    rows += [rows[0], rows[0], ("p0", None, 5.0), ("p1", "r1", None), ("alone", "once", 4.0), ("alone", "twice", 4.0)]
    products, reviewers = fair_ratings.adjusted_ratings(spark.createDataFrame(rows, SCHEMA))
    found = {r.asin: r for r in products.collect()}
    lenient = {r.reviewerID: r.leniency for r in reviewers.collect()}

    rated = [r for r in rows if r[2] is not None]
    names = sorted({r[0] for r in rated}) + sorted({r[1] for r in rated if r[1]})
    at = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rated), len(names)))
    for i, (asin, reviewer, _) in enumerate(rated):
        design[i, at[asin]] = 1
        if reviewer:
            design[i, at[reviewer]] = 1
    penalty = np.diag([5.0 if name in lenient else 0.0 for name in names])
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([r[2] for r in rated]))
    assert len(found) + len(lenient) == len(names)
    for name, value in zip(names, exact):
        assert (lenient[name] if name in lenient else found[name].adjusted_rating) == pytest.approx(value, abs=1e-7)
    assert found["alone"].adjusted_rating == found["alone"].avg_rating == 4.0
    assert found["p0"].reviews == sum(r[0] == "p0" for r in rated)


def test_no_reviews_give_no_ratings(spark):
    products, reviewers = fair_ratings.adjusted_ratings(spark.createDataFrame([("p", "r", None)], SCHEMA))
    assert products.isEmpty() and reviewers.isEmpty()


def test_job_rates_every_product_and_writes_leniencies(spark, sf001, tmp_path):
    found = dashboard_jobs.adjusted_product_ratings(spark, sf001, str(tmp_path / "reviewers")).toPandas()
    rated = cleaning_jobs.load_review_dump(spark, sf001).where("overall is not null")
    assert dict(zip(found["asin"], found["reviews"])) == {r.asin: r["count"] for r in rated.groupBy("asin").count().collect()}
    written = spark.read.parquet(str(tmp_path / "reviewers")).toPandas()
    assert written["reviews"].sum() == found["reviews"].sum()
    # The penalty balances the errors, so each product's leniencies explain its shift and the total is conserved.
    shift = (found["reviews"] * (found["avg_rating"] - found["adjusted_rating"])).sum()
    assert shift == pytest.approx((written["reviews"] * written["leniency"]).sum(), abs=1e-5)
