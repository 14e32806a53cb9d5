"""Statistical profiles returned as tables: summaries, histograms, densities, fits.

Exact quantiles use Spark's ``percentile`` (linear interpolation at
position q*(n-1)), which keeps one counter per distinct value: cheap for
lengths and counts, whose distinct values are few. The approximate jobs use
``percentile_approx`` and ``approx_count_distinct`` for one-pass profiling.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import attach_scalars

QUARTILES = [0.25, 0.5, 0.75]


def _quantiles(col: str, qs: list[float]) -> F.Column:
    return F.percentile(F.col(col), F.array(*[F.lit(q) for q in qs]))


def describe_counts(counts: DataFrame, col: str = "reviews") -> DataFrame:
    """Count, nulls, mean, sample deviation, extremes and quartiles of ``col``."""
    x = F.col(col)
    agg = counts.agg(
        F.count(x).alias("products"),
        F.count_if(x.isNull()).alias("null_count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        _quantiles(col, QUARTILES).alias("_q"),
        F.max(x).alias("max"),
    )
    return agg.select(
        F.col("products").cast("bigint"),
        F.col("null_count").cast("bigint"),
        "mean",
        "std",
        F.col("min").cast("bigint"),
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("max").cast("bigint"),
    )


def equal_width_histogram(values: DataFrame, col: str, bins: int, group: str = "view") -> DataFrame:
    """Zero-filled equal-width histogram of ``col`` per ``group``, min to max.

    Bin b covers [lo + (b-1)w, lo + bw); the maximum falls in the last bin.
    When min equals max the range is widened by 0.5 on both sides. Values are
    counted per (group, bin) before the bin grid (``bins`` rows per group)
    is joined, and the per-group ranges are a small broadcast table.
    """
    x = F.col(col).cast("double")
    data = values.where(x.isNotNull()).select(group, x.alias("_x"))
    ranges = data.groupBy(group).agg(F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    flat = F.col("_mn") == F.col("_mx")
    ranges = ranges.select(
        group,
        F.when(flat, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(flat, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    guess = F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1
    # The division may round across an edge, so the computed edges decide.
    raw_bin = (
        F.when(F.col("_x") < F.col("_lo") + (guess - 1) * width, guess - 1)
        .when(F.col("_x") >= F.col("_lo") + guess * width, guess + 1)
        .otherwise(guess)
    )
    counted = (
        data.join(F.broadcast(ranges), group)
        .select(group, F.least(raw_bin, F.lit(bins)).alias("bin"))
        .groupBy(group, "bin")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    grid = ranges.select(group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        group,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
    )
    return grid.join(counted, [group, "bin"], "left").select(
        group,
        F.col("bin").cast("int"),
        "lower",
        "upper",
        F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
    )


def box_stats(features: DataFrame, col: str = "word_len", by: str = "overall") -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outliers per group.

    Each group's quartiles form a small table broadcast back to the rows; the
    whiskers and the outlier count take one more pass each.
    """
    rows = features.where(F.col(by).isNotNull()).select(by, col)
    quart = rows.groupBy(by).agg(F.count(F.lit(1)).alias("n"), _quantiles(col, QUARTILES).alias("_q")).select(
        by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    v = F.col(col)
    whiskers = (
        rows.join(F.broadcast(quart), by)
        .groupBy(by)
        .agg(
            F.min(F.when(v >= F.col("q1") - 1.5 * F.col("iqr"), v)).alias("whisker_low"),
            F.max(F.when(v <= F.col("q3") + 1.5 * F.col("iqr"), v)).alias("whisker_high"),
        )
    )
    limits = quart.join(whiskers, by)
    outliers = (
        rows.join(F.broadcast(limits.select(by, "whisker_low", "whisker_high")), by)
        .groupBy(by)
        .agg(F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("outliers"))
    )
    return limits.join(outliers, by).select(
        by,
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        F.col("whisker_low").cast("bigint"),
        F.col("whisker_high").cast("bigint"),
        F.col("outliers").cast("bigint"),
    )


def length_cap(features: DataFrame, col: str = "word_len", q: float = 0.99) -> DataFrame:
    """One row: the row count and the linear q-quantile of ``col``."""
    return features.agg(F.count(F.lit(1)).alias("rows"), F.percentile(F.col(col), F.lit(q)).alias("p99"))


def winsorize_summary(features: DataFrame, col: str = "word_len", q: float = 0.99) -> DataFrame:
    """The q-quantile of ``col`` and the number of rows strictly above it."""
    cap = length_cap(features, col, q)
    flagged = attach_scalars(features.select(col), cap.select("p99"))
    above = flagged.agg(F.count_if(F.col(col) > F.col("p99")).alias("rows_capped"))
    return attach_scalars(cap, above).select(
        F.col("rows").cast("bigint"), "p99", F.col("rows_capped").cast("bigint")
    )


def capped_lengths(features: DataFrame, col: str = "word_len", q: float = 0.99) -> DataFrame:
    """Rows with ``capped`` = min(col, q-quantile) and group 'bad' / 'non_bad'."""
    cap = length_cap(features, col, q).select("p99")
    return attach_scalars(features.select(col, "is_bad_review"), cap).select(
        F.when(F.col("is_bad_review"), "bad").otherwise("non_bad").alias("group"),
        F.least(F.col(col).cast("double"), F.col("p99")).alias("capped"),
    )


def capped_length_summary(features: DataFrame) -> DataFrame:
    """Mean, exact median and population deviation of capped length per group."""
    return capped_lengths(features).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("capped").alias("mean"),
        F.median("capped").alias("median"),
        F.stddev_pop("capped").alias("std"),
    )


def kernel_density(features: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of capped length per group on an even grid.

    Bandwidth is the sample deviation times n^(-1/5). Rows are reduced to
    (group, value, count) first, so the grid join costs points x distinct
    values per group, never points x rows.
    """
    capped = capped_lengths(features)
    moments = capped.groupBy("group").agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("capped").alias("_sd"),
        F.min("capped").alias("_mn"),
        F.max("capped").alias("_mx"),
    )
    moments = moments.where((F.col("_n") >= 2) & (F.col("_sd") > 0)).withColumn(
        "_h", F.col("_sd") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    )
    values = capped.groupBy("group", "capped").agg(F.count(F.lit(1)).alias("_c"))
    step = (F.col("_mx") - F.col("_mn")) / F.lit(float(points - 1))
    grid = moments.select(
        "group", "_n", "_h", "_mn", "_mx", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("x", F.col("_mn") + F.col("point") * step)
    z = (F.col("x") - F.col("capped")) / F.col("_h")
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (
        grid.join(values, "group")
        .groupBy("group", "point", "x", "_n", "_h")
        .agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_s"))
        .select("group", F.col("point").cast("int"), "x", (F.col("_s") / norm).alias("density"))
    )


def rating_correlation(quality: DataFrame, x: str = "avg_rating", y: str = "bad_review_rate") -> DataFrame:
    """Pearson correlation of two columns over rows where both are present.

    Null with fewer than two rows or a constant column (no division error).
    """
    rows = quality.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = rows.agg(
        F.count(F.lit(1)).alias("products"),
        F.covar_pop(x, y).alias("_cov"),
        F.stddev_pop(x).alias("_sx"),
        F.stddev_pop(y).alias("_sy"),
    )
    r = F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy"))
    ok = (F.col("products") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return agg.select(
        F.col("products").cast("bigint"),
        F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"),
    )


def polynomial_trend(
    spark: SparkSession, quality: DataFrame, x: str = "avg_rating", y: str = "bad_review_rate",
    degree: int = 3, points: int = 300,
) -> DataFrame:
    """Least-squares polynomial of y on x with an evenly spaced curve.

    The fit is distributed as normal equations: one aggregate of centred
    power sums (2*degree + 1 of x, degree + 1 of x*y) reaches the driver,
    which solves the small system and expands it back to powers of x.
    Fewer than ``degree + 1`` distinct x values give no rows.
    """
    rows = quality.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")
    )
    ranges = rows.agg(
        F.avg("x").alias("m"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.countDistinct("x").alias("k")
    )
    t = F.col("x") - F.col("m")
    sums = attach_scalars(rows, ranges).agg(
        *[F.sum(F.pow(t, F.lit(float(p)))).alias(f"sx{p}") for p in range(2 * degree + 1)],
        *[F.sum(F.pow(t, F.lit(float(p))) * F.col("y")).alias(f"sxy{p}") for p in range(degree + 1)],
        F.first("m").alias("m"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.first("k").alias("k"),
    ).collect()
    schema = "point int, x double, y double, c3 double, c2 double, c1 double, c0 double"
    row = sums[0] if sums else None
    if row is None or row["k"] is None or row["k"] < degree + 1:
        return spark.createDataFrame([], schema)
    gram = np.array([[row[f"sx{i + j}"] for j in range(degree + 1)] for i in range(degree + 1)])
    rhs = np.array([row[f"sxy{i}"] for i in range(degree + 1)])
    centred = np.linalg.solve(gram, rhs)  # coefficients of (x - m)^p, lowest power first
    poly = np.polynomial.Polynomial(centred)
    shifted = poly(np.polynomial.Polynomial([-row["m"], 1.0]))
    coeffs = list(shifted.coef) + [0.0] * (degree + 1 - len(shifted.coef))  # lowest power first
    c0, c1, c2, c3 = (float(c) for c in coeffs[:4])
    lo, hi = float(row["lo"]), float(row["hi"])
    idx = spark.range(points).select(F.col("id").cast("int").alias("point"))
    xs = F.lit(lo) + F.col("point") * F.lit((hi - lo) / (points - 1))
    curve = idx.withColumn("x", xs)
    yv = ((F.lit(c3) * F.col("x") + F.lit(c2)) * F.col("x") + F.lit(c1)) * F.col("x") + F.lit(c0)
    return curve.select(
        "point", "x", yv.alias("y"), F.lit(c3).alias("c3"), F.lit(c2).alias("c2"), F.lit(c1).alias("c1"),
        F.lit(c0).alias("c0"),
    )


def approx_length_quantiles(
    cleaned_lengths: DataFrame, qs: tuple[float, ...] = (0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``word_len`` per star value, one pass.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most n / accuracy.
    """
    rows = cleaned_lengths.where(F.col("overall").isNotNull())
    agg = rows.groupBy("overall").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("word_len", [float(q) for q in qs], accuracy).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("overall", "n", F.explode(pairs).alias("p")).select(
        "overall", F.col("p.q").alias("q"), F.col("n").cast("bigint"), F.col("p.value").cast("bigint").alias("value")
    )


def approx_review_count_summary(
    cleaned: DataFrame, qs: tuple[float, ...] = (0.5, 0.75, 0.99), rsd: float = 0.02, accuracy: int = 10_000
) -> DataFrame:
    """Exact review count, approximate product count and per-product count quantiles."""
    totals = cleaned.agg(
        F.count(F.lit(1)).alias("reviews"), F.approx_count_distinct("asin", rsd).alias("products")
    )
    per_product = cleaned.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    quants = per_product.agg(F.percentile_approx("n", [float(q) for q in qs], accuracy).alias("_v"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return attach_scalars(totals, quants).select(
        F.col("reviews").cast("bigint"),
        F.col("products").cast("bigint"),
        *[F.col("_v")[i].cast("bigint").alias(nm) for i, nm in enumerate(names)],
    )
