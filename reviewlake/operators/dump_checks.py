"""Checks on the lines of a review dump before anything is computed from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import WHITESPACE, utc_day

# What makes two lines records of the same review.
SAME_REVIEW = ["asin", "reviewerID", "unixReviewTime", "overall", "reviewText"]


def repeated_lines(raw: DataFrame) -> DataFrame:
    """``review_id`` of every line that repeats one with a smaller id; null equals null.

    Equal lines are reduced to their smallest id before the shuffle, so a
    review that was landed a million times is no large group anywhere. Bodies
    are compared by their SHA-256 digest, which keeps them out of the shuffle.
    """
    same = [F.sha2("reviewText", 256).alias(c) if c == "reviewText" else F.col(c) for c in SAME_REVIEW]
    first = raw.select("review_id", *same).groupBy(*SAME_REVIEW).agg(F.min("review_id").alias("review_id"))
    return raw.select("review_id").distinct().join(first.select("review_id"), "review_id", "left_anti")


def with_reasons(raw: DataFrame, repeated: DataFrame) -> DataFrame:
    """All lines with ``reasons``, the names of the rules that each one breaks.

    * rating: the stars are not one of 1, 2, 3, 4 and 5
    * body: no text but white space
    * date: ``reviewTime`` (month day, year) is not the UTC day of ``unixReviewTime``
    * landing: landed before it was written
    * repeat: its id is in ``repeated``
    """
    day = utc_day("unixReviewTime")
    number = r"0*(\d+)"
    written = [F.regexp_extract("reviewTime", rf"^\s*{number}\s+{number}\s*,\s*{number}\s*$", group) for group in (1, 2, 3)]
    real = [part(day).cast("string") for part in (F.month, F.day, F.year)]
    same_day = (written[0] == real[0]) & (written[1] == real[1]) & (written[2] == real[2])
    rules = {
        "rating": ~F.col("overall").isin(1.0, 2.0, 3.0, 4.0, 5.0) | F.col("overall").isNull(),
        "body": ~F.coalesce(F.col("reviewText").rlike(f"[^{WHITESPACE}]"), F.lit(False)),
        "date": ~F.coalesce(same_day, F.lit(False)),
        "landing": F.unix_seconds("landed_at") < F.col("unixReviewTime"),
        "repeat": F.col("_repeated").isNotNull(),
    }
    marked = raw.join(repeated.select("review_id", F.lit(True).alias("_repeated")), "review_id", "left")
    broken = F.array_compact(F.array(*[F.when(breaks, name) for name, breaks in rules.items()]))
    return marked.select(*raw.columns, broken.alias("reasons"))
