"""Jobs that take in review dumps and hand tables to other programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake import sources
from reviewlake.operators import dump_checks
from reviewlake.plans.tables import ReviewTables
from reviewlake.session import latest_version, new_version, shared_folder

REVIEWS, PRODUCTS = "reviews", "products"


def csv_tables(
    spark: SparkSession, folder: str, columns: dict[str, list[str]] | None = None, limit: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """The reviews and products of the newest complete export below ``folder``.

    ``columns`` names the columns to read of ``reviews`` and of ``products``, and
    ``limit`` the rows of each. Without a complete export this is an error.
    """
    version = latest_version(spark, folder, PRODUCTS)
    if version is None:
        raise FileNotFoundError(f"no exported tables below {folder}")
    schemas = {REVIEWS: sources.CLEAN_REVIEW_SCHEMA, PRODUCTS: sources.PRODUCT_SCHEMA}
    reviews, products = (
        sources.read_review_csv(spark, f"{version}/{name}", schema, (columns or {}).get(name), limit)
        for name, schema in schemas.items()
    )
    return reviews, products


def export_csv_tables(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the analysis reviews and the product metadata as headed CSV; return them joined, as read back.

    Each run writes both tables into a new folder below ``output``, so readers
    of ``csv_tables`` change from one pair of tables to the next at once.
    """
    base = output or shared_folder(spark, "csv", data_dir)
    folder = new_version(base)
    t = ReviewTables(spark, data_dir)
    t.keep_analysed = True
    sources.write_review_csv(t.analysed, f"{folder}/{REVIEWS}")
    sources.write_review_csv(t.metadata, f"{folder}/{PRODUCTS}")  # the last one makes the export complete
    reviews, products = csv_tables(spark, base)
    return reviews.join(products, "asin", "left").select(*[reviews[c] for c in reviews.columns], "title", "brand", "avg_rating", "review_count")


def validate_review_dump(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Divide the lines of the dump into accepted and faulty ones; return the faulty ids with their reasons.

    Below a new folder in ``output`` this writes ``accepted`` (the lines as they
    are), ``set_aside`` (the same with their reasons) and ``broken_rules`` (lines per rule).
    """
    folder = new_version(output or shared_folder(spark, "dump-checks", data_dir))
    t = ReviewTables(spark, data_dir)
    marked = dump_checks.with_reasons(t.raw, t.keep(dump_checks.repeated_lines(t.raw)))
    sources.write_table(marked.where(F.size("reasons") == 0).drop("reasons"), f"{folder}/accepted")
    sources.write_table(marked.where(F.size("reasons") > 0), f"{folder}/set_aside")
    aside = spark.read.schema(marked.schema).parquet(f"{folder}/set_aside")
    rules = aside.select(F.explode("reasons").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))
    sources.write_table(rules, f"{folder}/broken_rules")
    return aside.select("review_id", "reasons")
