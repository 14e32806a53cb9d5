"""Publishing several tables together, so that readers never mix two runs.

A run writes all its tables into a folder of its own and then one small
manifest. Readers follow the newest complete manifest, so the switch is a
single step for all tables, and a run that fails before it changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import latest_version, new_version

MANIFEST = "manifest"


class CheckFailed(ValueError):
    """A table of the run breaks a rule; nothing was published."""


class Release:
    """Tables that are written one by one and published together.

    ``write`` returns the written table, from which later ones of the same run
    can be built. Only ``publish`` makes them visible to readers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = new_version(folder)
        self.tables: dict[str, DataFrame] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.tables[name] = self.spark.read.schema(df.schema).parquet(path)
        return self.tables[name]

    def publish(self, key: str, checks: Mapping[str, Callable[[Mapping[str, DataFrame]], bool]]) -> DataFrame:
        """Run the checks, then write the manifest: ``table_name, rows`` and the distinct keys of tables that have any."""
        broken = [name for name, holds in checks.items() if not holds(self.tables)]
        if broken:
            raise CheckFailed(f"not published: {', '.join(broken)}")
        counts = None
        for name, df in self.tables.items():
            keys = F.count_distinct(key) if key in df.columns else F.lit(None).cast("long")
            count = df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), keys.alias("products"))
            counts = count if counts is None else counts.unionByName(count)
        path = f"{self.folder}/{MANIFEST}"
        counts.coalesce(1).write.parquet(path)
        return self.spark.read.schema(counts.schema).parquet(path)


def has_unique(name: str, key: str) -> Callable[[Mapping[str, DataFrame]], bool]:
    """A check that no ``key`` appears twice in a table."""
    return lambda tables: tables[name].groupBy(key).count().where("count > 1").isEmpty()


def has_same(first: str, second: str, key: str) -> Callable[[Mapping[str, DataFrame]], bool]:
    """A check that two tables hold the same keys."""

    def holds(tables: Mapping[str, DataFrame]) -> bool:
        a, b = (tables[name].select(F.col(key).alias("key")) for name in (first, second))
        return a.join(b, "key", "left_anti").isEmpty() and b.join(a, "key", "left_anti").isEmpty()

    return holds


def published(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The tables of the newest published run, by name; none if nothing was published yet."""
    version = latest_version(spark, folder, MANIFEST)
    if version is None:
        return {}
    names = [row.table_name for row in spark.read.parquet(f"{version}/{MANIFEST}").select("table_name").collect()]
    return {name: spark.read.parquet(f"{version}/{name}") for name in names}
