"""Named jobs: each binds stored tables under a data folder to the operators.

Every job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is
collected. ``ReviewTables`` builds the shared chain (cleaned reviews C,
analysis reviews A, product metadata M, features F, quality table P and
dashboard products N) once per job so Spark can reuse exchanges.
"""

from reviewlake.plans.tables import ReviewTables

__all__ = ["ReviewTables"]
