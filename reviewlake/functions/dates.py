"""Dates from Unix seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column | str) -> Column:
    """The UTC calendar day of a time in Unix seconds."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))
