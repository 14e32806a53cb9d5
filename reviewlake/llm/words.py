"""Word and text-key expressions shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.session import stored

__all__ = ["BLANKS", "free_name", "lower_ascii", "row_key", "stored", "words"]

BLANKS = " \t\n\x0b\f\r"
"""ASCII white space; everything between two runs of it is a word."""


def words(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none.

    Splitting at one plain character needs no regular expression, which
    halves the time of the whole pass over the texts.
    """
    spaced = F.coalesce(text, F.lit(""))
    for blank in BLANKS[1:]:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z alone, so that the result does not depend on a locale."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, underscored until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_key() -> Column:
    """A 128-bit name of a document row; rows equal in doc_id and text share it."""
    return F.md5(F.concat_ws("\x00", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("\x01"))))
