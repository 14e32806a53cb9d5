"""Text patterns and expressions.

Java's ``\\s`` does not treat the no-break space as white space, so the word
and strip patterns spell the white-space class out: the ASCII controls 9-13,
the file/group/record/unit separators 28-31, NEL (0x85) and every Unicode
separator (category Z: spaces, line and paragraph separators).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: \t \n \v \f \r, FS GS RS US, NEL and category Z.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
# A word is a maximal run of non-white-space characters.
WORD = f"[^{WHITESPACE}]+"
# A term token is a run of 2+ letters, digits, combining marks or underscores.
TOKEN = r"[\p{L}\p{N}\p{M}_]{2,}"
_STRIP = rf"\A[{WHITESPACE}]+|[{WHITESPACE}]+\z"


def word_count(col: Column | str) -> Column:
    """Number of white-space separated words; null for null text."""
    return F.regexp_count(_c(col), F.lit(WORD))


def more_words_than(col: Column | str, n: int) -> Column:
    """True when the text has more than ``n`` words; null for null text.

    Anchored at the start with possessive quantifiers, the pattern stops at
    the start of word ``n + 1`` instead of extracting every word, so the
    filter costs one forward scan of at most the first n + 1 words.
    """
    pattern = rf"\A[{WHITESPACE}]*+(?:[^{WHITESPACE}]++[{WHITESPACE}]++){{{n}}}[^{WHITESPACE}]"
    return _c(col).rlike(pattern)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner runs."""
    return F.regexp_replace(_c(col), _STRIP, "")


def word_tokens(col: Column | str) -> Column:
    """Lower-cased term tokens of a text, in order (repeats kept)."""
    return F.regexp_extract_all(F.lower(_c(col)), F.lit(TOKEN), 0)


def alnum_only(col: Column | str) -> Column:
    """Delete every character that is not a Unicode letter or digit."""
    return F.regexp_replace(_c(col), r"[^\p{L}\p{N}]", "")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
