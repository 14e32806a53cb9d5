"""Column expressions shared by the operators (all JVM-side built-ins)."""

from reviewlake.functions.dates import utc_day
from reviewlake.functions.keys import digest_key, with_record_ids
from reviewlake.functions.numbering import numbered
from reviewlake.functions.numeric import rate, rnd
from reviewlake.functions.scalars import attach_scalars
from reviewlake.functions.text import (
    TOKEN,
    WHITESPACE,
    WORD,
    alnum_only,
    more_words_than,
    strip_ws,
    word_count,
    word_tokens,
)

__all__ = [
    "TOKEN",
    "WHITESPACE",
    "WORD",
    "alnum_only",
    "attach_scalars",
    "more_words_than",
    "digest_key",
    "with_record_ids",
    "numbered",
    "rate",
    "rnd",
    "strip_ws",
    "utc_day",
    "word_count",
    "word_tokens",
]
