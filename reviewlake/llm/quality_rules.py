"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule that it breaks, so the order of the
rules changes the work but never the verdict. The order comes from a small
sample: rules that reject many documents per second of work go first, and the
expensive ones only see what the cheap ones let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.words import words

Signals = Mapping[str, Column]
Rule = Callable[[Signals], Column]


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Each window's hash is packed with its position into one long, with just
    as many position bits as the text needs. After one sort, equal windows
    are neighbours, so the work stays near linear for texts of any length.
    """
    return bind(F.length(F.bin(F.size(tokens).cast("long"))), lambda bits: _covered_words(tokens, bits))


def _covered_words(tokens: Column, bits: Column) -> Column:
    none = F.lit(0).cast("long")
    width = F.lit(3).cast("long")

    def same_window(x: Column, y: Column) -> Column:
        return F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0

    def repeated(ordered: Column) -> Column:
        first = F.filter(ordered, lambda x, k: same_window(x, F.get(ordered, k + 1)))
        again = F.filter(ordered, lambda x, k: same_window(x, F.get(ordered, k - 1)))
        return bind(first, lambda found: F.when(F.size(found) == 0, found).otherwise(F.array_union(found, again)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda x, k: F.coalesce(F.least(width, x - F.get(starts, k - 1)), width))
        return F.aggregate(steps, none, lambda total, x: total + x)

    windows = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda w, i: F.call_function(
            "shiftleft", F.xxhash64(w, F.get(tokens, i + 1), F.get(tokens, i + 2)), bits
        ).bitwiseOR(i.cast("long")),
    )
    position = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    starts = bind(position, lambda mask: F.transform(bind(F.sort_array(windows), repeated), lambda x: x.bitwiseAND(mask)))
    return bind(F.sort_array(starts), covered)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once.

    A plain column alias is not enough: when the optimizer pushes a filter
    through it, the aliased expression lands inside ``body``'s loops and runs
    again for every array element.
    """
    return F.transform(F.array(value), body).getItem(0)


def signals(text: Column, tokens: Column) -> dict[str, Column]:
    """Measures of a text that rules can test; ``tokens`` are its words.

    A null text measures as an empty one: every count is 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(tokens),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
        "n_shouts": F.regexp_count(text, F.lit("!!")).cast("long"),
        "n_mute_words": F.size(tokens).cast("long") - F.regexp_count(text, F.lit(r"\p{L}[^\x20\x09-\x0D]*")).cast("long"),
    }


BASE_RULES: dict[str, Rule] = {
    "too_short": lambda s: s["n_words"] < 50,
    "repeated_windows": lambda s: s["n_repeat_words"] * 100 > s["n_words"] * 50,
}

RULES: dict[str, Rule] = {
    "symbols": lambda s: s["n_symbols"] * 10 > s["n_words"],
    "repeated_lines": lambda s: s["n_dup_lines"] * 2 > s["n_lines"],
    "word_length": lambda s: (s["word_chars"] < s["n_words"] * 2) | (s["word_chars"] > s["n_words"] * 15),
    "capitals": lambda s: s["n_capitals"] * 2 > s["word_chars"],
    "shouting": lambda s: s["n_shouts"] * 10 > s["n_words"],
    "words_without_letters": lambda s: s["n_mute_words"] * 2 > s["n_words"],
}


def cheapest_first(
    docs: DataFrame, rules: Mapping[str, Rule], text: str = "text", sample_rows: int = 500
) -> list[str]:
    """Rule names ordered by rejected documents per second on ``sample_rows`` rows.

    The sample only sets the order, never a verdict. Its size bounds the cost
    of the estimate at any input size. An empty table keeps the given order.
    """
    sample = docs.select(text).limit(sample_rows).persist()
    try:
        if not sample.count():
            return list(rules)

        def timed(rule: Rule) -> tuple[float, int]:
            query = sample.agg(F.count_if(bind(words(F.col(text)), lambda w: rule(signals(F.col(text), w)))))
            query.first()
            start = time.perf_counter()
            rejected = query.first()[0]
            return time.perf_counter() - start, rejected

        idle, _ = timed(lambda s: s["n_words"] < 0)
        gain = {}
        for name, rule in rules.items():
            seconds, rejected = timed(rule)
            gain[name] = rejected / max(seconds - idle, 1e-3)
        return sorted(rules, key=lambda name: -gain[name])
    finally:
        sample.unpersist()


def cascade(rules: Mapping[str, Rule], order: list[str], measures: Signals) -> Column:
    """True if no rule rejects; rules after the first rejecting one are not evaluated."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name](measures), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text", rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The documents that break no rule, with their columns unchanged.

    Null and empty texts have no words and are rejected as too short.
    """
    rules = {**BASE_RULES, **RULES} if rules is None else rules
    order = cheapest_first(docs, rules, text)
    return docs.where(bind(words(F.col(text)), lambda w: cascade(rules, order, signals(F.col(text), w))))


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document the measures of the base rules, their outcome and the cascade's verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept. Every input row gives one output row;
    repeated rows and null ids are kept as they are.
    """
    order = cheapest_first(docs, RULES)
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def report(tokens: Column) -> Column:
        measures = signals(F.col("text"), tokens)

        def judged(known: Column) -> Column:
            measured = measures | {name: known[name] for name in shown}
            failed = BASE_RULES["too_short"](measured) | BASE_RULES["repeated_windows"](measured)
            return F.struct(
                *[known[name].alias(name) for name in shown],
                failed.alias("base_failed"),
                F.when(failed, F.lit(False)).otherwise(cascade(RULES, order, measured)).alias("kept"),
            )

        return bind(F.struct(*[measures[name].alias(name) for name in shown]), judged)

    return docs.select("doc_id", F.inline(F.array(bind(words(F.col("text")), report))))
