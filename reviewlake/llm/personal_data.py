"""Personal data in texts: strict patterns as seeds, and contexts learnt from them.

Addresses, numbers and the like that match a strict pattern are certain. The
words before them form lexical patterns, such as "call me at". A pattern is
trusted as far as the identifiers that it introduces are known to be of one
kind, and an identifier as far as the patterns that introduce it are trusted.
Both scores are computed in turn over the graph of patterns and identifiers.
Identifiers that no strict pattern matches but a trusted one introduces are new
finds, and lend trust to the other patterns around them.

Everything works on matches, so texts are only read twice. Equal texts count
once, which keeps copies from lending trust to a pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.words import stored
from reviewlake.session import ensure_checkpoint_dir

# Lookbehinds and possessive quantifiers change no match; they keep the search linear on long runs of one kind of character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)

# Neighbouring words that each hold a digit or an @, up to the last letter or digit of the last one.
IDENTIFIER = (
    r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"
    r"(?:\x20[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+)*+"
)
CONTEXT_CHARS = 64


@dataclass(frozen=True)
class Trust:
    """When a pattern is trusted, and how many rounds trust spreads.

    ``seeds`` is the least number of different identifiers of the kind behind a
    pattern, ``share`` the least trusted share of all that it introduces.
    """

    seeds: int = 5
    share: float = 0.8
    rounds: int = 3


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit is doubled and its digits added."""
    places = F.split(F.reverse(number), "")
    added = F.transform(
        places, lambda d, at: F.when(at % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    )
    return F.aggregate(added, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_valid(kind: Column, found: Column) -> Column:
    """The checks beyond the pattern: parts of an address up to 255, lengths and the checksum of numbers."""
    count = F.length(digits(found))
    small = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
    return (
        F.when(kind == "ip", found.rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(kind == "card", F.when(count.between(12, 19), passes_luhn(digits(found))).otherwise(False))
        .when(kind == "phone", count.between(9, 15))
        .otherwise(True)
    )


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches in order, each with the text between it and the one before."""
    between = F.split(text, pattern, -1)
    return F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found, at: F.struct(
            F.lit(kind).alias("kind"), at.alias("at"), found.alias("found"),
            F.length(F.get(between, at)).alias("skipped"), F.right(F.get(between, at), F.lit(CONTEXT_CHARS)).alias("before"),
        ),
    )


def located_matches(docs: DataFrame, text: str) -> DataFrame:
    """Every match of every different text with its place: ``text_key, kind, found, before, start, end``.

    Offsets count characters. Identifiers have an empty kind. Only texts with a
    digit or an @ are searched.
    """
    searched = docs.where(F.col(text).rlike("[0-9@]")).select(F.md5(text).alias("text_key"), F.col(text).alias("text"))
    kinds = [matches(F.col("text"), kind, pattern) for kind, pattern in [*PATTERNS.items(), ("", IDENTIFIER)]]
    rows = searched.select("text_key", F.inline(F.concat(*kinds))).distinct()
    so_far = Window.partitionBy("text_key", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("skipped") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).select("text_key", "kind", "found", "before", (F.col("end") - F.length("found")).alias("start"), "end")


def without_punctuation(identifiers: DataFrame) -> DataFrame:
    """Identifiers without what stands before their first and after their last letter or digit."""
    headless = F.regexp_replace("found", r"^[^\p{L}\p{N}+(@]++", "")
    bare = F.regexp_replace("headless", r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++$", "")
    cut = identifiers.withColumn("headless", headless).withColumn("bare", bare)
    start = F.col("end") - F.length("headless")
    return cut.select("text_key", "kind", F.col("bare").alias("found"), "before", start.alias("start"), (start + F.length("bare")).alias("end"))


def with_known_kind(identifiers: DataFrame, strict: DataFrame) -> DataFrame:
    """Add ``known``, the kind of a strict match that overlaps the identifier, or null.

    If any does, then so does the one that reaches furthest of those that start
    no later, or the first one that starts later.
    """
    marked = identifiers.unionByName(strict)
    certain, text = F.col("kind") != "", Window.partitionBy("text_key")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    reaches = F.max(F.when(certain, F.struct("end", "kind"))).over(text.orderBy("start").rangeBetween(*so_far))
    begins = F.min(F.when(certain, F.struct("start", "kind"))).over(text.orderBy(F.desc("start")).rangeBetween(*so_far))
    seen = marked.withColumns({"reaches": reaches, "begins": begins}).where(~certain)
    known = F.when(F.col("reaches.end") > F.col("start"), F.col("reaches.kind"))
    known = known.when(F.col("begins.start") < F.col("end"), F.col("begins.kind"))
    return seen.select("text_key", "found", "before", "start", "end", known.alias("known"))


def fits(kind: Column, item: Column) -> Column:
    """Whether an identifier can be of a kind at all: it has an @, or as many digits as the shortest."""
    count = F.length(digits(item))
    return F.when(kind == "email", item.contains("@")).when(kind == "ip", count >= 4).when(kind == "card", count >= 12).otherwise(count >= 7)


def discovered(edges: DataFrame, trust: Trust) -> DataFrame:
    """New finds ``item, kind, share`` that trusted patterns introduce, after some rounds over the graph."""
    introduced = edges.groupBy("pattern").agg(F.count("*").alias("items")).checkpoint()
    certain = edges.where("known is not null").select("pattern", "item", F.col("known").alias("kind"), F.lit(1.0).alias("score"))
    unknown = edges.where("known is null").select("pattern", "item")
    scored = certain
    for _ in range(trust.rounds):
        support = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("support")).where(F.col("support") >= trust.seeds)
        trusted = support.join(introduced, "pattern").withColumn("share", F.col("support") / F.col("items"))
        found = unknown.join(trusted.where(F.col("share") >= trust.share), "pattern").where(fits(F.col("kind"), F.col("item")))
        best = found.groupBy("item").agg(F.max(F.struct("share", "kind")).alias("best"))
        finds = best.select("item", "best.kind", "best.share").checkpoint()
        scored = certain.unionByName(unknown.join(finds, "item").select("pattern", "item", "kind", F.col("share").alias("score")))
    return finds


def find_personal_data(docs: DataFrame, text: str = "text", trust: Trust = Trust()) -> DataFrame:
    """All personal data of each different text: ``text_key, kind, start, end, found, strict``.

    ``text_key`` is the MD5 of the text, so equal texts share their rows; null
    texts and those without finds have none. ``strict`` tells matches of the
    strict patterns from finds by context, which never overlap them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    located = stored(located_matches(docs, text), "identifiers")
    strict = located.where((F.col("kind") != "") & is_valid(F.col("kind"), F.col("found")))
    identifiers = with_known_kind(without_punctuation(located.where("kind = ''")), strict)
    identifiers = stored(identifiers.withColumn("item", F.lower("found")), "known-identifiers")

    before = F.regexp_extract_all(F.lower("before"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    phrases = F.array_distinct(F.array(F.element_at(before, -1), F.array_join(F.slice(before, F.greatest(F.size(before) - 1, F.lit(1)), 2), " ")))
    introduced = identifiers.where(F.size(before) > 0).select(F.explode(phrases).alias("pattern"), "item", "known")
    edges = introduced.groupBy("pattern", "item").agg(F.max("known").alias("known")).checkpoint()

    finds = identifiers.where("known is null").join(discovered(edges, trust), "item")
    columns = ["text_key", "kind", "start", "end", "found"]
    return strict.select(*columns, F.lit(True).alias("strict")).unionByName(finds.select(*columns, F.lit(False).alias("strict")))
