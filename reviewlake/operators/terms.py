"""Corpus term jobs: occurrences, vocabularies, count and TF-IDF tables, lift.

Documents stay distributed as long tables ``(doc, term, value)``; only a
vocabulary (model-sized) ever becomes a list, and only where MLlib needs one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.functions import WHITESPACE, alnum_only, attach_scalars, numbered, word_tokens
from reviewlake.session import ensure_checkpoint_dir


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """The words of a stop-word table as a parameter list.

    Like the list of MLlib's ``StopWordsRemover`` it is shipped with each
    task. It depends on the languages of the texts, not on their number.
    """
    rows = stop_words.select("word").distinct().collect()
    return sorted(r["word"] for r in rows if r["word"] is not None)


def without_stop_words(df: DataFrame, tokens_col: str, words: list[str], out_col: str) -> DataFrame:
    """Drop stop words from an array column, keeping token order.

    MLlib's remover checks a hash set inside the JVM, so the cost per token
    does not grow with the size of the list.
    """
    remover = StopWordsRemover(inputCol=tokens_col, outputCol=out_col, stopWords=list(words), caseSensitive=True)
    return remover.transform(df)


def with_terms(
    docs: DataFrame, stop_words: list[str], texts_col: str = "texts", ngrams: int = 2, out_col: str = "terms"
) -> DataFrame:
    """Add the terms of a document's texts: stop-free unigrams, then bigrams of neighbours.

    Stop words are removed before bigrams are formed, so a bigram may join
    words that were not adjacent in the text. A null ends each text, so no
    bigram joins two texts.
    """
    ended = F.transform(texts_col, lambda text: F.concat(word_tokens(text), F.array(F.lit(None).cast("string"))))
    tokenised = docs.withColumn("_tokens", F.flatten(ended))
    kept = without_stop_words(tokenised, "_tokens", stop_words, "_kept").drop("_tokens")
    tokens = F.col("_kept")
    if ngrams > 1:
        bigrams = F.zip_with(tokens, F.slice(tokens, 2, F.size(tokens)), lambda a, b: F.concat(a, F.lit(" "), b))
        tokens = F.concat(tokens, bigrams)
    return kept.withColumn(out_col, F.array_compact(tokens)).drop("_kept")


def extract_terms(
    docs: DataFrame, stop_words: list[str], id_col: str = "review_id", text_col: str = "text", ngrams: int = 2,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """``(id, *also, term, ngram, count)`` per term occurring in a document; ``also`` names columns of the document.

    Only texts are brought together by id. Terms, which take many times the
    space, are counted within their document, so a task never holds those of
    many documents.
    """
    texts = docs.groupBy(id_col, *also).agg(F.collect_list(text_col).alias("_texts"))
    found = with_terms(texts, stop_words, "_texts", ngrams).select(id_col, *also, term_counts("terms").alias("_counts"))
    # Spark would split every text once more to leave out empty arrays before a plain explode.
    each = found.select(id_col, *also, F.explode_outer("_counts").alias("_c")).where(F.col("_c").isNotNull())
    ngram = F.when(F.col("_c.term").contains(" "), 2).otherwise(1).alias("ngram")
    return each.select(id_col, *also, "_c.term", ngram, "_c.count")


def term_counts(terms_col: str) -> Column:
    """``(term, count)`` for each distinct term of an array without nulls: the lengths of its runs once it is sorted."""

    def runs(terms: Column) -> Column:
        starts = F.transform(terms, lambda t, i: F.when((i == 0) | (t != F.get(terms, i - 1)), i))
        return once(F.array_compact(starts), lambda first: F.transform(first, lambda start, i: F.struct(
            F.get(terms, start).alias("term"),
            (F.coalesce(F.get(first, i + 1), F.size(terms)) - start).cast("bigint").alias("count"),
        )))

    return once(F.sort_array(terms_col), runs)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; as the only element of an array the value is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def term_frequencies(terms: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """``(term, *also, df, total)``: documents and occurrences of each term; ``also`` names columns that depend on the term."""
    return terms.groupBy("term", *also).agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("total"))


def build_vocabulary(
    terms: DataFrame,
    n_docs: DataFrame,
    min_df: int,
    max_df: float | None = None,
    max_features: int | None = None,
    id_col: str = "review_id",
    frequencies: DataFrame | None = None,
) -> DataFrame:
    """Terms with ``min_df <= df <= max_df * N``, optionally the most frequent, indexed.

    ``n_docs`` is a one-row table with column ``n`` (documents, including
    those without terms). The index is the 0-based ascending code-point
    position, numbered range by range. ``frequencies`` are those of ``terms``
    if they have been counted already.
    """
    stats = attach_scalars(frequencies or term_frequencies(terms), n_docs.select("n")).where(F.col("df") >= min_df)
    if max_df is not None:
        stats = stats.where(F.col("df") <= F.lit(max_df) * F.col("n"))
    if max_features is not None:
        stats = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    ensure_checkpoint_dir(stats.sparkSession)
    columns = ["term", F.col("index").cast("int"), "df", F.col("total").cast("bigint")]
    return numbered(stats.select("term", "df", "total"), ["term"], "index").select(*columns)


def doc_count(docs: DataFrame) -> DataFrame:
    """One-row table ``n``: the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def count_vectors(terms: DataFrame, vocabulary: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Document-term counts over a vocabulary: ``(id, term, index, count)``."""
    return terms.join(vocabulary.select("term", "index"), "term", "inner").select(id_col, "term", "index", "count")


def tfidf(counts: DataFrame, vocabulary: DataFrame, n_docs: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Smoothed TF-IDF, L2-normalised per document.

    ``idf = ln((1 + N) / (1 + df)) + 1``; the norm is a per-document sum, so
    only the document's own rows are needed.
    """
    idf = attach_scalars(vocabulary.select("term", "df"), n_docs.select("n")).select(
        "term", (F.log((F.lit(1.0) + F.col("n")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf")
    )
    raw = counts.join(idf, "term").withColumn("_raw", F.col("count") * F.col("idf"))
    norms = raw.groupBy(id_col).agg(F.sqrt(F.sum(F.col("_raw") * F.col("_raw"))).alias("_norm"))
    return raw.join(norms, id_col).select(
        id_col, "term", *([c for c in ["index"] if c in counts.columns]), (F.col("_raw") / F.col("_norm")).alias("weight")
    )


def class_term_counts(terms: DataFrame, vocabulary: DataFrame, labels: DataFrame, id_col: str = "review_id") -> DataFrame:
    """Occurrences of each vocabulary term in 'bad' and in 'non_bad' documents."""
    labelled = labels.select(id_col, F.when(F.col("is_bad_review"), "bad").otherwise("non_bad").alias("class"))
    in_vocab = terms.join(vocabulary.select("term"), "term", "left_semi")
    return in_vocab.join(labelled, id_col).groupBy("class", "term").agg(F.sum("count").alias("count"))


def top_terms_by_class(class_counts: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent terms per class, ties by term."""
    w = Window.partitionBy("class").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = class_counts.where(F.col("count") > 0).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("class", "rank", "term", F.col("count").cast("bigint"))


def term_lift(class_counts: DataFrame, vocabulary: DataFrame, n: int = 20, eps: float = 1e-9) -> DataFrame:
    """Terms most over- ('bad') and under-represented ('good') in bad documents.

    ``p = count / (class total + eps)`` and ``lift = p_bad / (p_non_bad + eps)``;
    ties go to the more frequent term, then the term itself.
    """
    wide = vocabulary.select("term").join(
        class_counts.groupBy("term").agg(
            F.sum(F.when(F.col("class") == "bad", F.col("count"))).alias("bad_count"),
            F.sum(F.when(F.col("class") == "non_bad", F.col("count"))).alias("non_bad_count"),
        ),
        "term",
        "left",
    )
    wide = wide.select(
        "term",
        F.coalesce(F.col("bad_count"), F.lit(0)).cast("bigint").alias("bad_count"),
        F.coalesce(F.col("non_bad_count"), F.lit(0)).cast("bigint").alias("non_bad_count"),
    )
    totals = wide.agg(F.sum("bad_count").alias("_tb"), F.sum("non_bad_count").alias("_tn"))
    lifted = attach_scalars(wide, totals).withColumn(
        "lift",
        (F.col("bad_count") / (F.col("_tb") + F.lit(eps))) / (F.col("non_bad_count") / (F.col("_tn") + F.lit(eps)) + F.lit(eps)),
    )
    volume = F.col("bad_count") + F.col("non_bad_count")
    high = Window.orderBy(F.col("lift").desc(), volume.desc(), F.col("term").asc())
    low = Window.orderBy(F.col("lift").asc(), volume.desc(), F.col("term").asc())
    cols = ["side", "rank", "term", "lift", "bad_count", "non_bad_count"]
    bad = lifted.withColumn("rank", F.row_number().over(high).cast("int")).where(F.col("rank") <= n)
    good = lifted.withColumn("rank", F.row_number().over(low).cast("int")).where(F.col("rank") <= n)
    return bad.withColumn("side", F.lit("bad")).select(*cols).unionByName(
        good.withColumn("side", F.lit("good")).select(*cols)
    )


def product_complaint_terms(
    analysed: DataFrame, stop_words: list[str], n: int = 12, min_bad: int = 3, min_chars: int = 3
) -> DataFrame:
    """Most frequent words of each product's bad review bodies.

    Bodies are lower-cased and split on white space; each piece loses every
    character that is not a letter or digit. Products with fewer than
    ``min_bad`` bad reviews give nothing.
    """
    bad = analysed.where(F.coalesce(F.col("overall") <= 2, F.lit(False)))
    eligible = bad.groupBy("asin").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_bad).select("asin")
    pieces = F.split(F.lower(F.coalesce(F.col("reviewText"), F.lit(""))), f"[{WHITESPACE}]+")
    words = F.filter(F.transform(pieces, lambda p: alnum_only(p)), lambda t: F.char_length(t) >= min_chars)
    docs = bad.join(eligible, "asin", "left_semi").select("asin", words.alias("_words"))
    kept = without_stop_words(docs, "_words", stop_words, "_kept")
    counts = (
        kept.select("asin", F.explode("_kept").alias("term"))
        .groupBy("asin", "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("asin").orderBy(F.col("count").desc(), F.col("term").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return ranked.select("asin", "rank", "term", F.col("count").cast("bigint"))
