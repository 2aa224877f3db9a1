"""Benchmark decontamination with a positional inverted index over the training documents.

The index is a table of postings: every word of every document as a term, with its place there.
It is written once and serves any number of benchmarks. A phrase is looked up from its rarest
terms: their postings, each shifted back by the term's place in the phrase, must agree on where
the phrase would begin. Only documents where they do are read again for the other words.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
# Words that a phrase must share with a document, in a row.
WINDOW = 10
# Terms of a window, and of a whole item, whose postings are intersected.
RAREST = 2
RAREST_NEAR = 4
DOC = ["doc_a", "doc_b"]


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case: runs of ASCII letters and digits and of all
    characters beyond ASCII. A null text has none."""
    plain = F.translate(text.cast("string"), UPPER + SEPARATORS,
                        UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(plain, F.lit("")), " "), "")


def document_key(text: Column, ids: Sequence[str]) -> list[Column]:
    """Two hashes that name a document by its ids and text; equal rows share them."""
    return [F.xxhash64(*ids, text).alias(DOC[0]), F.xxhash64(text, F.lit(0), *ids).alias(DOC[1])]


def stored(table: DataFrame, path: str) -> DataFrame:
    """``table`` as written to ``path``. Dictionaries large enough for the terms of a whole file
    keep postings short."""
    table.write.option("compression", "zstd").option("parquet.dictionary.page.size", 32 << 20).parquet(path)
    return table.sparkSession.read.parquet(path)


def index_documents(docs: DataFrame, ids: Sequence[str], path: str | None = None) -> DataFrame:
    """The stored postings (document key, ``place``, ``term``) of every word of ``docs.text``.

    Rows that repeat both ids and text have one key and each adds its postings.
    """
    path = path or f"{work_dir(docs.sparkSession, 'positions')}/postings"
    # The hashes are taken before the words are dealt out to rows, which would carry the text.
    hashed = docs.select(*document_key(F.col("text"), ids),
                         F.transform(words(F.col("text")), lambda word: F.xxhash64(word)).alias("terms"))
    return stored(hashed.select(*DOC, F.posexplode("terms").alias("place", "term")), path)


def phrases_of(items: DataFrame) -> DataFrame:
    """(phrase, words): the distinct word sequences of ``items.text``; those without words go."""
    return (items.select(words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
            .select(F.xxhash64("words").alias("phrase"), "words"))


def with_counts(phrases: DataFrame, postings: DataFrame) -> DataFrame:
    """``phrases`` with ``known``: (n, at, term) of its words that the index holds, n times."""
    terms = phrases.select("phrase", F.posexplode("words").alias("at", "word")).select(
        "phrase", "at", F.xxhash64("word").alias("term"))
    counts = (postings.join(terms.select("term").distinct(), "term").groupBy("term")
              .agg(F.count("*").alias("n")))
    known = (terms.join(counts, "term").groupBy("phrase")
             .agg(F.array_sort(F.collect_list(F.struct("n", "at", "term"))).alias("known")))
    return phrases.join(known, "phrase")


def windows_of(phrases: DataFrame, size: int) -> DataFrame:
    """One row per ``size`` consecutive words of a phrase, or per shorter phrase, of which the
    index holds every word: (phrase, start, length, hash of its words, its rarest terms)."""
    last = F.greatest(F.size("words") - size, F.lit(0))
    every = phrases.select("phrase", "words", "known", F.explode(F.sequence(F.lit(0), last)).alias("start"),
                           F.least(F.size("words"), F.lit(size)).alias("length"))
    inside = F.filter("known", lambda k: (k["at"] >= F.col("start"))
                      & (k["at"] < F.col("start") + F.col("length")))
    return (every.withColumn("inside", inside).where(F.size("inside") == F.col("length"))
            .select("phrase", "start", "length",
                    F.xxhash64(F.slice("words", F.col("start") + 1, F.col("length"))).alias("hash"),
                    F.slice("inside", 1, RAREST).alias("rarest")))


def phrase_matches(docs: DataFrame, ids: Sequence[str], postings: DataFrame, phrases: DataFrame,
                   size: int = WINDOW) -> DataFrame:
    """(document key, matches): where windows of ``phrases`` stand word for word in ``docs``.

    ``matches`` lists (phrase, begin, length) of every occurrence, in words from 0. Documents
    without any are left out; equal rows of ``docs`` give one row. ``phrases`` comes from
    :func:`with_counts`.
    """
    windows = windows_of(phrases, size)
    rarest = (windows.select("phrase", F.explode("rarest").alias("r"))
              .select("phrase", "r.at", "r.term").distinct())
    agreed = (postings.join(rarest, "term")
              .groupBy(*DOC, "phrase", (F.col("place") - F.col("at")).alias("shift"))
              .agg(F.collect_set("at").alias("found")))
    listed = windows.groupBy("phrase").agg(
        F.collect_list(F.struct("start", "length", "hash", "rarest")).alias("windows"))
    complete = F.filter("windows", lambda w: (F.col("shift") + w["start"] >= 0) & F.forall(
        w["rarest"], lambda r: F.array_contains("found", r["at"])))
    possible = agreed.join(listed, "phrase").select(*DOC, "phrase", "shift", F.explode(complete).alias("w"))
    possible = possible.groupBy(*DOC).agg(F.collect_list(F.struct(
        "phrase", (F.col("shift") + F.col("w.start")).alias("begin"), "w.length", "w.hash")).alias("possible"))

    def standing(text_words: Column) -> Column:
        return F.filter("possible", lambda p: F.xxhash64(
            F.slice(text_words, p["begin"] + 1, p["length"])) == p["hash"])

    # Through a one-element list, so that a text is cut into words once, not once per window.
    matches = F.transform(F.array(words(F.col("text"))), standing)[0]
    return (docs.select(*document_key(F.col("text"), ids), "text").join(possible, DOC)
            .select(*DOC, matches.alias("matches")).where(F.size("matches") > 0)
            .groupBy(*DOC).agg(F.first("matches").alias("matches")))


def near_matches(postings: DataFrame, phrases: DataFrame, reach: int, rarest: int = RAREST_NEAR) -> DataFrame:
    """(document key, phrase): phrases whose ``rarest`` least frequent terms (all, if fewer) stand
    within ``reach`` consecutive words of a document, in any order. Finds altered passages.

    A phrase with a term among its rarest that no document holds is nowhere near.
    """
    distinct = F.array_distinct(F.transform("known", lambda k: F.struct(k["n"], k["term"])))
    chosen = (phrases.where(F.size("known") == F.size("words"))
              .select("phrase", F.slice(distinct, 1, rarest).alias("chosen"))
              .select("phrase", F.size("chosen").alias("terms"), F.explode("chosen.term").alias("term")))
    # Any stretch of ``reach`` words lies in two neighbouring blocks of that length.
    block = F.floor(F.col("place") / reach)
    found = (postings.join(chosen, "term")
             .select(*DOC, "phrase", "terms", "place", "term", F.explode(F.array(block, block + 1)).alias("block")))
    gathered = found.groupBy(*DOC, "phrase", "terms", "block").agg(
        F.collect_set(F.struct("place", "term")).alias("places"),
        F.count_distinct("term").alias("n")).where(F.col("n") == F.col("terms"))
    together = F.exists("places", lambda first: F.size(F.array_distinct(F.transform(
        F.filter("places", lambda p: p["place"].between(first["place"], first["place"] + reach - 1)),
        lambda p: p["term"]))) == F.col("terms"))
    return gathered.where(together).select(*DOC, "phrase").distinct()


def contamination(docs: DataFrame, items: DataFrame, ids: Sequence[str], reach: int = 50) -> DataFrame:
    """Every row of ``docs`` as its ``ids`` with what it shares with the benchmark ``items``.

    ``n_words``; ``n_hit``: words inside a stretch of ten (or a whole shorter item) that an item
    has too; ``items``: ids of those items as sorted text; ``near_items``: ids of items whose
    rarest terms stand close together. Null and empty texts have no words and no hits. Repeated
    rows get the same result each. Items with a null id count for ``n_hit`` but aren't listed.
    """
    root = work_dir(docs.sparkSession, "positions")
    postings = index_documents(docs, ids, f"{root}/postings")
    phrases = stored(with_counts(phrases_of(items), postings), f"{root}/phrases")
    matches = stored(phrase_matches(docs, ids, postings, phrases), f"{root}/matches")
    named = items.select(F.xxhash64(words(F.col("text"))).alias("phrase"),
                         F.col("item_id").cast("string").alias("item_id"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("matches", lambda m: F.sequence(
        m["begin"], m["begin"] + m["length"] - 1)))))
    found = matches.select(*DOC, F.explode(F.array_distinct("matches.phrase")).alias("phrase"), F.lit(True).alias("exact"))
    near = near_matches(postings, phrases, reach).withColumn("exact", F.lit(False))
    listed = found.unionByName(near).join(named, "phrase").groupBy(*DOC).agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("items"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near_items"))
    # Equal rows have all added their postings, so a place is counted once.
    sizes = postings.groupBy(*DOC).agg((F.max("place") + 1).cast("long").alias("n_words"))
    keyed = docs.select(*ids, *document_key(F.col("text"), ids))
    none = F.array().cast("array<string>")
    return (keyed.join(sizes, DOC, "left").join(matches.select(*DOC, hit.alias("n_hit")), DOC, "left")
            .join(listed, DOC, "left")
            .select(*ids, F.coalesce("n_words", F.lit(0)).alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items")))
