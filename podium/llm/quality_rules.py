"""Quality rules: line frequency across the documents of a host, and base rules per document.

A line that many different documents of one host carry (a licence, a cookie
notice, a heading of the site) is boilerplate: it is removed, and a document of
which little remains is rejected. Lines are compared by hash after lower-casing
and joining white space. Copies of one document must not turn its lines into
boilerplate, so each group of copies and near copies, told by SimHash, counts as
one document.

The base rules reject documents with few words and those that repeat
themselves. Everything here runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.native_text import bound, spaced, words
from podium.llm.simhash_dedup import built_in_fingerprint, fingerprint_groups
from podium.llm.staging import staged, with_texts

SYMBOLS = "[#*$%&|<>]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: A line is boilerplate above this share of a host's different documents, and above this number.
MAX_LINE_SHARE = 0.005
MAX_LINE_DOCUMENTS = 20
#: A document is depleted if less than this share of its characters remains.
MIN_KEPT_SHARE = 0.2


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds more than once."""
    starts = F.slice(found, 1, F.greatest(F.size(found) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda word, at: F.xxhash64(
        word, *[F.get(found, at + k) for k in range(1, WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        repeats = bound(placed, lambda p: F.sort_array(F.transform(
            F.filter(p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["at"])))
        return bound(repeats, lambda at: F.aggregate(
            F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))),
            F.lit(0), lambda total, x: total + x))

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0))
                 .otherwise(covered(w)))


def normal_line(line: Column) -> Column:
    """A line in lower case with single blanks."""
    return F.lower(F.trim(F.regexp_replace(spaced(line), " +", " ")))


def document_facts(docs: DataFrame, host: str) -> DataFrame:
    """One row per document: its counts, its fingerprint, and hash and length of each of its lines."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(spaced(line)) != "")
    counts = bound(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words")))
    hashed = F.transform(lines, lambda line: bound(normal_line(line), lambda x: F.struct(
        F.length(x).alias("chars"), F.xxhash64(x).alias("hash"))))
    return docs.select(
        "doc_id", F.xxhash64("text", host).alias("digest"), F.coalesce(F.col(host), F.lit("")).alias("host"),
        counts.alias("counts"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        built_in_fingerprint(F.col("text")).alias("fingerprint"), hashed.alias("lines")).select(
            "doc_id", "digest", "host", "counts.*", "n_symbols", "n_dup_lines", "fingerprint", "lines")


def frequent_lines(facts: DataFrame, max_share: float = MAX_LINE_SHARE,
                   max_documents: int = MAX_LINE_DOCUMENTS) -> DataFrame:
    """(host, hash): lines that more different documents of a host carry than the limits allow.

    Most lines are on few documents even if copies count. Those are left out
    first, so only the others are joined with the groups of copies.
    """
    groups = fingerprint_groups(facts.select(F.col("fingerprint").alias("doc_id"), "fingerprint"))
    hosts = staged(facts.select("host", "fingerprint").distinct().join(groups, "fingerprint")
                   .select("host", "component_id").distinct()
                   .groupBy("host").agg(F.count(F.lit(1)).alias("all_documents")), "hosts")

    def above_limits(carried: DataFrame) -> DataFrame:
        lines = carried.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("documents"))
        return (lines.where(F.col("documents") > max_documents).join(hosts, "host")
                .where(F.col("documents") > max_share * F.col("all_documents")).select("host", "hash"))

    carried = facts.select("host", "fingerprint", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    repeated = staged(above_limits(carried), "repeated-lines")
    different = (carried.join(repeated, ["host", "hash"]).distinct().join(groups, "fingerprint")
                 .select("host", "hash", "component_id").distinct())
    return above_limits(different)


def judge_documents(docs: DataFrame, host: str = "source", max_share: float = MAX_LINE_SHARE,
                    max_documents: int = MAX_LINE_DOCUMENTS,
                    min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """One row per document with its counts, frequent lines and verdict.

    Reads ``doc_id``, ``text`` and the column ``host``. A NULL text counts as
    empty, a NULL host as one host of its own. Repeated rows get the same
    verdict each. ``boilerplate`` holds the hashes of the lines to remove and
    ``digest`` tells apart rows with the same id.
    """
    facts = staged(document_facts(docs, host).withColumn("row", F.monotonically_increasing_id()),
                   "document-facts")
    frequent = staged(frequent_lines(facts, max_share, max_documents), "frequent-lines")
    own = facts.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.*")
    removed = (own.join(frequent, ["host", "hash"]).groupBy("row")
               .agg(F.sum("chars").alias("removed_chars"), F.collect_set("hash").alias("boilerplate")))
    all_chars = F.aggregate("lines.chars", F.lit(0).cast("long"), lambda total, x: total + x)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    depleted = all_chars - F.coalesce("removed_chars", F.lit(0)) < min_kept_share * all_chars
    return (facts.join(removed, "row", "left")
            .select("doc_id", "digest", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "boilerplate"))


def keep_good_documents(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """``docs`` without the rejected documents and without boilerplate lines.

    All columns stay; ``text`` loses the frequent lines, and ``n_chars``, where
    there is one, follows it.
    """
    verdicts = staged(judge_documents(docs, host, **limits).where("kept")
                      .select(F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"), "boilerplate")
                      .dropDuplicates(["kept_id", "kept_digest"]), "kept-documents")
    kept = docs.join(verdicts, docs["doc_id"].eqNullSafe(verdicts["kept_id"])
                     & (F.xxhash64(docs["text"], docs[host]) == verdicts["kept_digest"]))
    boilerplate = verdicts["boilerplate"]
    left = F.array_join(F.filter(F.split(docs["text"], "\n"), lambda line: ~F.array_contains(
        boilerplate, F.xxhash64(normal_line(line)))), "\n")
    return with_texts(kept, docs, F.when(boilerplate.isNull(), docs["text"]).otherwise(left))
