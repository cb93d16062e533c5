"""Removal of passages that repeat across documents, by hashing sentences.

A text is cut into units: sentences, and lines where sentences do not end. A
repeated passage can start or end within a long sentence, so those are cut
further, after the word with the lowest hash of each window of words: the same words
give the same cuts wherever they stand, and no part is long. Each unit is compared by the hash of its words in lower case. The document with the
smallest id keeps a unit; in all others, and at later places of the same
document, it is a repeat. A run of neighbouring repeats is removed if it has at
least ``MIN_RUN_WORDS`` words, so a passage goes as a whole, its short sentences
too, while a short sentence that many texts happen to share stays.

Removed spans are given as offsets into the original text.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged, with_texts

MIN_RUN_WORDS = 20
#: White space after the end of a sentence, or the end of a line.
UNIT_END = re.compile(r"(?<=[.!?])[ \t]+|\n+")
WORD = re.compile(r"\S+\s*")
#: Of so many neighbouring words without a sentence's end, one ends a unit. Two texts
#: that share 51 words then share units of ``MIN_RUN_WORDS`` words or more in a row: at
#: most 15 words are lost at either end.
WINDOW_WORDS = 15


def lowest_of_windows(hashes: list[int], size: int) -> list[int]:
    """Positions that hold the lowest value of some ``size`` neighbours, the last of equals."""
    found, lowest = [], -1
    for end in range(size - 1, len(hashes)):
        if lowest > end - size:
            if hashes[end] > hashes[lowest]:
                continue
            lowest = end
        else:
            lowest = min(range(end, end - size, -1), key=hashes.__getitem__)
        found.append(lowest)
    return found


def sentence_parts(text: str, start: int, end: int) -> Iterator[tuple[int, list[str]]]:
    """(end, words in lower case) of a sentence, or of each part of a long one."""
    words = text[start:end].lower().split()
    begin = 0
    if len(words) > WINDOW_WORDS:
        ends = [found.end() for found in WORD.finditer(text, start, end)]
        for last in lowest_of_windows([zlib.crc32(word.encode()) for word in words[:-1]], WINDOW_WORDS):
            yield ends[last], words[begin:last + 1]
            begin = last + 1
    if words:
        yield end, words[begin:]


def hashed_units(text: str) -> list[tuple[int, int, int, int]]:
    """(start, end, words, hash) of each unit; a unit ends where the next one starts."""
    ends = [found.end() for found in UNIT_END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    found, start = [], 0
    for sentence_end in ends:
        for end, words in sentence_parts(text, start, sentence_end):
            found.append((start, end, len(words), xxhash.xxh3_64_intdigest(" ".join(words)) - (1 << 63)))
            start = end
        start = sentence_end
    return found


def repeated_spans(text: str, repeats: frozenset[int], min_run_words: int) -> list[tuple[int, int]]:
    """(start, end) of the runs of repeats that are long enough to go."""
    spans, seen, words, begin, last = [], set(), 0, 0, 0
    for start, end, count, digest in [*hashed_units(text), (len(text), len(text), 0, None)]:
        if digest is not None and (digest in repeats or digest in seen):
            begin = begin if words else start
            words, last = words + count, end
        else:
            if words >= min_run_words:
                spans.append((begin, last))
            words = 0
        seen.add(digest)
    return spans


def unit_owners(docs: DataFrame) -> DataFrame:
    """(doc_id, hash) for each unit that a document with a smaller id has too."""
    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [list({digest for *_, digest in hashed_units(text or "")}) for text in batch["text"]]
            rows = pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "hash": found})
            yield rows.explode("hash").dropna(subset="hash").astype({"hash": "int64"})

    rows = staged(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                  .mapInPandas(units, "doc_id long, hash long"), "text-units")
    first = staged(rows.groupBy("hash").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("documents"))
                   .where("documents > 1 AND owner IS NOT NULL").select("hash", "owner"), "unit-owners")
    return rows.join(first, "hash").where(~F.col("doc_id").eqNullSafe(F.col("owner"))).select("doc_id", "hash")


def _spans(text: Column, repeats: Column, min_run_words: int) -> Column:
    @F.pandas_udf("array<struct<start:long,end:long>>")
    def spans(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, hashes in batches:
            yield pd.Series([[{"start": a, "end": b} for a, b in repeated_spans(
                t or "", frozenset(() if h is None else h.tolist()), min_run_words)]
                for t, h in zip(texts, hashes)], dtype=object)

    return spans(text, repeats)


def remove_repeated_passages(docs: DataFrame, min_run_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_spans``.

    ``removed_spans`` lists (start, end) in code points of the original text; it
    replaces a column of that name.
    All rows and other columns stay; ``n_chars``, where there is one, follows
    the text. A NULL text stays NULL. Rows that repeat an id count as one
    document, so what only they share stays. A row without an id never owns a
    unit that a row with an id has.
    """
    repeats = staged(unit_owners(docs).groupBy(F.col("doc_id").alias("with_repeats"))
                     .agg(F.collect_set("hash").alias("repeats")), "document-repeats")
    marked = docs.join(repeats, docs["doc_id"].eqNullSafe(repeats["with_repeats"]), "left")
    kept = docs.drop("removed_spans")
    found = with_texts(marked, kept, docs["text"],
                       _spans(docs["text"], repeats["repeats"], min_run_words).alias("removed_spans"))
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed_spans.end"))
    ends = F.concat(F.col("removed_spans.start"), F.array(F.length("text").cast("long")))
    left = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(
        F.col("text"), (a + 1).cast("int"), (b - a).cast("int"))), "")
    return with_texts(found, found, F.when(F.size("removed_spans") > 0, left).otherwise(F.col("text")))
