"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits. Each word shingle (repeats included)
votes with its 64-bit hash, and a bit is set if more than half of the shingles
set it. Documents whose fingerprints differ in few bits are near copies.

The search never compares all pairs. A fingerprint is cut into segments, and
two fingerprints within the distance agree in at least one segment up to
``distance // segments`` bits. So every fingerprint is stored under the value of
each of its segments and looked up under all values in a small Hamming ball
around them; the complete distance of what meets is then verified. Of two
segments that differ, only the one with the lowest differing bit set looks the
other up, so a pair meets once per segment and not twice.

Documents with equal fingerprints, such as exact copies, take part as one.
Links exist between different fingerprints only, and each fingerprint has a
bounded number of others within the distance.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.native_text import bound, words
from podium.llm.staging import staged
from podium.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 2
HASH_SEED = 42
#: Votes that a byte can count, also the highest one of a signed number.
VOTES_PER_BYTE = 127
#: Shingles whose votes are counted at once, which bounds memory on very long texts.
VOTES_AT_ONCE = 50_000


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 without any word.

    A-Z are lower-cased, words are runs without ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles: Iterable[bytes] = [b" ".join(words)]
    count = len(words) - shingle_words + 1
    if count > 1:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[at:at + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(votes * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of :func:`text_fingerprint`."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return fingerprints(text)


def built_in_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`text_fingerprint` with built-in functions only, which takes longer.

    Each byte of a 64-bit number counts the votes for one bit, so one pass over the
    hashes counts eight bits. Hashes are counted in blocks that no byte overflows on.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    ones = F.lit(0x0101010101010101).cast("long")

    def shingles(found: Column) -> Column:
        count = F.greatest(F.size(found) - (shingle_words - 1), F.least(F.size(found), F.lit(1)))
        return F.transform(F.slice(found, 1, count), lambda word, at: F.xxhash64(
            F.concat_ws(" ", word, *[F.get(found, at + k) for k in range(1, shingle_words)])))

    def majority(hashes: Column) -> Column:
        last = F.greatest(F.floor((F.size(hashes) - 1) / VOTES_PER_BYTE), F.lit(0)).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(
            hashes, k * VOTES_PER_BYTE + 1, VOTES_PER_BYTE))
        votes = bound(blocks, lambda every: F.transform(F.sequence(F.lit(0), F.lit(7)), lambda bit: F.transform(
            every, lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda total, x: total + F.call_function(
                "shiftrightunsigned", x, bit).bitwiseAND(ones)))))

        def most(sums: Column, place: Column) -> Column:
            count = F.aggregate(sums, F.lit(0).cast("long"), lambda total, x: total + F.call_function(
                "shiftrightunsigned", x, place - place % 8).bitwiseAND(F.lit(255).cast("long")))
            return F.call_function("shiftleft", (count * 2 > F.size(hashes)).cast("long"), place)

        return bound(votes, lambda of_bit: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda
                     bits, place: bits.bitwiseOR(most(F.get(of_bit, place % 8), place))))

    return bound(bound(words(lower), shingles), majority)


def ball_masks(bits: int, radius: int) -> list[tuple[int, int]]:
    """(mask, lowest bit of the mask) for every way to flip at most ``radius`` of ``bits`` bits."""
    found = [(0, 0)]
    for flips in range(1, radius + 1):
        found += [(sum(1 << i for i in at), 1 << at[0]) for at in combinations(range(bits), flips)]
    return found


def near_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE,
                      segments: int = SEGMENTS) -> DataFrame:
    """(x, y): pairs of different fingerprints that differ in at most ``max_distance`` bits.

    ``fingerprints`` has one row per fingerprint, in the column
    ``fingerprint``. There are two ``segments`` or more. A pair can appear once
    for each segment it agrees in. Spark takes exploded rows for as small as the
    rows they come from, so the join is told to shuffle and never to broadcast them.
    """
    width = 64 // segments
    masks = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(low).cast("long").alias("low"))
                      for m, low in ball_masks(width, max_distance // segments)])
    values = F.array(*[F.shiftrightunsigned("fingerprint", k * width)
                       .bitwiseAND(F.lit((1 << width) - 1).cast("long")) for k in range(segments)])
    split = fingerprints.select("fingerprint", F.posexplode(values).alias("segment", "value"))
    stored = split.select(F.col("fingerprint").alias("y"), "segment", F.col("value").alias("key"))
    near = F.filter(masks, lambda m: (m["mask"] == 0)
                    | (F.col("value").bitwiseAND(m["low"]) != 0))
    probes = (split.select("fingerprint", "segment", "value", F.explode(near).alias("m"))
              .select(F.col("fingerprint").alias("x"), "segment",
                      F.col("value").bitwiseXOR(F.col("m.mask")).alias("key"),
                      (F.col("m.mask") == 0).alias("same")))
    apart = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    met = probes.join(stored.hint("merge"), (probes["segment"] == stored["segment"])
                      & (probes["key"] == stored["key"])
                      & (apart <= max_distance) & (apart > 0)
                      & (~F.col("same") | (F.col("x") < F.col("y"))))
    return met.select("x", "y")


def fingerprint_groups(rows: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, component_id) for the different fingerprints in rows of ``doc_id`` and ``fingerprint``.

    Every table here grows with the documents, and its files are many times smaller
    than its rows in memory, so no join may broadcast one.
    """
    distinct = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "distinct-fingerprints")
    ids = distinct.where("first_id IS NOT NULL")
    pairs = near_fingerprints(ids.select("fingerprint"), max_distance)
    links = (pairs.join(ids.select(F.col("fingerprint").alias("x"), F.col("first_id").alias("a")).hint("merge"), "x")
             .join(ids.select(F.col("fingerprint").alias("y"), F.col("first_id").alias("b")).hint("merge"), "y")
             .select("a", "b"))
    linked = connected_components(links, "a", "b")
    return staged(distinct.join(linked.hint("merge"), distinct["first_id"] == linked["node"], "left")
                  .select("fingerprint", F.coalesce("component", "first_id").alias("component_id")),
                  "fingerprint-groups")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The columns of ``docs`` but for the text, with ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included. Documents without a word (NULL, empty or blank
    text) have fingerprint 0 and are linked like any other. A NULL ``doc_id``
    never becomes a component's id; its row gets one through documents with
    the same fingerprint, else NULL. Repeated rows stay repeated. Only
    ``doc_id`` and ``text`` are read.
    """
    rows = staged(docs.select("doc_id", fingerprint(F.col("text"), shingle_words)
                              .alias("fingerprint")), "fingerprints")
    groups = fingerprint_groups(rows, max_distance)
    return rows.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest id.

    Every column stays as it is. Rows that repeat a kept id stay repeated. Rows
    without an id cannot be told apart: all of them stay if one has a fingerprint
    that no document with an id has, else none. The kept ids grow with the
    documents, so they are never broadcast.
    """
    groups = simhash_components(docs, shingle_words, max_distance)
    kept = staged(groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct(),
                  "kept-documents")
    return docs.join(kept.hint("merge"), docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
