"""Packing of tokenised documents into training sequences of one length.

Every document ends with a separator id and is cut into pieces of the sequence
length. A whole piece is a sequence of its own. The last pieces, which are
shorter, are packed first-fit decreasing: from the longest to the shortest, each
goes into the first sequence with enough room. A tournament tree over the free
room of all sequences finds it in logarithmic time.

Packing runs on its own in random groups of about ``GROUP_PIECES`` short pieces,
which Spark deals out evenly, whatever documents they come from. So a group
fits into one task at any size of the corpus, and its few ill-filled last
sequences weigh little.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.byte_bpe import CACHED_CHARS, SPLIT_PATTERN, text_chunks, token_ranks
from podium.llm.staging import staged

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
GROUP_PIECES = 20_000
#: Chunks of text whose ids a worker remembers before it starts anew.
CACHE_ENTRIES = 600_000


class KnownChunks(dict):
    """Token ids, as little-endian unsigned 32-bit integers, of text from one blank to the next."""

    def __init__(self, vocabulary: bytes):
        super().__init__()
        self.encode = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(vocabulary),
                                        special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encode(chunk)
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = found
        return found


@lru_cache(maxsize=1)
def _known_chunks(vocabulary: bytes) -> KnownChunks:
    return KnownChunks(vocabulary)


def document_pieces(docs: DataFrame, vocabulary: bytes, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens): every document cut into pieces.

    ``vocabulary`` is the content of a file of byte-level tokens and ranks.
    ``ids`` are little-endian unsigned 32-bit integers. A NULL or empty text is
    the separator alone. Repeated rows are documents of their own.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _known_chunks(vocabulary)
        separator = np.array([SEPARATOR_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join([*map(known.__getitem__, text_chunks(text or "")), separator])
                total = len(ids) // 4
                rows += [(doc_id, at, min(length, total - at), ids[4 * at:4 * (at + length)], total)
                         for at in range(0, total, length)]
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        pieces, "doc_id long, start long, length long, ids binary, doc_tokens long")


class FreeRoom:
    """A tournament tree: each node has the most free room of the sequences below it."""

    def __init__(self, sequences: int, room: int):
        self.leaves = 1 << max(sequences - 1, 0).bit_length()
        self.most = [room] * (2 * self.leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; its number and room before."""
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.most[2 * node] < size)
        room = self.most[node]
        self.most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.most[node] = max(self.most[2 * node], self.most[2 * node + 1])
        return found, room


def first_fit_decreasing(lengths: np.ndarray, room: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """For each length the number of its sequence and the offset there."""
    free = FreeRoom(len(lengths), room)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for at in np.argsort(-lengths, kind="stable"):
        sequence[at], left = free.take(int(lengths[at]))
        offset[at] = room - left
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the place of each piece.

    Reads the column ``length``; all others are carried along.
    """
    rows = staged(pieces, "pieces")
    number = F.monotonically_increasing_id() * 2
    whole = rows.where(F.col("length") == length).select(
        "*", number.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = rows.where(F.col("length") < length)
    groups = -(-short.count() // GROUP_PIECES)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = [batch for batch in batches if len(batch)]
        if group:
            out = pd.concat(group, ignore_index=True)
            out["sequence_id"], out["offset"] = first_fit_decreasing(out["length"].to_numpy(), length)
            yield out

    # Sorted, a group that runs again after a lost executor is packed as before.
    dealt = short.repartition(max(groups, 1)).sortWithinPartitions(F.desc("length"), *pieces.columns)
    packed = (dealt.mapInPandas(pack, whole.schema)
              .withColumn("sequence_id", (F.spark_partition_id().cast("long") * (1 << 33) + F.col("sequence_id")) * 2 + 1))
    return whole.unionByName(packed)
