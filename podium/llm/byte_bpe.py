"""Byte-level BPE: encoding by a transducer, decoding by a stream.

The merges of a vocabulary define, for each prefix of a piece of text, one last
token: the token t after which the text before t ends in a token that does not
merge into t. The transducer reads a piece byte by byte. Its state holds every
position from which a token could still start, as a node in the tree of all
tokens and the token that ends there. A transition gives the next state and the
last token so far. When a single position is left, or the piece ends, the tokens
before it are certain and are read off backwards. States and transitions are
only built when a text needs them.

Decoding joins the bytes of the tokens and feeds them, in parts, to an
incremental UTF-8 decoder, which keeps the bytes of a split character.
"""

from __future__ import annotations

import base64
import codecs
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

#: Contractions, letters, numbers and other signs, each with a blank before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries a cache holds before it starts anew, which bounds a worker's memory.
CACHE_ENTRIES = 600_000
#: Longer chunks, such as encoded files, hardly come again and are not remembered.
CACHED_CHARS = 100
IDS_AT_ONCE = 100_000
#: Bytes of a piece after which tokens are written before its end.
LONG_PIECE = 1_000
_CUT = regex.compile(r"(?= \S)", flags=regex.V1).split
_UNEVEN = regex.compile(r" (?:\s|$)").search
TOKEN_BITS = 20
NO_TOKEN = (1 << TOKEN_BITS) - 1


def read_vocabulary(path: str) -> bytes:
    """The content of a file with a token in base64 and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


def default_vocabulary(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, or in the one that ``TOKENIZER_DIR`` names."""
    return read_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def token_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The tokens of a vocabulary's file with their ranks, which are their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}


def text_chunks(text: str) -> list[str]:
    """A text cut before each blank that a character other than white space follows.

    The split pattern always starts a new piece there, so the chunks can be
    encoded on their own, and the ids of frequent ones remembered.
    """
    if _UNEVEN(text):
        return _CUT(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


class Transducer:
    """Turns the bytes of a piece into token ids; see the module's text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.children.setdefault(node << 8 | byte, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = rank
        self.inner = {key >> 8 for key in self.children}
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all states. State 0 has read nothing."""
        self.states: list[tuple[int, ...]] = [(NO_TOKEN,)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}
        self.apart: dict[int, bool] = {}

    def last_merge(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts of a token that merge last."""
        parts = [token[k:k + 1] for k in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[k] + parts[k + 1], len(self.ranks)), k)
                        for k in range(len(parts) - 1))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at one side of a token while it is merged, each with the rank that ends it."""
        if (token, side) not in self.edges:
            found = [(token, len(self.ranks))]
            while len(token) > 1:
                rank = self.ranks[token]
                token = self.last_merge(token)[side]
                found.append((token, rank))
            return self.edges.setdefault((found[0][0], side), found)
        return self.edges[token, side]

    def stay_apart(self, before: int, token: int) -> bool:
        """Whether the merges of both tokens' bytes end in just these two.

        They do unless a part at the end of the first and one at the start of
        the second merge before either is merged into its own token. Of equal
        ranks the left one merges first.
        """
        for left, left_ends in self.edge(self.tokens[before], 1):
            for right, right_ends in self.edge(self.tokens[token], 0):
                rank = self.ranks.get(left + right)
                if rank is not None and rank < left_ends and rank <= right_ends:
                    return False
        return True

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """The next state and the last token of what is read by then."""
        starts, last = [], -1
        for start in self.states[state]:
            node = self.children.get(start >> TOKEN_BITS << 8 | byte)
            if node is None:
                continue
            before, token = start & NO_TOKEN, self.token_at[node]
            if last < 0 <= token:
                pair = before << TOKEN_BITS | token
                if pair not in self.apart:
                    self.apart[pair] = before == NO_TOKEN or self.stay_apart(before, token)
                if self.apart[pair]:
                    last = token
            if node in self.inner:
                starts.append(node << TOKEN_BITS | before)
        kept = (*starts, last)
        if kept not in self.numbers:
            self.numbers[kept] = len(self.states)
            self.states.append(kept)
        return self.numbers[kept], last

    def encode(self, piece: bytes) -> list[int]:
        if len(self.steps) > CACHE_ENTRIES:
            self.reset()
        ids: list[int] = []
        ends: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            key = state << 8 | byte
            if key not in steps:
                steps[key] = self.step(state, byte)
            state, last = steps[key]
            ends.append(last)
            if len(ends) > LONG_PIECE and len(self.states[state]) == 1:
                ids += self.read_back(ends)
                ends.clear()
        return ids + self.read_back(ends)

    def read_back(self, ends: list[int]) -> list[int]:
        """The tokens up to the end, given the last token at each byte."""
        found, at = [], len(ends)
        while at:
            found.append(ends[at - 1])
            at -= len(self.tokens[ends[at - 1]])
        return found[::-1]


class _Chunks(dict):
    """Ids, as bytes, of text from one blank to the next."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, chunk: str) -> bytes:
        pieces = self.split(chunk)
        if len(pieces) == 1:
            raw = chunk.encode()
            whole = self.transducer.ranks.get(raw)
            ids = self.transducer.encode(raw) if whole is None else (whole,)
            found = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = b"".join(map(self.__getitem__, pieces))
        if len(chunk) <= CACHED_CHARS:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[chunk] = found
        return found


class ByteBpe:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary: bytes):
        ranks = token_ranks(vocabulary)
        self.chunks = _Chunks(ranks)
        self.tokens = [self.chunks.transducer.tokens.get(k, b"") for k in range(max(ranks.values()) + 1)]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.chunks.__getitem__, text_chunks(text)))

    def decode(self, parts: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of token ids that arrive in parts, cut anywhere."""
        decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in parts:
            yield decoder.decode(b"".join(map(self.tokens.__getitem__, ids.tolist())))
        yield decoder.decode(b"", final=True)

    def decode_all(self, ids: bytes) -> Iterator[str]:
        """The text of ids as :meth:`encode` gives them, in parts."""
        array = np.frombuffer(ids, dtype="<u4")
        return self.decode(array[k:k + IDS_AT_ONCE] for k in range(0, len(array), IDS_AT_ONCE))


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> ByteBpe:
    """One codec per worker process, with what it has learned so far."""
    return ByteBpe(vocabulary)
