"""The languages of texts, also where a text changes from one to another.

Every word gets a score per language from its letter sequences, which are counted
in hashed cells over all labelled texts. The script of a word narrows the
languages down to those that are written in it. The Viterbi algorithm then finds
the best sequence of languages for the words of a text, where each switch costs
``SWITCH``, so that single foreign-looking words do not break a text up.

The model has ``CELLS`` numbers per language, however many texts it is learned
from. Texts of any length are read whole, a stretch at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashed cells for letter sequences, and the longest sequence besides whole words.
CELLS = 2 ** 16
LONGEST = 4
#: What a switch of language costs, in nats.
SWITCH = 12.0
#: What a language loses on a word in a script that it is not written in.
FOREIGN_SCRIPT = 4.0
#: A language is written in the scripts that hold at least this share of its words.
LEAST_SHARE = 0.01
#: Characters read at a time. A word that goes on for longer is read in parts.
STRETCH = 2 ** 18
#: An odd number with well-mixed bits, for hashing by multiplication.
FACTOR = np.uint64(0x9E3779B97F4A7C15)

#: First and last code points of the letters of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Gurmukhi": [(0xA00, 0xA7F)],
    "Gujarati": [(0xA80, 0xAFF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Telugu": [(0xC00, 0xC7F)],
    "Kannada": [(0xC80, 0xCFF)],
    "Malayalam": [(0xD00, 0xD7F)],
    "Sinhala": [(0xD80, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Lao": [(0xE80, 0xEFF)],
    "Tibetan": [(0xF00, 0xFFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
#: Scripts that put no blanks between words; each letter counts as a word.
UNSPACED = ("Thai", "Lao", "Tibetan", "Myanmar", "Khmer", "Kana", "Han")
#: Numbers of the scripts: 0 for anything but a letter, 1 for letters of no listed script.
NUMBERS = {name: k for k, name in enumerate(SCRIPTS, 2)}


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of cells by language, and whether a language uses a script."""

    languages: list[str]
    cells: np.ndarray
    scripts: np.ndarray


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn from all texts that have a language.

    Letter sequences are counted where the texts are read, so the shuffle holds at
    most ``CELLS`` numbers per language and task.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = (rows.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
              .mapInPandas(_count_cells, "language string, cell int, n long")
              .groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["language"].unique())
    table = np.zeros((CELLS + len(NUMBERS) + 2, len(languages)))
    table[counts["cell"], np.searchsorted(languages, counts["language"])] = counts["n"]
    cells, scripts = table[:CELLS] + 0.5, table[CELLS:]
    return LanguageModel(list(languages), np.log(cells / cells.sum(0)).astype(np.float32),
                         scripts >= LEAST_SHARE * np.maximum(scripts.sum(0), 1))


def identify_languages(text: Column, model: LanguageModel) -> Column:
    """(language, score, spans) of a text.

    ``spans`` are stretches (start, end, language) in code points that cover the
    text; each but the first starts with a word. ``language`` is the one with most
    letters, and ``score`` its share of them. A NULL text, or one without a letter,
    has the language ``und``, the score 0 and no spans; so has every text where the
    model knows no language. Languages that tie go by name.
    """
    @F.pandas_udf("language string, score double, spans array<struct<start: long, end: long, language: string>>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([read_languages(one or "", model) for one in texts],
                               columns=["language", "score", "spans"])

    return identify(text)


def read_languages(text: str, model: LanguageModel) -> tuple[str, float, list[tuple[int, int, str]]]:
    """:func:`identify_languages` for one text."""
    parts = [(words.starts + begin, words.letters, _scores(words, model)) for begin, words in _stretches(text)
             if len(words.starts) and model.languages]
    if not parts:
        return "und", 0.0, []
    starts, letters, scores = map(np.concatenate, zip(*parts))
    path = best_path(scores, SWITCH)
    totals = np.bincount(path, letters, len(model.languages))
    best = int(totals.argmax())
    changes = np.flatnonzero(np.diff(path)) + 1
    bounds = [0, *starts[changes].tolist(), len(text)]
    languages = [model.languages[path[k]] for k in [0, *changes]]
    return model.languages[best], float(totals[best] / totals.sum()), list(zip(bounds, bounds[1:], languages))


@dataclass(frozen=True)
class Words:
    """The words of a stretch of text.

    ``starts`` are their places, ``letters`` their lengths and ``scripts`` the
    scripts of their first letters. ``sequences`` has a row of cells per letter, one
    for each length of letter sequence that ends there, and ``first`` is the row of
    each word's first letter. ``whole`` has a cell per word.
    """

    starts: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    sequences: np.ndarray
    first: np.ndarray
    whole: np.ndarray


def _stretches(text: str) -> Iterator[tuple[int, Words]]:
    """The words of a text, a stretch at a time, with the place where each stretch begins."""
    begin = 0
    while begin < len(text):
        end = begin + STRETCH
        if end < len(text):
            end = text.rfind(" ", begin + 1, end) + 1 or end
        yield begin, _split(text[begin:end])
        begin = end


@lru_cache(maxsize=1)
def _alphabet() -> tuple[np.ndarray, np.ndarray]:
    """The script number and the lower-case code point of every code point up to the last listed letter."""
    last = max(end for ranges in SCRIPTS.values() for _, end in ranges)
    characters = [chr(code) for code in range(last + 2)]
    scripts = np.fromiter(map(str.isalpha, characters), np.uint8, len(characters))
    for name, ranges in SCRIPTS.items():
        for start, end in ranges:
            scripts[start:end + 1] *= NUMBERS[name]
    lower = np.fromiter((ord(character.lower()[0]) for character in characters), np.uint64, len(characters))
    return scripts, lower


def _split(text: str) -> Words:
    scripts, lower = _alphabet()
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), len(scripts) - 1)
    script = scripts[codes]
    places = np.flatnonzero(script)
    script, codes = script[places], lower[codes[places]]
    begins = np.ones(len(places), bool)
    begins[1:] = places[1:] - places[:-1] > 1
    alone = np.isin(script, [NUMBERS[name] for name in UNSPACED])
    if alone.any():
        begins |= alone
        begins[1:] |= alone[:-1]
    first = np.flatnonzero(begins)
    letters = np.diff(first, append=len(places))
    within = np.arange(len(places)) - np.repeat(first, letters)
    ends = np.zeros(len(places), np.uint64)
    ends[first + letters - 1] = 1

    hashed = codes * np.uint64(2) + ends + np.uint64(1)
    sequences = np.empty((len(places), LONGEST), np.int32)
    for size in range(LONGEST):
        if size:
            earlier = np.zeros(len(places), np.uint64)
            earlier[size:] = codes[:-size]
            earlier[within < size] = 0
            hashed = (hashed ^ (hashed >> np.uint64(29))) * FACTOR + earlier
        sequences[:, size] = _cell(hashed)
    spread = (codes + within.astype(np.uint64) * np.uint64(1_000_003)) * FACTOR
    whole = np.add.reduceat(spread ^ (spread >> np.uint64(31)), first) if len(first) else spread
    return Words(places[first], letters, script[first], sequences, first, _cell(whole))


def _cell(hashed: np.ndarray) -> np.ndarray:
    return ((hashed * FACTOR) >> np.uint64(40)).astype(np.int32) % CELLS


def _count_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count the cells and scripts of all words of each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, language in zip(batch["text"], batch["language"]):
            total = totals.setdefault(language, np.zeros(CELLS + len(NUMBERS) + 2, np.int64))
            for _, words in _stretches(text):
                np.add.at(total, words.sequences.ravel(), 1)
                np.add.at(total, words.whole, 1)
                np.add.at(total, CELLS + words.scripts.astype(np.int32), 1)
    for language, total in totals.items():
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"language": language, "cell": cells.astype(np.int32), "n": total[cells]})


def _scores(words: Words, model: LanguageModel) -> np.ndarray:
    """Each word's log-probability by language; overlapping sequences count as one reading of the word."""
    by_letter = np.take(model.cells, words.sequences[:, 0], axis=0)
    for size in range(1, LONGEST):
        by_letter += np.take(model.cells, words.sequences[:, size], axis=0)
    scores = (np.add.reduceat(by_letter, words.first) + model.cells[words.whole]) / LONGEST
    uses = model.scripts[words.scripts]
    if not uses.all():
        known = uses.any(1)
        worst = np.where(uses, scores, np.inf).min(1)
        scores = np.where(uses | ~known[:, None], scores, worst[:, None] - FOREIGN_SCRIPT)
    return scores


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The sequence of columns with the highest sum of scores, less ``switch`` per change.

    Most texts keep to one language. That is certain where no stretch of words gains
    more than half a switch in any other language: a path that leaves the language has
    at least half as many switches as stretches in other languages.
    """
    best = int(scores.sum(0, dtype=float).argmax())
    gains = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=float)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    if (gains - lowest).max() <= switch / 2:
        return np.full(len(scores), best)
    return _viterbi(scores, switch)


def _viterbi(scores: np.ndarray, switch: float) -> np.ndarray:
    states = range(scores.shape[1])
    reached = [-math.inf] * len(states)
    leaders, switched = np.empty(len(scores), np.int32), np.zeros(scores.shape, bool)
    top, leader = 0.0, 0
    for k, row in enumerate(scores.tolist()):
        leaders[k] = leader
        floor = top - (switch if k else 0.0)
        for state in states:
            before = reached[state]
            if before < floor:
                before = floor
                switched[k, state] = True
            reached[state] = before + row[state]
        top = max(reached)
        leader = reached.index(top)
    path = np.empty(len(scores), np.int64)
    for k in range(len(scores) - 1, -1, -1):
        path[k] = leader
        if switched[k, leader]:
            leader = leaders[k]
    return path
