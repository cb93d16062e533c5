"""Shared beginnings, whitening and languages against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import language_id, prefix_trie, whitening

TURNS = "conv_id long, turn int, role string, text string, node string"


def brute_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        ends = sorted(one for one in ids if conversations[one] == node)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                     sum(not children[other] for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda row: row[:2])


@pytest.mark.parametrize("block", [1000, 3])
def test_trie_of_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    opening = (("user", "hello"), ("assistant", "hé 🙂"))
    conversations = {
        1: opening, 2: opening, 10: opening, 3: (*opening, ("user", "bye")), 4: (*opening, ("user", "")),
        5: (("user", "hello"),), 6: (("", "hello"),), 7: (), 8: tuple(("user", f"turn {k}") for k in range(20)),
        9: tuple(("user", f"turn {k}") for k in range(17)), -2: (("user", "x" * 50_000),)}
    rows = [(conv_id, None if k == 0 else k, role or None, text or None, "clash")
            for conv_id, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], TURNS).repartition(5)
    ids = spark.createDataFrame([(one,) for one in [*conversations, 7, None]], "conv_id long")
    found = prefix_trie.prefix_trie(table, ids).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == brute_trie(conversations)


def test_trie_is_exact_when_the_sketch_is_full(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", 2 ** 5)
    conversations = {k: tuple(("user", f"{k % 7} {d if d < 3 else k}") for d in range(k % 6)) for k in range(60)}
    rows = [(k, d, *turn, "") for k, turns in conversations.items() for d, turn in enumerate(turns)]
    ids = spark.range(60).withColumnRenamed("id", "conv_id")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == brute_trie(conversations)


def test_no_conversations_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


VECTORS = "id long, embedding array<double>, digest string, weight int"


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_a_direct_computation(spark, count_copies):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(60, 5)) * [9, 5, 3, 1, 0.5] + 1e5).tolist()
    every = vectors + [vectors[0]] * 40
    odd = [None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], []]
    table = spark.createDataFrame([(k, v, "d", 1) for k, v in enumerate(every + odd)], VECTORS)
    found = whitening.whiten(table, components=3, count_copies=count_copies)
    fitted = np.array(every if count_copies else vectors)
    centred = fitted - fitted.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fitted))
    expected = (np.array(every) - fitted.mean(0)) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    rows = sorted(found.rows.collect())
    assert found.rows.columns == [*table.columns, "whitened"] and [row["id"] for row in rows] == list(range(100))
    assert np.allclose(np.abs([row["whitened"] for row in rows]), np.abs(expected), atol=1e-6)
    assert np.allclose(found.explained, values[:-4:-1] / values.sum()) and found.identity_error < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(k, [2.0, 3.0], "", 1) for k in range(4)], VECTORS)
    assert [row["whitened"] for row in whitening.whiten(same).rows.collect()] == [[0.0, 0.0]] * 4
    empty = whitening.whiten(same.limit(0))
    assert empty.rows.collect() == [] and empty.rows.columns == [*same.columns, "whitened"]


ENGLISH = "the ship left the harbour with the morning tide and nobody on the shore knew when it would return "
GERMAN = "das schiff verließ den hafen mit der flut am morgen und niemand am ufer wusste wann es zurückkehren würde "
RUSSIAN = "корабль вышел из гавани с утренним приливом и никто на берегу не знал когда он вернётся "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text * 3, language, "x") for text, language in ((ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"))]
    return language_id.learn_languages(spark.createDataFrame(
        [*rows, (None, "en", ""), ("no label", None, "")], "text string, lang string, language string"))


def test_languages_of_whole_and_mixed_texts(spark, model):
    mixed = ENGLISH * 2 + GERMAN + RUSSIAN
    texts = [ENGLISH, "Niemand am Ufer!", mixed, ENGLISH * 5000, "берег", None, "", "123 +-", "x" * 300_000, "漢字"]
    table = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "id int, text string")
    found = [row["found"] for row in table.withColumn(
        "found", language_id.identify_languages(F.col("text"), model)).orderBy("id").collect()]
    assert [row["language"] for row in found[:8]] == ["en", "de", "en", "en", "ru", "und", "und", "und"]
    bounds = [0, len(ENGLISH) * 2, len(ENGLISH) * 2 + len(GERMAN), len(mixed)]
    assert list(map(tuple, found[2]["spans"])) == list(zip(bounds, bounds[1:], ["en", "de", "ru"]))
    assert tuple(found[3]["spans"][0]) == (0, len(ENGLISH) * 5000, "en") and found[3]["score"] == 1.0
    assert {row["language"] for row in found[8:]} <= {"en", "de", "ru"} and found[5]["spans"] == []
    assert all(0 <= row["score"] <= 1 for row in found)


def test_without_labels_no_language_is_known(spark):
    model = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert language_id.read_languages("some text", model) == ("und", 0.0, [])


def test_paths_are_the_best_of_all():
    random = np.random.default_rng(5)
    for switch in (0.5, 2.0):
        for _ in range(60):
            scores = random.normal(size=(7, 3))
            worth = {path: sum(scores[k, state] for k, state in enumerate(path))
                     - switch * sum(a != b for a, b in zip(path, path[1:])) for path in itertools.product(range(3), repeat=7)}
            assert worth[tuple(language_id.best_path(scores, switch).tolist())] == pytest.approx(max(worth.values()))
