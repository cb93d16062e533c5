"""Operators on documents against brute force. All texts are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from podium.llm import byte_bpe, packing, personal_data, quality_rules, repeated_units, simhash_dedup

SCHEMA = "doc_id long, text string, source string, n_chars long, host string, row string"
STORY = " ".join(f"word{k} of the long story" for k in range(30)) + "."
ODD = [None, "", " ", "\n\n", "a", "one two", "x" * 50_000, "é½ 漢字 🙂", "a b c d e a b c d e a b c d e", STORY]


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(k, t, source, len(t or ""), "h", "r") for k, t in enumerate(texts)], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(spark):
    texts = [*ODD, "same line here\nsame line here\n\n# $ other", "tab\tand\x0bmore\rwords"]
    rows = {r["doc_id"]: r for r in quality_rules.judge_documents(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        found = words(text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        seen = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (rows[k]["n_words"], rows[k]["word_chars"], rows[k]["n_repeat_words"], rows[k]["n_dup_lines"]) == (
            len(found), sum(map(len, found)), len(covered), len(lines) - len(set(lines)))
        assert rows[k]["base_failed"] == (len(found) < 10 or 100 * len(covered) > 20 * len(found))


def test_quality_removes_frequent_lines_and_depleted_documents(spark):
    frame = "All rights reserved by the owners of this site and their partners in every country"
    body = [f"Document {k} tells " + " ".join(f"w{k}x{j}" for j in range(20)) for k in range(30)]
    texts = [f"{x}\n{frame}" for x in body] + [f"{frame}\nshort {30}"] + [STORY] * 40
    kept = {r["doc_id"]: r for r in quality_rules.keep_good_documents(documents(spark, texts)).collect()}
    assert [kept[k]["text"] for k in range(30)] == body
    assert 30 not in kept and kept[0]["n_chars"] == len(body[0])
    assert all(kept[k]["text"] == STORY for k in range(31, 71)), "copies of one document are no boilerplate"


def test_quality_counts_documents_that_share_their_longest_lines(spark):
    legal = [" ".join(f"{name}{k}" for k in range(40)) for name in ("licence", "notice")]
    body = [" ".join(f"w{k}x{j}" for j in range(35)) for k in range(30)]
    texts = ["\n".join([*legal, "We use cookies", x]) for x in body]
    kept = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(documents(spark, texts)).collect()}
    assert [kept.get(k) for k in range(30)] == body


def test_copies_do_not_hide_frequent_lines(spark):
    body = [" ".join(f"w{k}x{j}" for j in range(35)) for k in range(50)]
    texts = [f"{x}\nWe use cookies" if k < 8 else x for k, x in enumerate(body)] + [STORY] * 100
    kept = quality_rules.keep_good_documents(documents(spark, texts), max_share=0.1, max_documents=3)
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == dict(enumerate([*body, *[STORY] * 100]))


def test_only_lines_on_many_documents_are_counted_by_groups_of_copies(spark, monkeypatch):
    tables, staged = {}, quality_rules.staged
    monkeypatch.setattr(quality_rules, "staged", lambda df, name: tables.setdefault(name, staged(df, name)))
    body = [" ".join(f"w{k}x{j}" for j in range(35)) for k in range(12)]
    texts = [f"{x}\nWe use cookies" if k < 5 else x for k, x in enumerate(body)] + [STORY] * 5 + [None, ""]
    for source in ("s", None):
        tables.clear()
        facts = quality_rules.document_facts(documents(spark, texts, source), "source")
        found = quality_rules.frequent_lines(facts, max_share=0.1, max_documents=3)
        notice, story = (spark.range(1).select(F.xxhash64(F.lit(x.lower()))).first()[0] for x in ("We use cookies", STORY))
        assert {tuple(row) for row in tables["repeated-lines"].collect()} == {(source or "", notice), (source or "", story)}
        assert [tuple(row) for row in found.collect()] == [(source or "", notice)]


def test_built_in_fingerprint_equals_the_other(spark):
    rows = documents(spark, [*ODD, "A b C"]).select("text", simhash_dedup.built_in_fingerprint(F.col("text"))).collect()
    assert [r[1] for r in rows] == [simhash_dedup.text_fingerprint(r[0]) for r in rows]


def test_simhash_groups(spark):
    near = STORY.replace("word7 ", "word7x ")
    texts = [*ODD, near, "one two", "", "A B C d e a b c d e a b c d e"]
    rows = {r["doc_id"]: r for r in simhash_dedup.simhash_components(documents(spark, texts)).collect()}

    def fingerprint(text):
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in words(text)]
        parts = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = min(group[i], group[j])
    assert [rows[k]["fingerprint"] % 2 ** 64 for k in range(len(texts))] == prints
    assert [rows[k]["component_id"] for k in range(len(texts))] == group
    kept = simhash_dedup.keep_first_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("segments", [2, 4])
def test_near_fingerprints_misses_no_pair(spark, segments):
    random = np.random.default_rng(3)
    start = random.integers(0, 2 ** 63, 40, dtype=np.int64)
    flips = [int(np.bitwise_xor.reduce(1 << random.integers(0, 63, 4))) for _ in start]
    values = sorted({int(x) for x in start} | {int(x) ^ f for x, f in zip(start, flips)})
    distance = 3
    pairs = simhash_dedup.near_fingerprints(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"), distance, segments).collect()
    expected = {frozenset((a, b)) for a in values for b in values if a < b and (a ^ b).bit_count() <= distance}
    assert {frozenset(p) for p in pairs} == expected


def test_looked_up_fingerprints_are_never_broadcast(spark):
    pairs = simhash_dedup.near_fingerprints(spark.range(5).select(F.xxhash64("id").alias("fingerprint")))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_near_copies_are_never_broadcast(spark):
    docs = spark.createDataFrame([(n, f"one text of some words {n // 2}") for n in range(6)], "doc_id long, text string")
    plan = simhash_dedup.simhash_components(docs)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_passages_within_long_sentences_are_found():
    random = np.random.default_rng(5)
    draw = lambda count: " ".join(f"w{k}" for k in random.integers(0, 10 ** 9, count))
    passage = draw(80)
    first, second = (f"{draw(30)} {passage} {draw(30)}." for _ in range(2))
    known = frozenset(digest for *_, digest in repeated_units.hashed_units(first))
    (start, end), = repeated_units.repeated_spans(second, known, repeated_units.MIN_RUN_WORDS)
    assert second[start:end].strip() in passage and len(second[start:end].split()) > 30


def test_shared_passages_of_51_words_are_always_found():
    random = np.random.default_rng(7)
    draw = lambda count: [f"w{k}{'.' if end < 0.03 else ''}" for k, end in zip(
        random.integers(0, 3000, count), random.random(count))]
    for _ in range(1500):
        passage = draw(51)
        first, second = (" ".join([*draw(random.integers(60)), *passage, *draw(random.integers(60))]) for _ in range(2))
        known = frozenset(digest for *_, digest in repeated_units.hashed_units(first))
        assert repeated_units.repeated_spans(second, known, repeated_units.MIN_RUN_WORDS)


@pytest.mark.parametrize("size", [1, 3, 8])
def test_lowest_of_windows_equals_brute_force(size):
    for values in np.random.default_rng(8).integers(0, 6, (200, 12)).tolist():
        values = values[:values[0] * 2]
        expected = {max(range(k, k + size), key=lambda at: (-values[at], at)) for k in range(len(values) - size + 1)}
        assert set(repeated_units.lowest_of_windows(values, size)) == expected


def test_columns_with_names_used_inside(spark):
    names = ("kept_id", "kept_digest", "boilerplate", "spans", "found_id", "found_digest", "repeats", "with_repeats",
             "removed_spans", "component_id", "digest")
    docs = documents(spark, [STORY + " Mail a@b.org now.", STORY + " Something else."]).select(
        "*", *[F.lit(name).alias(name) for name in names])
    for change in (quality_rules.keep_good_documents, simhash_dedup.keep_first_of_each,
                   personal_data.mask_personal_data):
        found = change(docs)
        assert found.columns == docs.columns and all(r[name] == name for r in found.collect() for name in names)
    found = repeated_units.remove_repeated_passages(docs)
    assert sorted(found.columns) == sorted(docs.columns) and found.first()["repeats"] == "repeats"


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = "It was a very long day for everyone in the old town. So it was. Nobody wanted to leave before the lights went out."
    texts = [f"First text here. {passage} The end of one.", f"Other words.\n{passage} Different end.", None, "",
             "So it was. A short text of its own."]
    rows = {r["doc_id"]: r for r in repeated_units.remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[k]["text"] for k in (0, 2, 3, 4)] == [texts[0], None, "", texts[4]]
    assert rows[1]["text"] == "Other words.\nDifferent end." and rows[1]["n_chars"] == len(rows[1]["text"])
    (start, end), = rows[1]["removed_spans"]
    assert texts[1][start:end].strip() == passage


def test_personal_data_base_and_masks(spark):
    text = "Mail a.b@c-d.org or x@y@z.net; 10.0.0.256 10.0.0.25 card 4111 1111 1111 1111, call +1 (555) 010-9999."
    texts = [text, None, "", "@" * 2000, "9" * 5000, "a@b.co_x@d.ee"]
    rows = {r["doc_id"]: [(s["start"], personal_data.KINDS[s["kind"]], s["end"]) for s in r["base"]]
            for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert [(kind, text[a:b]) for a, kind, b in rows[0]] == [
        ("email", "a.b@c-d.org"), ("email", "y@z.net"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-9999")]
    assert rows[1] == rows[2] == rows[3] == rows[4] == []
    assert [texts[5][a:b] for a, _, b in rows[5]] == ["a@b.co", "_x@d.ee"]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[0].startswith("Mail [EMAIL] or x@[EMAIL]; 10.0.0.256 [IP] card [CARD], call [PHONE]") and masked[1] is None


def test_personal_data_found_by_context(spark):
    texts = [f"Please ring +1 (555) 010-{1000 + k} today" for k in range(8)]
    texts += ["Please ring 555-867-5309 today", "Order number 555-867-1111 shipped"]
    rows = personal_data.find_personal_data(documents(spark, texts)).where("size(spans) > size(base)").collect()
    assert [(r["doc_id"], texts[8][r["spans"][0]["start"]:r["spans"][0]["end"]]) for r in rows] == [(8, "555-867-5309")]


def test_numbers_in_groups_and_addresses_without_digits_are_found_by_context(spark):
    texts = [f"Please ring +1 (555) 010-{1000 + k} today or just write to user{k}@example.org now" for k in range(20)]
    hidden = ["030 123 4567", "(017) 555-7713", "jane.doe@intranet", "jane at example dot com"]
    texts += [f"Please {'ring' if k < 2 else 'just write to'} {x} today" for k, x in enumerate(hidden)]
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert [masked[20 + k] for k in range(4)] == ["Please ring [PHONE] today"] * 2 + [
        "Please just write to [EMAIL] today"] * 2


def test_unknown_numbers_do_not_count_against_their_pattern(spark):
    known = [("call us", f"+1 555 010 {k}", 3) for k in range(50)] + [("built in", f"+1 555 011 {k}", 3) for k in range(3)]
    edges = known + [("call us", f"555-{k}", None) for k in range(100)]
    edges += [("built in", f"1990-{k}", personal_data.NOBODY) for k in range(2000, 2010)]
    found = personal_data.trusted_patterns(spark.createDataFrame(edges, "pattern string, instance string, kind int"))
    assert [tuple(r) for r in found.collect()] == [("call us", 3)]
    numbers = ["2024-01-05", "5.1.2024 10", "1990-2000", "12345.67", "555-7713", "030 123 4567"]
    assert [m["kind"] for x in numbers for m in personal_data.mentions(f"now call us {x}", [])] == [-1] * 4 + [None] * 2


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.token_ranks(byte_bpe.default_vocabulary())
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_the_library(library):
    codec = byte_bpe.codec(byte_bpe.default_vocabulary())
    random = np.random.default_rng(1)
    signs = [" ", "  ", "\n", "\t", "'s", "the", "ing", "aaaa", "é", "½", "漢", "🙂", "\x85", "　", "-", "==", ".", "12"]
    texts = [t or "" for t in ODD] + ["".join(random.choice(signs, random.integers(1, 15))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert "".join(codec.decode(np.frombuffer(ids, "<u4")[k:k + 1] for k in range(len(ids) // 4))) == text


def test_packing_places_every_token_once(spark, library):
    texts = [*ODD, *[" ".join(f"n{k * j}" for j in range(1, 40 * k)) for k in range(1, 40)]]
    rows = packing.pack_pieces(packing.document_pieces(
        documents(spark, texts), byte_bpe.default_vocabulary())).orderBy("doc_id", "start").collect()
    ids, sequences = {k: [] for k in range(len(texts))}, {}
    for r in rows:
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(ids[k] == [*library.encode_ordinary(t or ""), 0] for k, t in enumerate(texts))
    for parts in sequences.values():
        ends = [0] + [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    for found in (quality_rules.judge_documents(none), quality_rules.keep_good_documents(none),
                  simhash_dedup.keep_first_of_each(none), repeated_units.remove_repeated_passages(none),
                  personal_data.mask_personal_data(none),
                  packing.pack_pieces(packing.document_pieces(none, byte_bpe.default_vocabulary()))):
        assert found.count() == 0


def test_given_documents_with_null_and_repeated_ids(spark):
    docs = documents(spark, [STORY, STORY + " More words follow here."])
    docs = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert quality_rules.keep_good_documents(docs).count() == 6
    assert repeated_units.remove_repeated_passages(docs).count() == 6
    assert personal_data.mask_personal_data(docs).count() == 6
    assert {r["doc_id"] for r in simhash_dedup.keep_first_of_each(docs).collect()} <= {0, 1}
