"""Operators on URLs, pages, vectors and the language model. All input is made up for the tests."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import language_model, main_text, url_filters, vector_dedup


def test_url_rules(spark):
    urls = ["HTTP://A.Example.NET/en/1?x#y", "http://example.net/en", "x://example.net/EN/", "http://example.com/de/",
            "http://notexample.com/de/", "http://b.org/fr/a", "http://net", "http://net/", "no scheme/net/", None, "",
            "http://a.net?u=://b.org/fr/", "http://ÄB.net/\n/x"]
    pages = spark.createDataFrame([(k, u, "h") for k, u in enumerate(urls)], "page_id long, url string, host string")
    rows = {r["page_id"]: r for r in url_filters.judge_urls(
        pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert [rows[k]["rule"] for k in range(len(urls))] == [
        "example.net/en/", "net/", "net/", "example.com/de/", None, "org/fr/", None, "net/", None, None, None, None,
        "net/"]
    assert (rows[0]["host"], rows[0]["path"]) == ("a.example.net", "/en/1")
    assert (rows[8]["host"], rows[9]["path"], rows[11]["host"], rows[12]["host"]) == ("", "", "a.net", "Äb.net")
    assert url_filters.judge_urls(pages.where("page_id < 0"), ["net/"], []).count() == 0


def test_templates_learn_from_labels(spark):
    rows = [("h", f"/shop/item{k}/buy", True if k < 9 else None) for k in range(12)]
    rows += [("h", f"/news/{k}/read", False if k < 9 else None) for k in range(12)] + [("h", "/about", None)]
    found = {r["path"]: r for r in url_filters.template_verdicts(
        spark.createDataFrame(rows, "host string, path string, bad boolean")).collect()}
    assert found["/shop/item11/buy"]["template"] == "/shop/*/buy"
    assert found["/shop/item11/buy"]["purity"] > 0.8 > 0.2 > found["/news/11/read"]["purity"]
    assert found["/about"]["purity"] == 0.5


def test_templates_expect_what_the_branches_beside_them_show(spark):
    random = np.random.default_rng(3)
    leaves = {("/".join(["", *random.choice(["a", "b", "c", "*"], random.integers(1, 5))])): (
        int(labelled), int(random.integers(labelled + 1))) for labelled in random.choice([0, 0, 1, 4], 60)}
    def share(start):
        """Share of bad labels below a beginning of steps, None without labels."""
        below = [n for path, n in leaves.items() if path.split("/")[:len(start)] == start]
        return sum(bad for _, bad in below) / sum(n for n, _ in below) if any(n for n, _ in below) else None
    def expected(steps):
        value = 0.5
        for level in range(len(steps)):
            others = {path.split("/")[level] for path in leaves if path.split("/")[:level] == steps[:level]
                      and len(path.split("/")) > level} - {steps[level]}
            shares = [s for s in (share([*steps[:level], other]) for other in others) if s is not None]
            value = (sum(shares) + 2 * value) / (len(shares) + 2)
        return value
    rows = [(host, path, *(counts if host == "h" else (0, 0))) for host in "hi" for path, counts in leaves.items()]
    found = {(r["host"], r["template"]): r["expected"] for r in url_filters.expected_purity(spark.createDataFrame(
        rows, "host string, template string, labelled long, bad long")).collect()}
    assert found == {("h", path): pytest.approx(expected(path.split("/"))) for path in leaves}


def test_near_pairs_meet_in_some_hash_table():
    assert vector_dedup.key_sizes(1000, 0.98)[0] == 20 and vector_dedup.key_sizes(10 ** 10, 0.98)[0] == 34
    bits, tables = vector_dedup.key_sizes(2 ** 23, 0.98)
    random = np.random.default_rng(11)
    first, other = np.linalg.qr(random.standard_normal((500, 32, 2)))[0].transpose(2, 0, 1)
    second = 0.98 * first + math.sqrt(1 - 0.98 ** 2) * other
    keys = [vector_dedup.hyperplane_keys(side, bits, tables) for side in (first, second)]
    assert (keys[0] == keys[1]).any(axis=1).all()


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 10)  # so that a bucket has several blocks
    random = np.random.default_rng(5)
    centre = random.standard_normal(16)
    vectors = [centre + random.normal(0, 0.12, 16) for _ in range(60)] + [centre] * 5 + [2 * centre]
    vectors += list(random.standard_normal((40, 16)))
    rows = [(k, [float(np.float32(x)) for x in v], k % 2) for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] * 16, [1.0, math.inf]]
    rows += [(200 + k, v, 1) for k, v in enumerate(odd)] + [(300, rows[0][1], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r["vec_id"]: r for r in vector_dedup.near_vectors(frame).collect()}
    unit = np.array([r[1] for r in rows[:len(vectors)]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.arange(len(unit)) % 2
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(len(unit))
    for _ in group:
        group = np.minimum(group, np.where(near, group, 999).min(axis=1))
    assert near.sum() > 100
    assert [found[k]["n_links"] for k in range(len(unit))] == near.sum(axis=1).tolist()
    assert [found[k]["component_id"] for k in range(len(unit))] == group.tolist()
    assert all(r["n_links"] == 0 and r["kept"] for k, r in found.items() if k >= 200) and len(found) == len(rows)


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li>Menu</li></ul></nav><header><h1>Site</h1></header><div class="ad-box">Buy</div>
<article><header><h1>Title&nbsp;{n} &amp; more</h1></header><p>First <b>bold
 line<br>next</p><p>Second {n}<p>Third<div class="follow">Follow us on all channels</div>
<section class="comments"><p>Nice!</p></section><form>Mail</form></article><aside>Side</aside><footer>&copy; x"""


def test_main_text(spark):
    pages = [(k, f"http://a.b/{k}", PAGE.format(n=k)) for k in range(30)]
    pages += [(90, "http://c.d/", "<p>One<p>Two &lt;3"), (91, None, None), (92, "http://c.d/", "")]
    pages += [(93, "http://e.f/", PAGE.format(n=1))]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[4] == "Title 4 & more\nFirst bold line next\nSecond 4\nThird"
    assert found[93] == "Title 1 & more\nFirst bold line next\nSecond 1\nThird\nFollow us on all channels"
    assert (found[90], found[91], found[92]) == ("One\nTwo <3", "", "")


@pytest.mark.parametrize("html, texts", [
    ('<article class="category-social-policy"><p>Text</article>', ["Text"]),
    ('<div class="has-sidebar"><article><p>Text</article><div class=sidebar>Other</div></div>', ["Text"]),
    ('<main class="with-sidebar"><p>Text</main>', ["Text"]),
    ("<ul><li class=ad>Buy<li>Item one<li>Item two</ul>", ["Item one", "Item two"]),
    ("<table><tr><td class=ad>Buy<td>Cell<tr><td>Next</table>", ["Cell", "Next"]),
    ("<dl><dt class=promo>Buy<dd>Meaning</dl>", ["Meaning"]),
    ("<form id=page><div class=menu>Menu</div><div><p>Text</div></form>", ["Text"]),
    ("<p>Text<form><label>Mail</label></form>", ["Text"]),
    ("<div class=layout-social><h1>Title</h1><p>Text</div><p class=cookie-notice>Cookies", ["Title", "Text"]),
    ("<div class=comments><article>Reply</article></div>", []),
])
def test_common_markup(html, texts):
    assert [text for _, text in main_text.page_blocks(html)] == texts


def test_unclosed_items_do_not_nest():
    tracemalloc.start()
    assert len(main_text.page_blocks("<ul>" + "<li>item" * 100_000)) == 100_000
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()


def test_language_model_learns_what_follows(spark):
    random = np.random.default_rng(2)
    follows = {f"w{k}": f"w{(7 * k + 3) % 40}" for k in range(40)}
    texts = [None, "", "Never seen words"]
    for _ in range(400):
        words = [f"w{random.integers(40)}"]
        while len(words) < 60:
            words.append(follows[words[-1]] if random.random() < 0.9 else f"w{random.integers(40)}")
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    held_out = (F.col("doc_id") % 5 == 2)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, held_out).collect()}
    counts = Counter(w for k, t in enumerate(texts) if k % 5 != 2 for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    for k, text in enumerate(texts):
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert math.isclose(rows[k]["base_score"], base, rel_tol=1e-9)
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(tokens), sum(counts[w] > 0 for w in tokens))
    unseen = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in unseen) > 0.97 * sum(r["base_score"] for r in unseen)


def test_class_probabilities_add_up_to_one():
    shares = np.full(6, 1 / 6)
    model = language_model.Trainer(shares).model
    scorer = language_model.Scorer(model)
    assert math.isclose(sum(10 ** (scorer.log10(np.array([2, k])) - scorer.log10(np.array([2]))) for k in range(6)), 1,
                        rel_tol=1e-5)
