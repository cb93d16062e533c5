"""Main text of web pages by a style tree per site.

The DOMs of a host's pages are merged: text blocks with the same chain of tags,
ids and classes are one node of the site's style tree. A node's importance has
two parts. Its presentation counts for nothing inside menus, headers, footers,
sidebars, notices, adverts, forms, scripts, styles and reader comments, told by
tag, role or class, and outside the article where the page marks one. Names of
classes are weak evidence, so an element that wraps the page's main part or heading
is no frame whatever its name, and neither is a form around a whole page. A node's
content counts by the entropy of what the pages show there: a branch with the
same text on nearly every page says nothing about any of them. Blocks of nodes
with low importance are removed from each page, the others are its text.

Pages with the same text count once, so copies of one page do not make their
own text look like part of the site's frame. Hosts with few different pages are
judged by presentation alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged
from podium.llm.url_filters import url_host

BLOCKS = frozenset("""address article aside blockquote body caption dd details div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the first of these begins, unless one of the second lies in between.
ENDS_AT = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
NO_CONTENT = frozenset("""aside button footer head iframe nav noscript object script select style svg template
textarea title""".split())
NO_CONTENT_ROLES = frozenset("banner complementary contentinfo dialog form navigation search".split())
#: Words that tell what an element is for, at the start or end of a class or id.
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
FRAME_WORDS = COMMENT_WORDS | frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent
cookie cookies footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo
promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: First words of names that tell what an element has or lacks, not what it is.
ABOUT_OTHERS = frozenset("has have with without no hide show".split())
#: Different pages a host needs for its nodes to be judged by content.
MIN_PAGES = 20
#: Entropy of a node's contents, as a share of that of all-different ones, below which it goes.
MIN_ENTROPY = 0.1


def frame_words(names: str) -> set[str]:
    """The words of classes and ids that call an element part of a page's frame."""
    found = set()
    for name in names.split():
        words = [word for word in re.split("[^a-z]+", name) if word]
        if words and words[0] not in ABOUT_OTHERS:
            found |= FRAME_WORDS & {words[0], words[-1]}
    return found


class Suspect:
    """An element that may belong to the frame by its class, id or being a form."""

    def __init__(self, around: Suspect | None, comments: bool) -> None:
        self.around, self.comments, self.cleared = around, comments, False

    def chain(self) -> Iterator[Suspect]:
        suspect: Suspect | None = self
        while suspect:
            yield suspect
            suspect = suspect.around


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page with their place in the style tree."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        #: Open elements: tag, style, outside the frame, inside an article, innermost suspect.
        self.open: list[tuple[str, str, bool, bool, Suspect | None]] = [("", "", True, False, None)]
        self.words: list[str] = []
        self.blocks: list[tuple[str, bool, str, Suspect | None]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            _, style, _, article, suspect = self.open[-1]
            self.blocks.append((style, article, text, suspect))
        self.words = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS or tag in ENDS_AT:
            self.end_block()
            self.leave({"p"}, until=BLOCKS - {"p"})
        if tag in ENDS_AT:
            self.leave(*ENDS_AT[tag])
        if tag in VOID:
            self.words.append(" ")
            return
        own = {name: value or "" for name, value in attrs}
        names = f"{own.get('class', '')} {own.get('id', '')}".lower()
        _, style, content, article, suspect = self.open[-1]
        frame = (tag in NO_CONTENT or own.get("role", "").lower() in NO_CONTENT_ROLES or "hidden" in own
                 or tag == "header" and not article)
        page = tag in ("html", "body")
        words = frame_words(names)
        if (words or tag == "form") and not page:
            suspect = Suspect(suspect, bool(words & COMMENT_WORDS))
        if tag in ("main", "h1") and suspect and content and not frame:
            for around in suspect.chain():
                around.cleared = True
        if tag in BLOCKS:
            style = xxhash.xxh3_64_hexdigest(f"{style}/{tag}.{' '.join(sorted(names.split()))}")
        self.open.append((tag, style, content and (not frame or page), article or tag in ("article", "main"), suspect))

    def leave(self, tags: set[str], until: Set[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless it lies outside one of ``until``."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS or tag in ENDS_AT:
            self.end_block()
        self.leave({tag})

    def handle_data(self, data: str) -> None:
        if self.open[-1][2]:
            self.words.append(data)


def page_blocks(html: str) -> list[tuple[str, str]]:
    """(style, text) of the blocks whose presentation can hold content, in page order.

    Where suspects hold all text, the outermost one with most of it is the page
    itself, unless it holds comments.
    """
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.end_block()

    def outside() -> list[tuple[str, bool, str, Suspect | None]]:
        return [block for block in page.blocks if not block[3] or all(one.cleared for one in block[3].chain())]

    if page.blocks and not outside():
        held: Counter[Suspect] = Counter()
        for _, _, text, suspect in page.blocks:
            held[[*suspect.chain()][-1]] += len(text)
        largest = held.most_common(1)[0][0]
        largest.cleared = not largest.comments
    kept = outside()
    return [(style, text) for style, _, text, _ in [block for block in kept if block[1]] or kept]


def parsed_pages(pages: DataFrame) -> DataFrame:
    """(row, page_id, url, host, digest, blocks, nodes) for every row of ``pages``."""
    @F.pandas_udf("digest long, blocks array<struct<node:long,text:string>>, "
                  "nodes array<struct<node:long,content:long>>")
    def parse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = lambda text: xxhash.xxh3_64_intdigest(text) - (1 << 63)
        for batch in batches:
            rows = []
            for html in batch:
                blocks = [(number(style), text) for style, text in page_blocks(html or "")]
                merged: dict[int, list[str]] = {}
                for node, text in blocks:
                    merged.setdefault(node, []).append(text)
                rows.append((number("\n".join(text for _, text in blocks)),
                             [{"node": n, "text": t} for n, t in blocks],
                             [{"node": n, "content": number("\n".join(t))} for n, t in merged.items()]))
            yield pd.DataFrame(rows, columns=["digest", "blocks", "nodes"])

    found = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), parse("html").alias("p"))
    return staged(found.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "host", "p.*"),
                  "parsed-pages")


def frame_nodes(parsed: DataFrame, min_pages: int = MIN_PAGES, min_entropy: float = MIN_ENTROPY) -> DataFrame:
    """(host, node): nodes whose contents hardly differ between the different pages of a host."""
    shown = (parsed.select("host", "digest", F.explode("nodes").alias("n"))
             .select("host", "digest", "n.node", "n.content").distinct()
             .groupBy("host", "node", "content").agg(F.count(F.lit(1)).alias("pages")))
    nodes = shown.groupBy("host", "node").agg(F.sum("pages").alias("all"),
                                              F.sum(F.col("pages") * F.log("pages")).alias("weighted"))
    entropy = (F.log("all") - F.col("weighted") / F.col("all")) / F.log("all")
    return nodes.where(F.col("all") >= min_pages).where(entropy < min_entropy).select("host", "node")


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES,
                      min_entropy: float = MIN_ENTROPY) -> DataFrame:
    """(page_id, url, text) for every row of ``pages``.

    Blocks follow each other in page order, joined by a line feed, with single
    blanks inside. NULL or empty ``html`` gives an empty text. Repeated rows
    stay repeated. Pages whose URL has no host are judged as one site.
    """
    parsed = parsed_pages(pages)
    frame = staged(frame_nodes(parsed, min_pages, min_entropy), "frame-nodes")
    removed = staged(parsed.select("row", "host", F.explode("nodes.node").alias("node")).join(frame, ["host", "node"])
                     .groupBy("row").agg(F.collect_set("node").alias("removed")), "page-frames")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("removed", b["node"]), F.lit(False)))
    return parsed.join(removed, "row", "left").select("page_id", "url", F.array_join(kept["text"], "\n").alias("text"))
