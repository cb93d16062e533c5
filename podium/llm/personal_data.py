"""Personal data: fixed patterns, and identifiers found through their context.

E-mail addresses, IP addresses, card numbers and phone numbers have a fixed form
and are found in each text by itself. Others, such as a phone number in a local
form, are found by bootstrapping over the whole corpus. The two words before a
known entity are a lexical pattern. Runs of digit groups, tokens with several
digits and mail-like words that stand after the same words are candidates. Spark scores the graph of patterns and
instances in turns: a pattern is as good as the share of one kind among its
different instances that are known or believed to be something, an instance as
good as its best pattern. Instances of which nothing is known yet do not count
against a pattern; dates, spans of years and amounts do. What good
patterns introduce is personal data of the kind that they usually introduce.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.staging import staged, with_texts

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
#: Where an identifier can start.
EDGE = r"(?<![^\s\"'(<\[:=])"
#: A single token with a digit.
TOKEN = EDGE + r"(?=[^\s0-9]{0,20}[0-9])[\w(+][\w.()/+-]{4,38}\w(?!\w)"
#: Digit groups with blanks, brackets, dashes, slashes or dots between them.
DIGIT_RUN = EDGE + r"[(+]?[0-9](?:(?:\.| ?[-/] ?|\)?[ -]?\(?)[0-9])*(?![./+-]?\w)"
#: ``name@intranet``, ``name (at) example.com`` or ``name at example dot com``.
MAIL_LIKE = EDGE + (r"[\w.%+-]{1,64}(?:(?:@| ?[(\[]at[)\]] ?)[\w-]+(?:(?:\.| dot | ?[(\[]dot[)\]] ?)[\w-]+)*"
                    r"| at [\w-]+(?: dot [\w-]+)+)")
CANDIDATE = re.compile(f"(?P<mail>{MAIL_LIKE})|(?P<run>{DIGIT_RUN})|{TOKEN}", re.IGNORECASE)
SINGLE = re.compile(TOKEN)
#: An identifier without ``@`` or "at" has at least this many digits, and a run of digit groups at most so many characters.
MIN_DIGITS = 5
MAX_RUN_CHARS = 40
#: Numbers that identify nobody: dates, with an hour too, spans of years and amounts with two decimals.
YEAR = "(?:1[5-9]|20)[0-9]{2}"
NO_IDENTIFIER = re.compile(
    rf"(?:{YEAR}([-./])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-./])[0-3]?[0-9]\2(?:{YEAR}|[0-9]{{2}}))(?: [0-2]?[0-9])?"
    rf"|{YEAR} ?[-/] ?{YEAR}|[0-9]+\.[0-9]{{2}}")
#: Stands for a kind where a number is known to be no identifier.
NOBODY = -1
#: Characters before a token in which its two words of context are looked for.
CONTEXT_CHARS = 80
#: Different known instances a pattern needs, the share it needs of them, and the turns.
MIN_SUPPORT = 3
MIN_CONFIDENCE = 0.6
TURNS = 3
#: Sums of equal scores can miss their exact value by less than this.
ROUNDING = 1e-9

SPANS = "array<struct<start:int,kind:int,end:int>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(x) for x in reversed(digits)]
    return sum(values[::2] + [2 * x - 9 * (x > 4) for x in values[1::2]]) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Each ``@`` is looked at once, whatever surrounds it."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        free = at + 1
        if local and (domain := DOMAIN.match(text, at + 1)):
            yield at - local, domain.end()
            free = domain.end()
        at = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all entities of fixed form, sorted; a kind is its place in ``KINDS``."""
    found = [(a, 0, b) for a, b in email_spans(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(x.lstrip("0")) < 4 and int(x.lstrip("0") or 0) < 256 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def context(text: str, start: int) -> str | None:
    """The two words before a place, in lower case, with digits as 0; None if there are fewer."""
    words = text[max(0, start - CONTEXT_CHARS):start].split()[-2:]
    return re.sub(r"\d", "0", " ".join(words).lower()) if len(words) == 2 else None


def candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Places between ``start`` and ``end`` that can be identifiers; of overlong runs each token by itself."""
    for m in CANDIDATE.finditer(text, start, end):
        long = m["run"] and m.end() - m.start() > MAX_RUN_CHARS
        for part in SINGLE.finditer(text, *m.span()) if long else [m]:
            if m["mail"] or sum(map(str.isdigit, part[0])) >= MIN_DIGITS:
                yield part.span()


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[dict]:
    """Known entities, candidates and numbers that identify nobody, each with its context."""
    found = [(start, end, kind) for start, kind, end in known]
    free = 0
    for start, _, end in [*known, (len(text), 0, len(text))]:
        if free < start:
            found += [(a, b, NOBODY if NO_IDENTIFIER.fullmatch(text, a, b) else None)
                      for a, b in candidates(text, free, start)]
        free = max(free, end)
    return [{"start": a, "end": b, "kind": kind, "pattern": pattern, "instance": text[a:b].lower()}
            for a, b, kind in found if (pattern := context(text, a))]


def fits(kind: Column, instance: Column) -> Column:
    """Whether a candidate can be of a kind: mail-like words are mail only, and digits alone are not."""
    return F.when(instance.rlike(r"@|\bat\b"), kind == 0).otherwise((kind != 0) | instance.rlike(r"[^0-9 ().+/-]"))


def document_mentions(docs: DataFrame) -> DataFrame:
    """(row, doc_id, digest, base, mentions) for every row of ``docs``."""
    @F.pandas_udf(f"base {SPANS}, mentions array<struct<start:int,end:int,kind:int,pattern:string,instance:string>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            base = [base_spans(text or "") for text in texts]
            yield pd.DataFrame({
                "base": pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in x] for x in base], dtype=object),
                "mentions": pd.Series([mentions(t or "", x) for t, x in zip(texts, base)], dtype=object)})

    found = docs.select("doc_id", F.xxhash64("text").alias("digest"), scan("text").alias("found"))
    return staged(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "digest", "found.*"),
                  "personal-data-mentions")


def trusted_patterns(edges: DataFrame, turns: int = TURNS, min_support: int = MIN_SUPPORT,
                     min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(pattern, kind): patterns that mostly introduce one kind of entity.

    ``edges`` has the distinct (pattern, instance, kind); the kind of a
    candidate is NULL, that of a number that identifies nobody ``NOBODY``. In each
    turn a pattern's confidence in a kind is the sum of the scores of its instances
    of that kind, over the number of its instances with any kind plus one. A
    candidate's score is that of its best pattern; it has no kind before it has one.
    """
    known = edges.where("kind IS NOT NULL").select("pattern", "instance", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind IS NULL").select("pattern", "instance")
    scored = known
    for turn in range(turns):
        mass = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("mass"), F.count(F.lit(1)).alias("support"))
        sizes = scored.groupBy("pattern").agg(F.count_distinct("instance").alias("instances"))
        patterns = staged(mass.where((F.col("support") >= min_support) & (F.col("kind") != NOBODY))
                          .join(sizes, "pattern")
                          .withColumn("confidence", F.col("mass") / (F.col("instances") + 1))
                          .where(F.col("confidence") >= min_confidence - ROUNDING)
                          .groupBy("pattern").agg(F.max(F.struct("confidence", "kind")).alias("best"))
                          .select("pattern", "best.*"), f"trusted-patterns-{turn}")
        if turn + 1 == turns or patterns.isEmpty():
            break
        best = staged(unknown.join(patterns, "pattern").where(fits(F.col("kind"), F.col("instance"))).groupBy("instance")
                      .agg(F.max(F.struct("confidence", "kind")).alias("best"))
                      .select("instance", "best.kind", F.col("best.confidence").alias("score")),
                      f"believed-instances-{turn}")
        scored = known.unionByName(unknown.join(best, "instance").select(*known.columns))
    return patterns.select("pattern", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(row, doc_id, digest, base, spans) for every row of ``docs``, spans sorted by start.

    ``base`` holds the entities of fixed form and ``spans`` also those found by
    context, as (start, kind, end) in code points. A NULL text has none.
    Repeated rows are found alike; as instances they count once.
    """
    rows = document_mentions(docs)
    each = rows.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    edges = staged(each.select("pattern", "instance", "kind").distinct(), "pattern-instances")
    trusted = trusted_patterns(edges).withColumnRenamed("kind", "found_kind")
    new = staged(each.where("kind IS NULL").join(trusted, "pattern")
                 .where(fits(F.col("found_kind"), F.col("instance"))).groupBy("row").agg(
        F.collect_list(F.struct("start", F.col("found_kind").alias("kind"), "end")).alias("new")), "found-by-context")
    spans = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "new")))
    return rows.join(new, "row", "left").select("row", "doc_id", "digest", "base", spans.alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: str, spans: list[dict]) -> str:
    """The text with the kind in brackets in place of each span; of overlapping ones the first names all."""
    out, at, index = [], 0, 0
    while index < len(spans):
        start, kind, end = (spans[index][k] for k in ("start", "kind", "end"))
        index += 1
        while index < len(spans) and spans[index]["start"] < end:
            end = max(end, spans[index]["end"])
            index += 1
        out += text[at:start], f"[{KINDS[kind].upper()}]"
        at = end
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the kind, such as ``[EMAIL]``, in place of each entity in ``text``.

    All rows and columns stay; ``n_chars``, where there is one, follows the text. The
    found spans grow with the documents, so they are never broadcast.
    """
    @F.pandas_udf("string")
    def mask(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, spans in batches:
            yield pd.Series([masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = find_personal_data(docs).where(F.size("spans") > 0)
    found = staged(found.select(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"), "spans")
                   .dropDuplicates(["found_id", "found_digest"]), "documents-with-personal-data")
    rows = docs.join(found.hint("merge"), docs["doc_id"].eqNullSafe(found["found_id"])
                     & (F.xxhash64(docs["text"]) == found["found_digest"]), "left")
    spans, none = found["spans"], F.array().cast(SPANS)
    return with_texts(rows, docs, F.when(spans.isNull(), docs["text"]).otherwise(
        mask(F.coalesce(docs["text"], F.lit("")), F.coalesce(spans, none))))
