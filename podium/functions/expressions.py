"""Column expressions shared by the jobs and reports.

All of them are built-in Spark expressions, so they run inside whole-stage
generated code; there is no Python on the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Medal arguments a report accepts: one colour, or any medal.
MEDAL_CHOICES = ("G", "S", "B", "Any")

#: Medal values that mean "no medal" in the source data (besides SQL NULL).
NO_MEDAL_MARKERS = ("null",)

#: Caption word for each medal argument, as shown in report titles.
MEDAL_WORDS = {"G": "gold", "S": "silver", "B": "bronze", "Any": "Any"}

#: Podium rank of each medal colour.
MEDAL_RANKS = {"G": 1, "S": 2, "B": 3}

#: A decimal number as text: optional sign, digits with an optional point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_medal(medal: str, allowed: tuple[str, ...] = MEDAL_CHOICES) -> str:
    """Reject a medal argument outside the allowed choices."""
    if medal not in allowed:
        raise ValueError(f"medal must be one of {', '.join(allowed)}; got {medal!r}")
    return medal


def medal_passes(medal: str, column: Column | str = "medal",
                 no_medal: tuple[str, ...] = NO_MEDAL_MARKERS) -> Column:
    """Predicate for the medal rows of a report.

    A colour matches its letter exactly. ``Any`` keeps every value that is
    neither NULL nor a no-medal marker, so ``NA`` and lower-case letters pass,
    as they always have in these reports.
    """
    check_medal(medal)
    c = _col(column)
    if medal == "Any":
        return c.isNotNull() & ~c.isin(*no_medal)
    return c == F.lit(medal)


def concat_label(*parts: Column | str, sep: str) -> Column:
    """Join parts with a separator; NULL as soon as any part is NULL."""
    cols = [_col(p).cast("string") for p in parts]
    out = [cols[0]]
    for c in cols[1:]:
        out += [F.lit(sep), c]
    return F.concat(*out)


def edition_label(year: Column | str = "year", city: Column | str = "city") -> Column:
    """An edition is the label ``year-city``; NULL when either part is NULL."""
    return concat_label(year, city, sep="-")


def split_label(label: Column | str, sep: str, index: int) -> Column:
    """The ``index``-th (0-based) part of a label, untrimmed; '' past the end."""
    return F.split_part(_col(label), F.lit(sep), F.lit(index + 1))


def parse_number(text: Column | str, strict: bool = False, what: str = "value") -> Column:
    """Read a decimal number from text as DOUBLE.

    Surrounding blanks are ignored. Anything else that is not a plain decimal
    number (``NA``, ``72,5``, an empty string) gives NULL, or fails the query
    when ``strict``.
    """
    t = F.trim(_col(text))
    valid = t.rlike(DECIMAL_PATTERN)
    number = F.when(valid, t.try_cast("double"))
    if strict:
        number = F.when(t.isNull() | valid, number).otherwise(
            F.raise_error(F.concat(F.lit(f"not a number in {what}: "), t)))
    return number


def parse_height(text: Column | str, strict: bool = False) -> Column:
    """Height text -> INT, truncated toward zero (``180.5`` -> 180)."""
    return parse_number(text, strict, "height").try_cast("int")


def parse_weight(text: Column | str, strict: bool = False) -> Column:
    """Weight text -> DOUBLE, not truncated."""
    return parse_number(text, strict, "weight")


def is_number_text(text: Column | str) -> Column:
    """True when the text, blanks trimmed, is a decimal number (NULL for NULL)."""
    return F.trim(_col(text)).rlike(DECIMAL_PATTERN)


def percent_share(part: Column | str, *others: Column | str) -> Column:
    """``part / (part + others) * 100`` as a double; 0 when the total is 0.

    Divides before multiplying, which is what decides the last digit after
    rounding (23 of 160 gives 14.37).
    """
    p = _col(part)
    total = p
    for o in others:
        total = total + _col(o)
    return F.coalesce(F.try_divide(p.cast("double"), total.cast("double")) * F.lit(100.0),
                      F.lit(0.0))


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals (Spark's ``round``)."""
    return F.round(_col(value), scale)


def medal_word(medal: Column | str = "medal") -> Column:
    """Caption word of a medal value: gold, silver, bronze, Any, else 'no'."""
    c = _col(medal)
    expr = None
    for key, word in MEDAL_WORDS.items():
        expr = (F.when(c == key, word) if expr is None else expr.when(c == key, word))
    return expr.otherwise(F.lit("no"))


def medal_rank(medal: Column | str = "medal") -> Column:
    """Podium rank 1, 2, 3 for G, S, B exactly; NULL otherwise."""
    c = _col(medal)
    expr = None
    for key, rank in MEDAL_RANKS.items():
        expr = (F.when(c == key, F.lit(rank)) if expr is None
                else expr.when(c == key, F.lit(rank)))
    return expr


def trim_space(text: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")


def spelling_key(text: Column | str) -> Column:
    """Equal for texts that differ in case and surrounding white space only."""
    return F.lower(F.upper(trim_space(text)))


def name_key(name: Column | str) -> Column:
    """Matching key of a person's name: blanks collapsed and trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(name), r"(?U)\s+", " ")))

