"""Words and lines of a text column with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space besides the blank.
OTHER_BLANKS = ("\t", "\n", "\x0b", "\x0c", "\r")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where a lambda reads it repeatedly."""
    return F.transform(F.array(value), use)[0]


def spaced(text: Column) -> Column:
    """The text with every ASCII white space character as a blank."""
    for blank in OTHER_BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return text


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(spaced(text), " "), "")
