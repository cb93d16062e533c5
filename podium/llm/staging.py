"""Intermediate tables in the shared work folder, and documents with changed texts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import work_dir
from podium.sources.sinks import stage


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of its own and read it back.

    Steps that use the rows more than once read the files, a lost executor
    recomputes from them, and a join against them starts from a shuffle of its
    own, which adaptive execution can split where a key is hot.
    """
    return stage(df, work_dir(df.sparkSession, "llm", name, uuid.uuid4().hex))


def with_texts(joined: DataFrame, docs: DataFrame, text: Column, *more: Column) -> DataFrame:
    """The columns of ``docs`` from a join of it, with another ``text``, then ``more``.

    ``n_chars``, where there is one, follows the text. Columns of ``docs`` may
    have the names of any column it was joined with.
    """
    out = joined.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns], *more)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
