"""From raw documents to packed training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, folder), with ``docs`` in the columns of the
documents table, and works on all documents that the stage before it kept.
:func:`run` writes every stage's result as Parquet in the shared work folder and
reads it back for the next one, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm.byte_bpe import default_vocabulary
from podium.llm.packing import document_pieces, pack_pieces
from podium.llm.personal_data import mask_personal_data
from podium.llm.quality_rules import keep_good_documents
from podium.llm.repeated_units import remove_repeated_passages
from podium.llm.simhash_dedup import keep_first_of_each
from podium.llm.staging import staged


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject poor documents and cut the lines that make up a source's frame."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return remove_repeated_passages(docs).select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of data in place of personal data."""
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, with their places in sequences of one length."""
    return pack_pieces(document_pieces(docs, default_vocabulary()))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
