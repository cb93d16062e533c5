"""Jobs over the tables of a corpus folder.

Each job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet`` or ``embeddings.parquet``, applies one operator to the whole
table and returns one row per document, page, vector or piece. Texts and token
ids are given as digests where a row would otherwise repeat the input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import byte_bpe
from podium.llm.language_id import identify_languages, learn_languages
from podium.llm.language_model import score_texts
from podium.llm.main_text import extract_main_text
from podium.llm.packing import document_pieces, pack_pieces
from podium.llm.personal_data import KINDS, find_personal_data, span_text
from podium.llm.quality_rules import judge_documents
from podium.llm.repeated_units import remove_repeated_passages
from podium.llm.simhash_dedup import simhash_components
from podium.llm.url_filters import judge_urls
from podium.llm.vector_dedup import near_vectors

BLOCKED_URLS = ("net/", "example.com/de/")
ALLOWED_URLS = ("example.net/en/", "org/fr/")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL: by host and path rules, else by its path template."""
    return judge_urls(table(spark, folder, "pages"), BLOCKED_URLS, ALLOWED_URLS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: numbers by kind, and all spans."""
    found = find_personal_data(table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    numbers = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
               for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *numbers, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the passages that earlier documents hold, and where they were."""
    return remove_repeated_passages(table(spark, folder, "documents")).select("doc_id", "text", "removed_spans")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded by byte-level BPE and decoded again."""
    vocabulary = byte_bpe.default_vocabulary()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = byte_bpe.codec(vocabulary)
        for texts in batches:
            rows = []
            for text in texts:
                ids, decoded = codec.encode(text or ""), hashlib.sha256()
                for part in codec.decode_all(ids):
                    decoded.update(part.encode())
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, folder, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of vectors with nearly the same direction and the same label."""
    return near_vectors(table(spark, folder, "embeddings"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under a model learned from six sevenths of them."""
    docs = table(spark, folder, "documents")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of each document."""
    found = simhash_components(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences."""
    pieces = document_pieces(table(spark, folder, "documents"), byte_bpe.default_vocabulary())
    return pack_pieces(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge_documents(table(spark, folder, "documents")).drop("digest", "boilerplate")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document, learned from the labels of four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify_languages(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))
