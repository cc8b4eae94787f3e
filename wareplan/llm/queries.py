"""The operators of this package applied to the tables of a folder.

Every function takes ``(spark, base)``, where ``base`` holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet tables, and works on whole
tables. Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .byte_bpe import round_trip
from .fingerprints import fingerprint_edits
from .jaccard_join import similar_components
from .lexical_search import rank_documents
from .packing import pack_documents
from .pii import replace_personal_data
from .simhash import simhash_components
from .substring_dedup import remove_repeats
from .token_alignment import align_documents
from .toxicity import score_toxicity
from .url_filter import judge_urls
from .vector_search import search

#: Host, beginning of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def surrogate_key() -> str:
    """The secret in ``SURROGATE_KEY``, or one drawn for this call, which makes surrogates that no other run repeats."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"))


def judged_pages(spark: SparkSession, base: str) -> DataFrame:
    """The verdict of the URL lists on every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, base, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return round_trip(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document beside those of an edited copy and of the next document."""
    return fingerprint_edits(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest rows of every vector whose id is divisible by 50."""
    return search(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced by surrogates."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key())


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return score_toxicity(docs, read_table(spark, base, "labels")).drop("text")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """The component of every document under links of 90 % common three-word shingles."""
    return similar_components(read_table(spark, base, "documents"), shingle_words=3, percent=90)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return remove_repeats(read_table(spark, base, "documents").select("doc_id", "text"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group it is tied to by fingerprints two bits apart."""
    return simhash_components(read_table(spark, base, "documents"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model lie over each other in every document."""
    return align_documents(read_table(spark, base, "documents"), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
