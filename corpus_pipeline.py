"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareplan.llm.hashes import is_likely_among
from wareplan.llm.jaccard_join import similar_components
from wareplan.llm.packing import pack_documents
from wareplan.llm.pii import replace_personal_data
from wareplan.llm.queries import surrogate_key, vocabulary
from wareplan.llm.substring_dedup import free_names, remove_repeats
from wareplan.llm.toxicity import score_toxicity
from wareplan.session import work_path
from wareplan.sources.tables import read_table, write_and_reload


def with_columns_of(result: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the number of characters counted anew."""
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return result.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not toxic."""
    return score_toxicity(docs, read_table(spark, sf_dir, "labels")).where("predicted = 0").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates. Rows are told apart by a number of their own, as ids may repeat."""
    row, = free_names(docs, "row")
    rows = write_and_reload(spark, docs.withColumn(row, F.monotonically_increasing_id()),
                            work_path(spark, "numbered", unique=True))
    groups = similar_components(rows.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(row))
    # Only texts that may be copies move to the join.
    likely = is_likely_among(row, copies, row)
    return rows.where(~likely).union(rows.where(likely).join(copies, row, "left_anti").select(*rows.columns)).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    return with_columns_of(remove_repeats(docs, keep_text=True), docs)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return with_columns_of(replace_personal_data(docs, surrogate_key()), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [("toxicity", drop_toxic), ("n-gram jaccard join", drop_near_duplicates),
          ("suffix-array dedup", drop_repeated_passages), ("personal data", replace_private_data),
          ("best-fit packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(spark, stage(spark, docs, sf_dir), work_path(spark, name.replace(" ", "-"), unique=True))
    return docs
