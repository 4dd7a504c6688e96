"""From raw documents to training tokens: quality, exact and near duplicates, source mix, encoding.

``STAGES`` names the steps in order. Each takes the session, the documents that
the step before kept and the folder of tables. All but the last return
documents with their columns unchanged. ``run`` writes the result of each step
as Parquet under the session's checkpoint folder and reads it again, so a lost
executor never sends the job back beyond the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bpe, exact_dedup, mixing, near_dedup, quality_model
from starloom.session import work_area
from starloom.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier, fitted on them, doesn't reject."""
    return quality_model.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """``(doc_id, lang, source, n_tokens, token_ids, lossless)``; ``lossless``: the ids decode to the same text."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), "text", bpe.read_ranks(), lossless_col="lossless")
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "lossless")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All steps over the documents of a folder of tables; returns the encoded corpus."""
    folder, docs = work_area(spark, "corpus"), read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
