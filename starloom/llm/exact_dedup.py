"""Exact duplicates by content hash, with the bytes compared inside every group of equal hashes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.tables import read_table


def one_space(text: Column) -> Column:
    """``text`` with each run of space, tab, LF, VT, FF and CR replaced by one space; null becomes empty.

    The pattern skips single spaces, which are most of the white space and need no change.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    content_hash: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row: its group of equal texts.

    Texts are equal when they are identical after ``one_space``. Of equal
    texts, the row with the smallest id is ``kept``.

    The texts are grouped by a 128-bit hash and, within it, by their bytes, so
    two texts whose hashes collide stay apart. Every task first reduces the
    copies it reads to one row, so a text that a third of all rows hold costs
    no more than any other. The groups then go back to the rows by hash and
    digest alone, without the texts.

    Null and empty texts are equal. A row with a null id is never dropped: it
    is ``kept``, and counts in its group. Rows that repeat an id and its text
    are one document: each of them carries the same verdict.
    """
    text = one_space(F.col(text_col))
    groups = (
        docs.select(F.col(id_col).alias("id"), text.alias("body"))
        .groupBy(content_hash(F.col("body")).alias("hash"), "body")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("body", 256).alias("digest"), "keep_id", "group_size")
    )
    rows = docs.select(F.col(id_col).alias("id"), text.alias("body")).select(
        "id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("digest")
    )
    return rows.join(groups, ["hash", "digest"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("id").isNull() | (F.col("id") == F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that repeat the text of a row with a smaller id, all columns unchanged.

    Where an id comes with several texts, each of them is judged by itself.
    """
    dropped = exact_copies(docs, id_col, text_col).where(~F.col("kept")).select(F.col(id_col).alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.sha2(one_space(F.col(text_col)), 256).alias("digest"))
    return rows.join(dropped, ["id", "digest"], "left_anti").select("row.*")


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_copies(read_table(spark, tables, "documents"))
