"""Reading the loader's input tables from a folder of Parquet tables.

A folder holds one ``<name>.parquet`` per table (the postings feed, the landed
search responses, the keyed document store and the warehouse star). Reads are
lazy; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``name`` from ``folder``; select ``columns`` when given (a missing one fails)."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


class TableFolder:
    """Named access to the tables of one folder: ``TableFolder(spark, dir).raw_postings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.folder, name, columns)
