"""Load feed files whose column layouts differ as one feed, by header name."""

from __future__ import annotations

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.operators.columns import SchemaMismatch, conform_columns
from starloom.plans.feed import FEED_RENAMES, ORDER_COLUMNS
from starloom.sources.csvio import read_csv

FEED_TYPES = S.STAGED_TYPES | {"_file": "string", "_line": "bigint"}


def files_by_header(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The header lines found in a folder of CSV files, each with the files that start with it."""
    lines = spark.read.text(folder).select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    # The part of a file that starts at 0 is read by one task, in order.
    numbered = lines.withColumn("nth", F.monotonically_increasing_id()).where("start = 0")
    first = numbered.groupBy("path").agg(F.min_by("value", "nth").alias("header"))
    found = first.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header")
    return {row.header: [unquote(p) for p in row.paths] for row in found.collect()}


def read_feed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """All records of a folder of feed files, with staged names and types, values untouched.

    Files may hold the columns in any order. A column that a file lacks is null
    in its records, except that a file without one of the required columns
    fails the load. Columns that aren't staged are left out.
    """
    feed = None
    for header, files in files_by_header(spark, folder).items():
        names = [FEED_RENAMES.get(name, name) for name in next(csv.reader([header]))]
        missing = [c for c in S.REQUIRED_COLUMNS if c not in names]
        if missing:
            raise SchemaMismatch(f"{len(files)} feed files lack columns {missing}, {files[0]} among them")
        schema = T.StructType.fromDDL(", ".join(f"`{n}` {FEED_TYPES.get(n, 'string')}" for n in names))
        rows = conform_columns(read_csv(spark, files, schema), (*ORDER_COLUMNS, *S.STAGED_COLUMNS), FEED_TYPES)
        feed = rows if feed is None else feed.unionByName(rows)
    if feed is None:
        raise FileNotFoundError(f"no feed files with a header in {folder}")
    return feed
