"""Reading one large CSV file with line breaks inside cells by many tasks at once.

Spark reads such a file in a single task, since a line break may stand inside a
cell. Here the file is read as lines, which tasks do range by range, and each
range is cut into blocks of lines. A line starts a record if an even number of
quotes stands before it in the file, which follows from the quotes of each line
and one sum for each block. The lines of a record are then put together, and
Spark parses each record on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.csvio import read_options

# A range of a large file holds 128 MB; blocks are so small that a task which gets several of them still reads little.
BLOCK_LINES = 1024
BLOCK = ("range", "block")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(range, block, at, value, odd)``: each line with its range of the file, its block and order there, and whether its quotes are odd in number."""
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.col("_metadata.file_block_start").alias("range"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    numbered = lines.select("range", F.monotonically_increasing_id().alias("at"), "value", (quotes % 2).alias("odd"))
    return numbered.withColumn("block", F.expr(f"at div {BLOCK_LINES}"))


def placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(first_line, line, value)``: every line of a CSV file with its number, and the line on which its record starts."""
    lines = _numbered_lines(spark, path)
    # A few numbers for each block of the file: lines and quotes before it.
    blocks = lines.groupBy(*BLOCK).agg(F.count("*").alias("n"), F.sum("odd").alias("odd"))
    before = Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        *BLOCK, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lines_before"), F.coalesce(F.sum("odd").over(before), F.lit(0)).alias("odd_before")
    )
    so_far = Window.partitionBy(*BLOCK).orderBy("at")
    placed = lines.join(F.broadcast(blocks), list(BLOCK)).select(
        *BLOCK,
        "value",
        (F.col("lines_before") + F.row_number().over(so_far)).alias("line"),
        ((F.col("odd_before") + F.sum("odd").over(so_far) - F.col("odd")) % 2 == 0).alias("starts"),
    )
    start = F.when(F.col("starts"), F.col("line"))
    # A record may have begun in an earlier block.
    last = placed.groupBy(*BLOCK).agg(F.max(start).alias("last")).select(*BLOCK, F.max("last").over(before).alias("open"))
    within = Window.partitionBy(*BLOCK).orderBy("line")
    first = F.coalesce(F.max(start).over(within), "open")
    return placed.join(F.broadcast(last), list(BLOCK)).select(first.alias("first_line"), "line", "value")


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``(first_line, record)``: the text of every record of a CSV file, and the line on which it starts.

    Lines count from 1 and end with a line feed alone. Quotes inside a cell
    are doubled. A record with very many lines is put together in one task.
    """
    parts = F.sort_array(F.collect_list(F.struct("line", "value")))
    return placed_lines(spark, path).groupBy("first_line").agg(parts.alias("parts")).select("first_line", F.array_join("parts.value", "\n").alias("record"))


def read_one_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a CSV file with a header line, as ``write_csv`` writes them, with ``first_line`` of each.

    A record that doesn't fit the schema fails the read.
    """
    options = read_options() | {"lineSep": "\n", "header": "false"}
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    rows = csv_records(spark, path).where("first_line > 1")
    return rows.select("first_line", F.from_csv("record", kinds, options).alias("_r")).select("_r.*", "first_line")
