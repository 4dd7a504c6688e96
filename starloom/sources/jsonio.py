"""JSON landing of search responses: one response per line, every field kept.

Timestamps are written with microseconds and zone-less, so a read with the
source schema returns every field unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}


def non_empty_responses(responses: DataFrame, array_col: str = "jobs_results") -> DataFrame:
    return responses.where(F.col(array_col).isNotNull() & (F.size(array_col) > 0))


def land_responses(responses: DataFrame, folder: str, array_col: str = "jobs_results") -> None:
    """Write each non-empty response as one JSON line under ``folder`` (replacing it)."""
    non_empty_responses(responses, array_col).write.mode("overwrite").options(**JSON_OPTIONS).json(folder)


def read_landed_responses(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read landed responses back with an explicit schema (no inference); a line that isn't a whole response fails the read."""
    return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(folder)


def parse_lines(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """The fields of each JSON line in the column ``value``, and ``broken``: the text of a line that isn't a whole record, else null.

    A broken line has null in every field, even in those that stand before its
    fault. Lines without any text are left out.
    """
    options = JSON_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_fault"}
    record = F.from_json("value", T.StructType([*schema.fields, T.StructField("_fault", T.StringType())]), options)
    read = lines.where(F.length(F.trim("value")) > 0).select("value", record.alias("_record"))
    whole = F.col("_record").isNotNull() & F.col("_record._fault").isNull()
    fields = [F.when(whole, F.col("_record")[f.name]).alias(f.name) for f in schema.fields]
    return read.select(*fields, F.when(~whole, F.col("value")).alias("broken"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of landed JSON files as text. Only a line feed ends one."""
    return spark.read.option("lineSep", "\n").text(folder)
