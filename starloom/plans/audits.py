"""Integrity audits of the stored tables: orphan keys, duplicate facts, dimension conflicts, bad exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.sources.tables import TableFolder

# Text the typed staging table accepts for its timestamp and double columns.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
DECIMAL_TEXT = r"^[+-]?\d+(\.\d+)?\z"


def fact_orphan_keys(spark: SparkSession, tables: str) -> DataFrame:
    """One row per (fact row, key column) whose key is null or names no dimension member."""
    t = TableFolder(spark, tables)
    fact = t.read("fact_job", ["job_id"] + [k for _v, k in S.DIMENSIONS.values()])
    parts = []
    for table, (_value, key_col) in S.DIMENSIONS.items():
        ids = t.read(table, ["id"]).where(F.col("id").isNotNull()).distinct()
        orphans = fact.select("job_id", F.col(key_col).alias("key_value")).join(
            ids, F.col("key_value") == ids["id"], "left_anti"
        )
        parts.append(orphans.select("job_id", F.lit(key_col).alias("key_column"), "key_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_fact_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Job ids held by two or more fact rows, with the number of distinct rows among them."""
    fact = TableFolder(spark, tables).read("fact_job")
    # Ids are counted first, so only the rows of repeated ones are compared whole.
    repeated = fact.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows >= 2")
    rows = fact.join(repeated, "job_id")
    return rows.groupBy("job_id").agg(
        F.first("n_rows").alias("n_rows"), F.count_distinct(F.struct(*fact.columns)).alias("n_distinct_rows")
    )


def dimension_value_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Dimension values stored in two or more rows, with the id key resolution uses (the smallest)."""
    t = TableFolder(spark, tables)
    parts = []
    for table, (value_col, _key) in S.DIMENSIONS.items():
        dim = t.read(table, ["id", value_col])
        parts.append(
            dim.groupBy(F.col(value_col).alias("value"))
            .agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("id").alias("n_ids"),
                F.min("id").alias("chosen_id"),
            )
            .where(F.col("n_rows") >= 2)
            .select(F.lit(S.DIMENSION_NAMES[table]).alias("dimension"), "value", "n_rows", "n_ids", "chosen_id")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_staging_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Stored exception rows the typed staging table would reject, with the reasons in order."""
    exc = TableFolder(spark, tables).read("posting_exceptions", ["job_id", "company_name", "title", "timestamp", "salary"])
    reason = F.concat_ws(
        ",",
        F.when(F.col("job_id").isNull(), F.lit("job_id")),
        F.when(F.col("timestamp").isNotNull() & ~F.col("timestamp").rlike(TIMESTAMP_TEXT), F.lit("timestamp")),
        F.when(F.col("salary").isNotNull() & ~F.col("salary").rlike(DECIMAL_TEXT), F.lit("salary")),
    )
    return exc.withColumn("reason", reason).where(F.col("reason") != "")


def exception_copies(exceptions: DataFrame) -> DataFrame:
    """One row per distinct exception row (nulls equal) with how many copies are stored."""
    return exceptions.groupBy(*S.EXCEPTION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def compact_exception_log(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct stored exception rows with their number of copies."""
    return exception_copies(TableFolder(spark, tables).posting_exceptions)
