"""Feed validation: conform the raw postings feed and split it into valid and quarantined rows.

The feed arrives as CSV exports whose kept columns are known only by position.
Each record keeps its landing file and line (``_file``, ``_line``), which order
records wherever "first" matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import NA_WORDS, conform_text, is_blank, map_values
from starloom.operators.columns import SchemaMismatch, drop_by_pattern, drop_columns, rename_positional
from starloom.operators.quality import as_text, conform_cells, flag_rows
from starloom.sources.tables import TableFolder

ORDER_COLUMNS = ("_file", "_line")

# Feed column name -> staged name for the columns that are renamed, as a reader of the feed sees them.
FEED_RENAMES = {
    "remote_flag": "wfh",
    "seen_at": "timestamp",
    "pay_period": "salary_type",
    "pay_amount": "salary",
    "skill_list": "skills",
}


def conform_feed_columns(raw: DataFrame) -> DataFrame:
    """Drop unnamed and unwanted columns, name the 14 kept ones by position, order as staged.

    Values are untouched. Fails when an unwanted column is missing or the number
    of kept columns is not 14.
    """
    df = drop_by_pattern(raw, S.UNNAMED_PATTERN, keep=ORDER_COLUMNS)
    df = drop_columns(df, S.UNWANTED_FEED_COLUMNS)
    df = rename_positional(df, S.KEPT_NAMES_BY_POSITION, keep=[c for c in ORDER_COLUMNS if c in df.columns])
    return df.select(*[c for c in ORDER_COLUMNS if c in df.columns], *S.STAGED_COLUMNS)


def validate_feed(raw: DataFrame) -> DataFrame:
    """Conformed feed rows with a ``quarantined`` flag.

    NA words become null, white space is stripped, NaN pay becomes null; a row is
    quarantined when a required field is null or ``job_id`` is empty.
    """
    df = conform_cells(conform_feed_columns(raw), S.STAGED_COLUMNS)
    return flag_rows(df, S.REQUIRED_COLUMNS, non_empty=("job_id",))


def valid_feed_rows(raw: DataFrame) -> DataFrame:
    """The feed rows that pass validation, without the flag."""
    return validate_feed(raw).where(~F.col("quarantined")).drop("quarantined")


def quarantined_feed_rows(raw: DataFrame) -> DataFrame:
    return validate_feed(raw).where(F.col("quarantined")).drop("quarantined")


def exception_text(rows: DataFrame) -> DataFrame:
    """Render conformed rows as the exception log's 14 text columns, in its order."""
    return as_text(rows, S.EXCEPTION_COLUMNS)


def new_exceptions(raw: DataFrame, stored_exceptions: DataFrame) -> DataFrame:
    """Quarantined rows, as log text, that the log does not already hold (multiset difference)."""
    fresh = exception_text(quarantined_feed_rows(raw))
    stored = stored_exceptions.select(*S.EXCEPTION_COLUMNS)
    return fresh.exceptAll(stored)


def require_feed_columns(raw: DataFrame) -> None:
    """Reject a feed that lacks a required upstream or kept column."""
    conform_feed_columns(raw.limit(0))


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def validate_raw_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed record, conformed to the staged columns, with its ``quarantined`` flag."""
    df = validate_feed(TableFolder(spark, tables).raw_postings)
    return df.select(*ORDER_COLUMNS, *S.STAGED_COLUMNS, "quarantined")


def conform_raw_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Feed records with only the 14 kept columns, named by position; values untouched."""
    return conform_feed_columns(TableFolder(spark, tables).raw_postings)


def quarantine_new_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined feed rows the exception log does not hold yet, as log text."""
    t = TableFolder(spark, tables)
    return new_exceptions(t.raw_postings, t.posting_exceptions)


def exception_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined feed rows per missing required field, plus 'any' for all of them."""
    q = quarantined_feed_rows(TableFolder(spark, tables).raw_postings)
    missing = {
        c: (F.col(c).isNull() | (F.col(c) == "")) if c == "job_id" else F.col(c).isNull() for c in S.REQUIRED_COLUMNS
    }
    counts = q.agg(
        *[F.count_if(cond).alias(c) for c, cond in missing.items()],
        F.count(F.lit(1)).alias("any"),
    )
    fields = list(S.REQUIRED_COLUMNS) + ["any"]
    stack = "stack({n}, {pairs}) as (field, n_rows)".format(
        n=len(fields), pairs=", ".join(f"'{f}', `{f}`" for f in fields)
    )
    return counts.selectExpr(stack).select("field", F.col("n_rows").cast("bigint"))


# Kept feed columns profiled for NA words, by their feed names.
PROFILED_FEED_COLUMNS = (
    "title",
    "company_name",
    "location",
    "via",
    "description",
    "extensions",
    "job_id",
    "posted_at",
    "schedule_type",
    "remote_flag",
    "pay_period",
    "skill_list",
)


def na_token_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per kept string column: null cells, NA-word cells and white-space-only cells."""
    raw = TableFolder(spark, tables).raw_postings
    aggs = []
    for c in PROFILED_FEED_COLUMNS:
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isin(list(NA_WORDS))).alias(f"{c}__na"),
            F.count_if(is_blank(c)).alias(f"{c}__blank"),
        ]
    wide = raw.agg(*aggs)
    stack = "stack({n}, {rows}) as (column_name, null_cells, na_word_cells, blank_cells)".format(
        n=len(PROFILED_FEED_COLUMNS),
        rows=", ".join(f"'{c}', `{c}__null`, `{c}__na`, `{c}__blank`" for c in PROFILED_FEED_COLUMNS),
    )
    return wide.selectExpr(stack).select(
        "column_name", *[F.col(c).cast("bigint").alias(c) for c in ("null_cells", "na_word_cells", "blank_cells")]
    )


def map_salary_period(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per normalised pay period (null is a group)."""
    raw = TableFolder(spark, tables).raw_postings
    period = map_values(conform_text("pay_period"), S.SALARY_PERIODS)
    return raw.groupBy(period.alias("salary_type")).agg(F.count(F.lit(1)).alias("n_rows"))


def late_feed_records(spark: SparkSession, tables: str, min_lag_days: int = 7) -> DataFrame:
    """Records seen more than ``min_lag_days`` days before the ``dt=`` date of their file.

    Both sides are zone-less UTC timestamps, so the day count never depends on
    the session time zone.
    """
    raw = TableFolder(spark, tables).read("raw_postings", ["_file", "_line", "job_id", "seen_at"])
    file_day = F.to_timestamp_ntz(F.regexp_extract("_file", r"dt=(\d{4}-\d{2}-\d{2})", 1), F.lit("yyyy-MM-dd"))
    lag_micros = F.timestamp_diff("MICROSECOND", F.col("seen_at"), F.col("file_day"))
    return (
        raw.withColumn("file_day", file_day)
        .where(F.col("seen_at").isNotNull() & F.col("file_day").isNotNull())
        .where(lag_micros > F.lit(min_lag_days * 86_400_000_000))
        .select("_file", "_line", "job_id", "seen_at", F.floor(lag_micros / F.lit(86_400_000_000)).cast("int").alias("lag_days"))
    )


def feed_file_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Postings files listed without feed rows, and feed rows from files not listed."""
    t = TableFolder(spark, tables)
    listed = t.read("feed_files", ["path", "kind"]).where(F.col("kind") == "postings_csv").select("path").distinct()
    rows = t.read("raw_postings", ["_file"]).groupBy(F.col("_file").alias("path")).agg(F.count(F.lit(1)).alias("n_rows"))
    no_rows = listed.join(rows, "path", "left_anti").select("path", F.lit("no_rows").alias("issue"), F.lit(0).cast("bigint").alias("n_rows"))
    unlisted = rows.join(listed, "path", "left_anti").select("path", F.lit("unlisted").alias("issue"), "n_rows")
    return no_rows.unionByName(unlisted)


def list_changed_feed_files(
    spark: SparkSession,
    tables: str,
    prefix: str = "landing/postings/",
    suffix: str = ".csv",
    since: str = "2026-09-01 00:00:00",
) -> DataFrame:
    """Listed postings CSV files (case-sensitive prefix and suffix, non-empty) changed after ``since``."""
    files = TableFolder(spark, tables).read("feed_files", ["path", "size_bytes", "modified_at"])
    return files.where(
        F.col("path").startswith(prefix)
        & F.col("path").endswith(suffix)
        & (F.col("size_bytes") > 0)
        & (F.col("modified_at") > F.to_timestamp_ntz(F.lit(since)))
    )
