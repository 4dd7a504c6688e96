"""What became of each feed record: its fate in a full load, and quarantined rows that a later record completes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import NA_WORDS, strip_ws
from starloom.plans.feed import ORDER_COLUMNS, validate_feed
from starloom.sources.tables import TableFolder


def record_fates(raw: DataFrame, store: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per feed record with the first ``fate`` that applies.

    'quarantined'; 'no_id' (the id is an NA word once stripped); 'loaded' (the
    fact table holds the id); 'store_wins' (a store document has it); 'new'
    (the first record by file and line with its id); 'repeat', with the file
    and line of the new record that stands for it.
    """
    known = fact.select("job_id", F.lit(1).alias("_loaded"), F.lit(0).alias("_stored")).unionByName(
        store.select(strip_ws("_id").alias("job_id"), F.lit(0).alias("_loaded"), F.lit(1).alias("_stored"))
    )
    known = known.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.max("_loaded").alias("_loaded"), F.max("_stored").alias("_stored"))
    early = (
        F.when(F.col("quarantined"), "quarantined")
        .when(F.col("job_id").isin(list(NA_WORDS)), "no_id")
        .when(F.col("_loaded") == 1, "loaded")
        .when(F.col("_stored") == 1, "store_wins")
    )
    settled = validate_feed(raw).select(*ORDER_COLUMNS, "job_id", "quarantined").join(known, "job_id", "left")
    settled = settled.select(*ORDER_COLUMNS, "job_id", early.alias("_early"))
    first = settled.where(F.col("_early").isNull()).groupBy("job_id").agg(F.min(F.struct(*ORDER_COLUMNS)).alias("_new"))
    is_new = F.struct(*ORDER_COLUMNS) == F.col("_new")
    fate = F.coalesce("_early", F.when(is_new, "new").otherwise("repeat"))
    out = settled.join(first, "job_id", "left").withColumn("fate", fate)
    kept = F.when(F.col("fate") == "repeat", F.col("_new"))
    return out.select(*ORDER_COLUMNS, "job_id", "fate", kept["_file"].alias("kept_file"), kept["_line"].alias("kept_line"))


def recovered_exceptions(raw: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Quarantined rows for whose posting id a later feed record passes validation, with the first such record.

    Rows of the exception log (source 'log') precede the whole feed; within
    the feed (source 'feed'), later means a greater file and line.
    """
    records = validate_feed(raw).select(*ORDER_COLUMNS, *S.REQUIRED_COLUMNS, "quarantined").where(F.col("job_id").isNotNull())
    position = F.struct(*ORDER_COLUMNS)
    valid = records.where(~F.col("quarantined")).groupBy("job_id").agg(F.min(position).alias("by"))
    log = exceptions.select(
        F.lit("log").alias("source"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("bigint").alias("_line"), *S.REQUIRED_COLUMNS
    ).join(valid, "job_id")
    # Read backwards, the last valid record so far is the next one.
    backwards = Window.partitionBy("job_id").orderBy(F.desc("_file"), F.desc("_line"))
    following = F.last(F.when(~F.col("quarantined"), position), ignorenulls=True).over(backwards)
    incomplete = records.where("quarantined").select("job_id").distinct()
    feed = records.join(incomplete, "job_id", "left_semi").withColumn("by", following).where("quarantined and by is not null")
    feed = feed.select(F.lit("feed").alias("source"), *ORDER_COLUMNS, *S.REQUIRED_COLUMNS, "by")
    return log.unionByName(feed).select(
        "source", *ORDER_COLUMNS, "job_id", "company_name", "title", "via", "location",
        F.col("by._file").alias("by_file"), F.col("by._line").alias("by_line"),
    )


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def feed_record_fates(spark: SparkSession, tables: str) -> DataFrame:
    """The fate of every feed record in a full load."""
    t = TableFolder(spark, tables)
    return record_fates(t.raw_postings, t.read("posting_store", ["_id"]), t.read("fact_job", ["job_id"]))


def exception_recovery(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined rows, logged or in the feed, that a later feed record completes."""
    t = TableFolder(spark, tables)
    return recovered_exceptions(t.raw_postings, t.posting_exceptions)
