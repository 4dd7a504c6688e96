"""The job market over time: when postings were first and last seen, and how many were open on each day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import null_na_words, strip_ws
from starloom.sources.tables import TableFolder


def open_per_day(sightings: DataFrame) -> DataFrame:
    """``(day, n_open, n_first, n_last)`` from ``(job_id, seen_at)``, for every UTC day with an open posting.

    A posting is open from its first sighting to its last. Postings are reduced
    to two counts for each day before the running total, which then has one
    row for each day.
    """
    spans = sightings.groupBy("job_id").agg(F.to_date(F.min("seen_at")).alias("first"), F.to_date(F.max("seen_at")).alias("last"))

    def event(day: str) -> Column:
        marks = [F.lit(int(day == side)).alias(f"is_{side}") for side in ("first", "last")]
        return F.struct(F.col(day).alias("day"), *marks)

    events = spans.select(F.explode(F.array(event("first"), event("last"))).alias("_e")).select("_e.*")
    days = events.groupBy("day").agg(F.sum("is_first").alias("n_first"), F.sum("is_last").alias("n_last"))
    in_order = Window.orderBy("day")
    days = days.withColumns({"_left": F.sum(F.col("n_first") - F.col("n_last")).over(in_order), "_next": F.lead("day").over(in_order)})
    # Days up to the next event keep the postings that are left, if any.
    quiet = days.where("_left > 0 and _next > date_add(day, 1)")
    quiet = quiet.select(F.explode(F.sequence(F.date_add("day", 1), F.date_sub("_next", 1))).alias("day"), F.col("_left").alias("n_open"))
    busy = days.select("day", (F.col("_left") + F.col("n_last")).alias("n_open"), "n_first", "n_last")
    none = F.lit(0).cast("bigint")
    return busy.unionByName(quiet.withColumns({"n_first": none, "n_last": none}))


def open_postings_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Open, first seen and last seen postings per day, from feed, search results, store and fact table together."""
    t = TableFolder(spark, tables)
    results = t.api_responses.select(F.explode("jobs_results.job_id").alias("job_id"), F.col("fetched_at").alias("seen_at"))
    sources = [
        t.raw_postings.select("job_id", "seen_at"),
        t.read("fact_job").select("job_id", F.col("timestamp").alias("seen_at")),
        t.posting_store.select(F.col("_id").alias("job_id"), F.col("timestamp").alias("seen_at")),
        results,
    ]
    seen = reduce(DataFrame.unionByName, sources).select(null_na_words(strip_ws("job_id")).alias("job_id"), "seen_at")
    return open_per_day(seen.dropna())
