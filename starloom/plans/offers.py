"""Facts that postings give only as free text: when they first went up, and what they pay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import NA_WORDS, map_values, strip_ws
from starloom.plans.store import response_elements, upsert_responses
from starloom.sources.tables import TableFolder

# '3 days ago', '30+ days ago', '1 hour ago': the number, an optional plus, the unit.
_AGE = r"(?i)\A([0-9]{1,5})(\+?) (minute|hour|day)s? ago\z"

# '22–30 an hour', '$100K–$130K a year', '1,200.50 a week': one or two amounts and a period.
_AMOUNT = r"\$?([0-9](?:[0-9,]*[0-9])?(?:\.[0-9]+)?k?)"
_PAY = rf"(?i)\A{_AMOUNT}(?: *[-–] *{_AMOUNT})? (a year|an hour|a month|a week|a day)\z"


def first_posted(records: DataFrame) -> DataFrame:
    """``(job_id, first_posted, or_earlier)`` from ``records`` of ``job_id``, a relative ``posted_at`` text and its time ``at``.

    ``or_earlier`` says that a text giving the earliest time had a plus, as in
    '30+ days ago'. Records without an id, a time or a readable text are skipped.
    """
    text = strip_ws("posted_at")
    number, unit = F.regexp_extract(text, _AGE, 1).try_cast("int"), F.lower(F.regexp_extract(text, _AGE, 3))
    age = F.make_dt_interval(*[F.when(unit == u, number).otherwise(0) for u in ("day", "hour", "minute")])
    timed = records.where(text.rlike(_AGE) & F.col("at").isNotNull()).select(
        strip_ws("job_id").alias("job_id"), (F.col("at") - age).alias("time"), (F.regexp_extract(text, _AGE, 2) == "").alias("exact")
    )
    first = timed.where(~F.col("job_id").isin(list(NA_WORDS))).groupBy("job_id").agg(F.min(F.struct("time", "exact")).alias("first"))
    return first.select("job_id", F.col("first.time").alias("first_posted"), (~F.col("first.exact")).alias("or_earlier"))


def amount(text: Column) -> Column:
    """The number in '1,200.50' or '100K'."""
    plain = F.replace(F.lower(text), F.lit(","), F.lit(""))
    return F.replace(plain, F.lit("k"), F.lit("e3")).try_cast("double")


def pay_ranges(store: DataFrame) -> DataFrame:
    """``(_id, pay_text, low, high, salary_type)`` of the documents that say what they pay.

    The detected pay text counts first, then the first extension that is one.
    """

    def is_pay(text: Column) -> Column:
        return strip_ws(text).rlike(_PAY)

    detected = F.col("detected_extensions.salary")
    pay = F.coalesce(F.when(is_pay(detected), detected), F.get(F.filter("extensions", is_pay), 0))
    found = store.select("_id", pay.alias("pay_text")).where(F.col("pay_text").isNotNull())
    text = strip_ws("pay_text")
    low, high = amount(F.regexp_extract(text, _PAY, 1)), amount(F.regexp_extract(text, _PAY, 2))
    period = map_values(F.lower(F.regexp_extract(text, _PAY, 3)), S.SALARY_PERIODS)
    return found.select("_id", "pay_text", low.alias("low"), F.coalesce(high, low).alias("high"), period.alias("salary_type"))


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def first_posted_times(spark: SparkSession, tables: str) -> DataFrame:
    """When each posting first went up, over the feed, the search results, the store and the loaded facts."""
    t = TableFolder(spark, tables)
    detected = F.col("detected_extensions.posted_at").alias("posted_at")
    sources = [
        t.raw_postings.select("job_id", "posted_at", F.col("seen_at").alias("at")),
        response_elements(t.api_responses).select("job_id", detected, F.col("fetched_at").alias("at")),
        t.posting_store.select(F.col("_id").alias("job_id"), detected, F.col("timestamp").alias("at")),
        t.fact_job.select("job_id", "posted_at", F.col("timestamp").alias("at")),
    ]
    return first_posted(reduce(DataFrame.unionByName, sources))


def posting_pay_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Advertised pay of the stored postings, search results folded in."""
    t = TableFolder(spark, tables)
    return pay_ranges(upsert_responses(t.posting_store, t.api_responses))
