"""Jobs that correct facts already loaded: mend their broken keys, bring them up to date with the store.

Both find what changes first and write it down, append the dimension members
that the changes need, and replace the fact table last. A stopped job can be
run again, and a second run changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import null_na_words, strip_ws
from starloom.operators.dimensions import attach_key, new_members
from starloom.operators.quality import null_words
from starloom.plans.load import STAR_TABLES, append_new_members, seed_from_tables
from starloom.plans.staging import clean, first_staged_per_job, normalise, stage, staged_store_rows
from starloom.plans.store import upsert_responses
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse

KEYS = tuple(key for _value, key in S.DIMENSIONS.values())

# Dimension value -> the staged column that it comes from.
VALUE_SOURCES = {"company_name": "company_name", "via": "via", "city": "location", "state": "location"}

# Fact text that a newer search result replaces.
REFRESHED_TEXT = ("title", "description", "extensions", "posted_at", "schedule_type")


def mark_broken_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """``fact`` with a flag ``broken_<key>`` for each foreign key that is null or names no member."""
    for table, (_value, key) in S.DIMENSIONS.items():
        ids = dims[table].select(F.col("id").alias(key)).distinct().withColumn(f"broken_{key}", F.lit(False))
        fact = fact.join(ids, key, "left").withColumn(f"broken_{key}", F.coalesce(f"broken_{key}", F.lit(True)))
    return fact


def mend_fact_keys(wh: Warehouse, staged: DataFrame, run: str = "mend_keys") -> None:
    """Give each broken key the member that its posting's first staged row names; keys without such a row stay."""
    fact, dims = wh.table("fact_job"), {d: wh.table(d) for d in S.DIMENSIONS}
    flags = [f"broken_{k}" for k in KEYS]
    broken = mark_broken_keys(fact.select("job_id", *KEYS), dims).groupBy("job_id").agg(*[F.bool_or(f).alias(f) for f in flags])
    broken = wh.write_intermediate(f"{run}/broken", broken.where(" or ".join(flags)))

    # Repeats of a row share its job_id, so only the rows of these postings need cleaning.
    rows = first_staged_per_job(clean(staged.join(broken.select("job_id"), "job_id", "left_semi")))
    rows = wh.write_intermediate(f"{run}/rows", rows.select("job_id", *VALUE_SOURCES).join(broken, "job_id"))
    members, mended = {}, rows
    for table, (value, key) in S.DIMENSIONS.items():
        members[table] = new_members(rows.where(f"broken_{key}"), dims[table], value)
        mended = attach_key(mended, dims[table], value, f"new_{key}")
    mended = wh.write_intermediate(f"{run}/mended", mended.select("job_id", *[f"new_{k}" for k in KEYS]))

    append_new_members(wh, members, run)
    marked = mark_broken_keys(fact, dims).join(mended, "job_id", "left")
    keys = {k: F.when(F.col(f"broken_{k}"), F.coalesce(f"new_{k}", k)).otherwise(F.col(k)) for k in KEYS}
    wh.replace("fact_job", marked.withColumns(keys).select(*S.FACT_COLUMNS))


def newer_documents(store: DataFrame, fact: DataFrame) -> DataFrame:
    """The store documents that are newer than a fact of their posting; of several for one posting, the latest.

    A document belongs to the facts whose job_id is its key without white space
    around it. Only keys and times are shuffled to choose the documents.
    """
    latest = Window.partitionBy("job_id").orderBy(F.desc("timestamp"), "_id")
    chosen = store.select("_id", "timestamp", strip_ws("_id").alias("job_id")).withColumn("_nth", F.row_number().over(latest)).where("_nth = 1")
    loaded = fact.select("job_id", F.col("timestamp").alias("_loaded"))
    older = (chosen["job_id"] == loaded["job_id"]) & (loaded["_loaded"].isNull() | (loaded["_loaded"] < chosen["timestamp"]))
    return store.join(chosen.join(loaded, older, "left_semi").select("_id"), "_id", "left_semi")


def _has_text(column: str) -> Column:
    return null_na_words(strip_ws(column)).isNotNull()


def refresh_facts(wh: Warehouse, store: DataFrame, run: str = "refresh_facts") -> None:
    """Bring loaded facts up to date with newer store documents of the same postings.

    A document's null, blank and NA fields change nothing; pay, skills and the
    work-from-home mark, which documents lack, stay as they are.
    """
    fact, dims = wh.table("fact_job"), {d: wh.table(d) for d in S.DIMENSIONS}
    staged = null_words(staged_store_rows(newer_documents(store, fact)), S.STRING_COLUMNS_STAGED)
    staged = staged.withColumns({f"has_{c}": _has_text(c) for c in set(VALUE_SOURCES.values())})
    docs = wh.write_intermediate(f"{run}/documents", normalise(staged).withColumn("job_id", strip_ws("_id")))

    members, keyed = {}, docs
    for table, (value, key) in S.DIMENSIONS.items():
        members[table] = new_members(docs.where(f"has_{VALUE_SOURCES[value]}"), dims[table], value)
        keyed = attach_key(keyed, dims[table], value, key)
    new = {c: F.when(_has_text(c), F.col(c)) for c in REFRESHED_TEXT}
    new |= {key: F.when(F.col(f"has_{VALUE_SOURCES[value]}"), F.col(key)) for value, key in S.DIMENSIONS.values()}
    changes = keyed.select("job_id", F.col("timestamp").alias("new_timestamp"), *[v.alias(f"new_{c}") for c, v in new.items()])
    changes = wh.write_intermediate(f"{run}/changes", changes)

    append_new_members(wh, members, run)
    newer = F.col("new_timestamp").isNotNull() & (F.col("timestamp").isNull() | (F.col("timestamp") < F.col("new_timestamp")))
    # All new values are worked out from the fact as it was, its timestamp included.
    values = {c: F.when(newer, F.coalesce(f"new_{c}", c)).otherwise(F.col(c)) for c in ("timestamp", *new)}
    wh.replace("fact_job", fact.join(changes, "job_id", "left").withColumns(values).select(*S.FACT_COLUMNS))


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def facts_with_mended_keys(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after keys that name no dimension member are mended from the postings' own rows."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    mend_fact_keys(wh, stage(t.posting_store, t.raw_postings))
    return wh.table("fact_job").select(*S.FACT_COLUMNS)


def refreshed_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after the search responses are folded into the store and newer documents into the facts."""
    wh = seed_from_tables(spark, tables, names=(*STAR_TABLES, "posting_store"))
    wh.replace("posting_store", upsert_responses(wh.table("posting_store"), TableFolder(spark, tables).api_responses))
    refresh_facts(wh, wh.table("posting_store"))
    return wh.table("fact_job").select(*S.FACT_COLUMNS)
