"""Staging and cleaning: combine store documents with valid feed rows, deduplicate, normalise.

Every staged row carries where it came from: ``src`` ('api' for store
documents, 'csv' for feed rows), the store key ``_id`` or the feed position
``_file, _line``. Together they define "first": store rows before feed rows,
store rows by key, feed rows by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.listtext import list_text
from starloom.functions.text import (
    NA_WORDS,
    conform_text,
    map_values,
    null_na_words,
    remove_literal,
    split_location,
    strip_ws,
)
from starloom.operators.dedup import distinct_keep_first, first_per_key
from starloom.operators.documents import flatten_documents
from starloom.operators.quality import null_words
from starloom.plans.feed import ORDER_COLUMNS, valid_feed_rows
from starloom.sources.tables import TableFolder

# Order of staged rows: store rows (rank 0) by key, then feed rows (rank 1) by position.
STAGE_ORDER = ("_src_rank", "_id", "_file", "_line")
LINEAGE_COLUMNS = ("src", "_src_rank", "_id", "_file", "_line")

# NA words lower-casing can produce; they are nulled again after the dimension text is lower-cased.
LOWERED_NA_WORDS = tuple(w for w in NA_WORDS if w and w == w.lower())

LOWERED_COLUMNS = ("company_name", "via", "city", "state")


def staged_store_rows(store: DataFrame) -> DataFrame:
    """Store documents as staged rows (src 'api'), with lineage columns."""
    flat = flatten_documents(store, keep=["_id"])
    return flat.select(
        F.lit("api").alias("src"),
        F.lit(0).alias("_src_rank"),
        "_id",
        F.lit(None).cast("string").alias("_file"),
        F.lit(None).cast("bigint").alias("_line"),
        *[c for c in S.STAGED_COLUMNS if c != "skills"],
        F.lit(None).cast("string").alias("skills"),
    )


def staged_feed_rows(valid: DataFrame) -> DataFrame:
    """Validated feed rows as staged rows (src 'csv'), with lineage columns."""
    return valid.select(
        F.lit("csv").alias("src"),
        F.lit(1).alias("_src_rank"),
        F.lit(None).cast("string").alias("_id"),
        *ORDER_COLUMNS,
        *S.STAGED_COLUMNS,
    )


def stage_rows(store: DataFrame | None, valid: DataFrame) -> DataFrame:
    """Store rows and already validated feed rows in one set; '' and NA words become null in every text cell."""
    feed = staged_feed_rows(valid)
    both = feed if store is None else staged_store_rows(store).unionByName(feed)
    return null_words(both, S.STRING_COLUMNS_STAGED)


def stage_documents(store: DataFrame) -> DataFrame:
    """Store documents alone as staged rows; '' and NA words become null in every text cell."""
    return null_words(staged_store_rows(store), S.STRING_COLUMNS_STAGED)


def stage(store: DataFrame | None, raw: DataFrame) -> DataFrame:
    """Store rows and the valid rows of the raw feed in one staged set."""
    return stage_rows(store, valid_feed_rows(raw))


def clean(staged: DataFrame, order: Sequence[str] = STAGE_ORDER) -> DataFrame:
    """Deduplicate staged rows and normalise the dimension text.

    In order: drop exact repeats over the staged columns keeping the first copy
    by ``order``; delete every 'via' from ``via``; split ``location`` on ', '
    into ``city`` and ``state`` (extra parts dropped, missing ones null); cut
    ``city`` after 'United States'; fill a null city or state with 'anywhere';
    map pay periods; lower-case company, board, city and state; null NA words
    the lower-casing made. ``location`` is dropped; lineage columns are kept.
    """
    return normalise(distinct_keep_first(staged, S.STAGED_COLUMNS, order))


def normalise(df: DataFrame) -> DataFrame:
    """The dimension text of staged rows as the star keys it, row by row (see ``clean``)."""
    lineage = [c for c in df.columns if c not in S.STAGED_COLUMNS]
    city, state = split_location("location")
    df = df.select(
        *lineage,
        *[c for c in S.STAGED_COLUMNS if c not in ("location", "via", "salary_type", "company_name")],
        F.col("company_name"),
        remove_literal("via", "via").alias("via"),
        map_values("salary_type", S.SALARY_PERIODS).alias("salary_type"),
        city.alias("city"),
        state.alias("state"),
    )
    lowered = {c: null_na_words(F.lower(F.col(c)), LOWERED_NA_WORDS).alias(c) for c in LOWERED_COLUMNS}
    return df.select(*lineage, *[lowered.get(c, F.col(c)) for c in S.CLEANED_COLUMNS])


def first_staged_per_job(staged: DataFrame, order: Sequence[str] = STAGE_ORDER) -> DataFrame:
    """One staged row per non-null job_id, the first by ``order``."""
    return first_per_key(staged.where(F.col("job_id").isNotNull()), "job_id", order)


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------

STAGE_OUTPUT = ("src", "_file", "_line") + S.STAGED_COLUMNS


def stage_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Flattened store documents and valid feed rows in one staged set, store rows first."""
    t = TableFolder(spark, tables)
    return stage(t.posting_store, t.raw_postings).select(*STAGE_OUTPUT)


def clean_staged_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid feed rows, deduplicated, with company, board, city and state normalised."""
    staged = stage(None, TableFolder(spark, tables).raw_postings)
    return clean(staged).select(*ORDER_COLUMNS, *S.CLEANED_COLUMNS)


def location_parts(spark: SparkSession, tables: str) -> DataFrame:
    """Each feed record's location (conformed) split into the city and state the star keys."""
    raw = TableFolder(spark, tables).read("raw_postings", ["_file", "_line", "location"])
    loc = raw.select("_file", "_line", conform_text("location").alias("location"))
    city, state = split_location("location")
    return loc.select("_file", "_line", "location", F.lower(city).alias("city"), F.lower(state).alias("state"))


def normalise_via(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct raw board text with the board value the star stores and its row count."""
    raw = TableFolder(spark, tables).read("raw_postings", ["via"])
    counts = raw.groupBy("via").agg(F.count(F.lit(1)).alias("n_rows"))
    conformed = null_na_words(conform_text("via"), [""])
    return counts.select("via", F.lower(remove_literal(conformed, "via")).alias("via_value"), "n_rows")


def flatten_store_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored posting document as flat staged columns (without skills)."""
    return flatten_documents(TableFolder(spark, tables).posting_store)


def extensions_list_text(spark: SparkSession, tables: str) -> DataFrame:
    """Each store document's extensions array rendered as list text."""
    store = TableFolder(spark, tables).read("posting_store", ["_id", "extensions"])
    return store.select("_id", list_text("extensions").alias("extensions_text"))


def first_row_per_job(spark: SparkSession, tables: str) -> DataFrame:
    """The staged row that wins for each posting id: store rows before feed rows."""
    t = TableFolder(spark, tables)
    first = first_staged_per_job(stage(t.posting_store, t.raw_postings))
    return first.select("job_id", "src", "_file", "_line", "title", "salary")


def drop_loaded_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Valid feed rows whose job_id the fact table does not hold yet."""
    t = TableFolder(spark, tables)
    valid = valid_feed_rows(t.raw_postings).select(*ORDER_COLUMNS, "job_id")
    loaded = t.read("fact_job", ["job_id"]).where(F.col("job_id").isNotNull())
    return valid.join(loaded, "job_id", "left_anti").select(*ORDER_COLUMNS, "job_id")


def api_feed_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Postings both in the store and in the valid feed, with the feed values the store row masks."""
    t = TableFolder(spark, tables)
    store_ids = t.read("posting_store", ["_id"]).select(strip_ws("_id").alias("job_id")).distinct()
    feed = valid_feed_rows(t.raw_postings)
    per_id = feed.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_feed_rows"),
        F.bool_or(F.col("salary").isNotNull()).alias("feed_has_salary"),
        F.bool_or(F.col("skills").isNotNull() & (F.col("skills") != "")).alias("feed_has_skills"),
    )
    return per_id.join(store_ids, "job_id", "left_semi").select(
        "job_id", "n_feed_rows", "feed_has_salary", "feed_has_skills"
    )
