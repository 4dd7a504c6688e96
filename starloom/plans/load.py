"""Loads that write: append the star increment, refresh staging, log exceptions, fold the store, the daily load.

Write order makes every load safe to stop and rerun:

* the increment is materialised under the warehouse before the first write, so
  appends never re-read tables they change;
* dimension members are appended before facts, and only members the dimension
  does not hold yet, so a rerun after a stop adds nothing twice;
* facts are appended last, and only job ids the fact table does not hold yet;
* nothing is written to the star when no posting is new;
* exceptions are appended as a multiset difference against the log.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.operators.quality import conform_cells
from starloom.plans.audits import exception_copies
from starloom.plans.feed import ORDER_COLUMNS, exception_text, new_exceptions, require_feed_columns, validate_feed
from starloom.plans.staging import STAGE_ORDER, STAGE_OUTPUT, clean, stage, stage_rows
from starloom.plans.star import StarIncrement, build_increment, new_rows
from starloom.plans.textfeed import row_problems, type_rows
from starloom.plans.store import upsert_responses
from starloom.session import work_area
from starloom.sources.jsonio import land_responses, read_landed_responses
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse, seed_warehouse

STAR_TABLES = ("fact_job",) + tuple(S.DIMENSIONS)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField(c, {"timestamp": T.TimestampNTZType(), "salary": T.DoubleType()}.get(c, T.StringType()))
        for c in S.STAGED_COLUMNS
    ]
)


def _new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def append_new_members(wh: Warehouse, members: Mapping[str, DataFrame], run: str) -> dict[str, int]:
    """Append members each dimension does not hold yet (null-safe on the value); rows appended per table."""
    appended = {}
    for table, (value_col, _key) in S.DIMENSIONS.items():
        stored = wh.table(table, [value_col]).select(F.col(value_col).alias("_v")).distinct()
        m = members[table]
        todo = m.join(stored, m["value"].eqNullSafe(stored["_v"]), "left_anti").select(
            "id", F.col("value").alias(value_col)
        )
        todo = wh.write_intermediate(f"{run}/append_{table}", todo)
        n = todo.count()
        if n:
            wh.append(table, todo)
        appended[table] = n
    return appended


def append_new_facts(wh: Warehouse, facts: DataFrame, run: str) -> int:
    """Append fact rows whose job_id the fact table does not hold yet; rows appended."""
    loaded = wh.table("fact_job", ["job_id"]).where(F.col("job_id").isNotNull())
    todo = wh.write_intermediate(f"{run}/append_fact_job", facts.join(loaded, "job_id", "left_anti"))
    n = todo.count()
    if n:
        wh.append("fact_job", todo)
    return n


def materialise_increment(wh: Warehouse, inc: StarIncrement, run: str) -> StarIncrement:
    """Write the increment under the warehouse and continue from the written copy."""
    facts = wh.write_intermediate(f"{run}/facts", inc.facts)
    members = {t: wh.write_intermediate(f"{run}/members_{t}", m) for t, m in inc.members.items()}
    return StarIncrement(facts, members)


def load_star(wh: Warehouse, inc: StarIncrement, run: str | None = None) -> dict[str, int]:
    """Append an increment: materialise, dimensions first, facts last; nothing if no fact is new."""
    run = run or _new_run_id()
    inc = materialise_increment(wh, inc, run)
    if inc.facts.isEmpty():
        return {t: 0 for t in STAR_TABLES}
    appended = append_new_members(wh, inc.members, run)
    appended["fact_job"] = append_new_facts(wh, inc.facts, run)
    return appended


def increment_of(wh: Warehouse, staged: DataFrame, run: str, order: Sequence[str] = ORDER_COLUMNS) -> StarIncrement:
    """The increment of staged rows. The new rows are written once, and facts and members all come from that copy."""
    fresh = wh.write_intermediate(f"{run}/fresh", new_rows(staged, wh.table("fact_job", ["job_id"])))
    return build_increment(fresh, {t: wh.table(t) for t in S.DIMENSIONS}, order)


def counted_increment(wh: Warehouse, raw: DataFrame, run: str) -> tuple[StarIncrement, dict[str, int]]:
    """The feed's increment, its facts written, and the rows at each stage on the way, counted while they are written.

    Stages: ``raw``, ``quarantined``, ``valid``, ``distinct`` (cleaned rows),
    ``not_loaded`` (those the fact table lacks) and ``fact``.
    """
    quarantined = F.col("quarantined")
    validated, counts = wh.write_counted(f"{run}/validated", validate_feed(raw), raw=F.lit(True), quarantined=quarantined, valid=~quarantined)
    cleaned = clean(stage_rows(None, validated.where(~quarantined).drop("quarantined")))
    loaded = wh.table("fact_job", ["job_id"]).distinct().withColumn("_loaded", F.lit(True))
    is_new = F.col("_loaded").isNull() & F.col("job_id").isNotNull()
    marked, more = wh.write_counted(f"{run}/distinct", cleaned.join(loaded, "job_id", "left"), distinct=F.lit(True), not_loaded=is_new)
    inc = build_increment(marked.where(is_new).drop("_loaded"), {t: wh.table(t) for t in S.DIMENSIONS})
    facts, last = wh.write_counted(f"{run}/facts", inc.facts, fact=F.lit(True))
    return StarIncrement(facts, inc.members), counts | more | last


def feed_increment_from(wh: Warehouse, raw: DataFrame) -> StarIncrement:
    """The increment the feed adds to the star as the warehouse holds it now."""
    return increment_of(wh, stage(None, raw), _new_run_id())


def append_exceptions(wh: Warehouse, quarantined_text: DataFrame, run: str) -> int:
    """Append quarantined rows the log does not already hold (multiset difference); rows appended."""
    stored = wh.table("posting_exceptions", list(S.EXCEPTION_COLUMNS))
    todo = wh.write_intermediate(f"{run}/append_exceptions", quarantined_text.exceptAll(stored))
    n = todo.count()
    if n:
        wh.append("posting_exceptions", todo)
    return n


def refresh_staging(wh: Warehouse, valid_rows: DataFrame) -> str:
    """Replace the staging table with ``valid_rows`` as a new snapshot, columns matched by name."""
    if not wh.exists("staging_table"):
        raise LookupError("staging_table does not exist")
    return wh.replace("staging_table", valid_rows.select(*S.STAGED_COLUMNS))


def compact_exceptions(wh: Warehouse) -> DataFrame:
    """Replace the exception log with one copy of each distinct row; returns the copy counts."""
    copies = exception_copies(wh.table("posting_exceptions"))
    wh.replace("posting_exceptions", copies.select(*S.EXCEPTION_COLUMNS))
    return copies


def feed_load(wh: Warehouse, raw: DataFrame, run: str | None = None) -> dict[str, int]:
    """Validate the feed, log new exceptions, refresh staging and append the feed's star increment."""
    run = run or _new_run_id()
    require_feed_columns(raw)
    validated = wh.write_intermediate(f"{run}/validated", validate_feed(raw))
    quarantined = validated.where(F.col("quarantined")).drop("quarantined")
    valid = validated.where(~F.col("quarantined")).drop("quarantined")
    appended = {"posting_exceptions": append_exceptions(wh, exception_text(quarantined), run)}
    if wh.exists("staging_table"):
        refresh_staging(wh, valid)
    inc = increment_of(wh, stage_rows(None, valid), run)
    appended.update(load_star(wh, inc, run))
    return appended


def daily_load(wh: Warehouse, raw: DataFrame, responses: DataFrame, landing: str, run: str | None = None) -> DataFrame:
    """One full load of both sources into every table; returns rows appended or written per table.

    1. Validate the feed; append new exceptions; replace the staging table.
    2. Land non-empty search responses as JSON; fold them into the store as a new snapshot.
    3. Stage the store with the valid feed rows (store rows first) and persist the staged set.
    4. Clean, compute the increment against the star, append members, then facts.
    """
    spark = wh.spark
    run = run or _new_run_id()
    require_feed_columns(raw)
    validated = wh.write_intermediate(f"{run}/validated", validate_feed(raw))
    quarantined = validated.where(F.col("quarantined")).drop("quarantined")
    valid = validated.where(~F.col("quarantined")).drop("quarantined")
    written = {"posting_exceptions": append_exceptions(wh, exception_text(quarantined), run)}
    refresh_staging(wh, valid)
    written["staging_table"] = wh.table("staging_table").count()

    land_responses(responses, landing)
    landed = read_landed_responses(spark, landing, responses.schema)
    new_store = upsert_responses(wh.table("posting_store"), landed)
    wh.replace("posting_store", new_store)
    written["posting_store"] = wh.table("posting_store").count()

    staged = wh.write_intermediate(f"{run}/staged", stage_rows(wh.table("posting_store"), valid))
    inc = increment_of(wh, staged, run, STAGE_ORDER)
    written.update(load_star(wh, inc, run))
    rows = [(name, int(n)) for name, n in written.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def load_text_rows(wh: Warehouse, text: DataFrame, run: str | None = None) -> DataFrame:
    """Load feed rows that are all text: good rows replace the staging table, the others go to the exception log as text.

    Returns every row typed, with ``problems``: the columns that kept it from
    loading, joined by commas, or null.
    """
    run = run or _new_run_id()
    conformed = wh.write_intermediate(f"{run}/text", conform_cells(text, S.STAGED_COLUMNS))
    typed = type_rows(conformed)
    refresh_staging(wh, typed.where(F.col("problems").isNull()))
    append_exceptions(wh, conformed.where(row_problems().isNotNull()).select(*S.EXCEPTION_COLUMNS), run)
    return typed


# ---------------------------------------------------------------------------
# Queries over the folder of input tables; each loads into a fresh warehouse
# seeded from the tables, under the session's work area.
# ---------------------------------------------------------------------------

WAREHOUSE_TABLES = ("fact_job", "dim_company", "dim_via", "dim_city", "dim_state", "posting_exceptions", "posting_store")


def seed_from_tables(spark: SparkSession, tables: str, root: str | None = None, names: Sequence[str] = WAREHOUSE_TABLES) -> Warehouse:
    """A new warehouse under the work area holding the stored tables ``names``, plus an empty staging table."""
    t = TableFolder(spark, tables)
    root = root or work_area(spark, "warehouse")
    seeded = {name: t.read(name) for name in names}
    seeded["staging_table"] = spark.createDataFrame([], STAGING_SCHEMA)
    return seed_warehouse(spark, root, seeded)


def append_star_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after appending the feed's increment (members first, facts last)."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    load_star(wh, feed_increment_from(wh, t.raw_postings))
    return wh.table("fact_job").select(*S.FACT_COLUMNS)


def refresh_staging_table(spark: SparkSession, tables: str) -> DataFrame:
    """The staging table's contents after it is replaced with this run's valid feed rows."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=())
    validated = validate_feed(t.raw_postings)
    refresh_staging(wh, validated.where(~F.col("quarantined")))
    return wh.table("staging_table").select(*S.STAGED_COLUMNS)


def daily_star_load(spark: SparkSession, tables: str) -> DataFrame:
    """One full daily load of feed and search responses into a fresh warehouse; rows written per table."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables)
    landing = f"{wh.root}/_landing/api"
    return daily_load(wh, t.raw_postings, t.api_responses, landing)


def rerun_appends_nothing(spark: SparkSession, tables: str) -> DataFrame:
    """Rows the second of two identical feed loads appends to each star and exception table."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=(*STAR_TABLES, "posting_exceptions"))
    feed_load(wh, t.raw_postings)
    second = feed_load(wh, t.raw_postings)
    order = ("fact_job", "dim_company", "dim_via", "dim_city", "dim_state", "posting_exceptions")
    rows = [(name, int(second.get(name, 0))) for name in order]
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint")


def compact_exception_table(spark: SparkSession, tables: str) -> DataFrame:
    """Compact a copy of the exception log; returns the distinct rows with their copy counts."""
    wh = seed_from_tables(spark, tables, names=("posting_exceptions",))
    copies = wh.write_intermediate("compact/copies", exception_copies(wh.table("posting_exceptions")))
    wh.replace("posting_exceptions", copies.select(*S.EXCEPTION_COLUMNS))
    return copies


def audited_stage_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Stage counts of a feed load, appended with the run time to the warehouse's audit table."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    _, counts = counted_increment(wh, t.raw_postings, _new_run_id())
    columns = {"raw": len(t.raw_postings.columns), "quarantined": len(S.STAGED_COLUMNS), "valid": len(S.STAGED_COLUMNS), "fact": len(S.FACT_COLUMNS)}
    rows = [(stage_name, n, columns.get(stage_name, len(S.CLEANED_COLUMNS))) for stage_name, n in counts.items()]
    stamped = spark.createDataFrame(rows, "stage string, n_rows bigint, n_cols int").withColumn("run_at", F.localtimestamp())
    if wh.exists("load_audit"):
        wh.append("load_audit", stamped)
    else:
        wh.create("load_audit", stamped)
    return wh.table("load_audit").select("stage", "n_rows", "n_cols")


def recorded_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed record with its ``quarantined`` flag, after valid rows replace staging and the others are logged."""
    wh = seed_from_tables(spark, tables, names=("posting_exceptions",))
    validated = wh.write_intermediate("validation/rows", validate_feed(TableFolder(spark, tables).raw_postings))
    append_exceptions(wh, exception_text(validated.where("quarantined")), "validation")
    refresh_staging(wh, validated.where("not quarantined"))
    return validated.select(*ORDER_COLUMNS, *S.STAGED_COLUMNS, "quarantined")


def logged_exceptions(spark: SparkSession, tables: str) -> DataFrame:
    """The quarantined feed rows that the exception log lacked, after they are appended to it."""
    wh = seed_from_tables(spark, tables, names=("posting_exceptions",))
    todo = new_exceptions(TableFolder(spark, tables).raw_postings, wh.table("posting_exceptions"))
    todo = wh.write_intermediate("exceptions/new", todo)
    wh.append("posting_exceptions", todo)
    return todo


def upserted_store(spark: SparkSession, tables: str) -> DataFrame:
    """The posting store's new snapshot, after the search responses are landed and folded in."""
    wh = seed_from_tables(spark, tables, names=("posting_store",))
    responses, landing = TableFolder(spark, tables).api_responses, f"{wh.root}/_landing/api"
    land_responses(responses, landing)
    wh.replace("posting_store", upsert_responses(wh.table("posting_store"), read_landed_responses(spark, landing, responses.schema)))
    return wh.table("posting_store").select(*S.STORE_COLUMNS)


def persisted_stage(spark: SparkSession, tables: str) -> DataFrame:
    """Store documents and valid feed rows in one staged set, read back from the written copy."""
    t = TableFolder(spark, tables)
    wh = Warehouse(spark, work_area(spark, "warehouse"))
    return wh.write_intermediate("stage/rows", stage(t.posting_store, t.raw_postings).select(*STAGE_OUTPUT))


def _appended(spark: SparkSession, tables: str, with_store: bool) -> StarIncrement:
    """The increment, after its members and then its facts are appended to the star."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    staged, order = (stage(t.posting_store, t.raw_postings), STAGE_ORDER) if with_store else (stage(None, t.raw_postings), ORDER_COLUMNS)
    inc = materialise_increment(wh, increment_of(wh, staged, "increment", order), "increment")
    append_new_members(wh, inc.members, "append")
    append_new_facts(wh, inc.facts, "append")
    return inc


def appended_members(spark: SparkSession, tables: str) -> DataFrame:
    """The dimension members the feed adds, after they are appended."""
    return _appended(spark, tables, with_store=False).members_long()


def appended_feed_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact rows the feed adds, after members and facts are appended."""
    return _appended(spark, tables, with_store=False).facts


def appended_full_facts(spark: SparkSession, tables: str) -> DataFrame:
    """The fact rows that store and feed add together, after members and facts are appended."""
    return _appended(spark, tables, with_store=True).facts
