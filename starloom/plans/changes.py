"""Star loads that take from the posting store only what changed since the last one.

Each load notes the version of the store it has read. The next one compares that
version with the current one, which reads only the parts of the store that an
update rewrote in between, and stages the documents that differ. A load that
stops half-way notes nothing and can be run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.plans.load import STAR_TABLES, append_new_facts, append_new_members, increment_of, materialise_increment, seed_from_tables
from starloom.plans.staging import STAGE_ORDER, stage_documents, stage_rows
from starloom.plans.feed import valid_feed_rows
from starloom.plans.store import STORE, fold_lines
from starloom.sources.jsonio import land_responses, read_lines
from starloom.sources.split import SplitTable
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse

LOADS = "store_loads"


def changed_documents(wh: Warehouse, store: SplitTable) -> DataFrame:
    """Documents that are new or differ since the last noted load; a new timestamp alone is no difference."""
    last = wh.table(LOADS).agg(F.max("store_version")).first()[0] if wh.exists(LOADS) else None
    return store.rows() if last is None else store.changed_since(last, ignore=["timestamp"])


def load_changes(wh: Warehouse, store: SplitTable, feed: DataFrame | None = None) -> DataFrame:
    """Load the changed documents, and the raw feed if one is given, into the star; returns the facts appended.

    Members are appended before facts, and the store's version is noted last.
    """
    run, version = f"changes-{uuid.uuid4().hex[:12]}", store.version()
    documents = changed_documents(wh, store).select(*S.STORE_COLUMNS)
    staged = stage_documents(documents) if feed is None else stage_rows(documents, valid_feed_rows(feed))
    inc = materialise_increment(wh, increment_of(wh, staged, run, STAGE_ORDER), run)
    if not inc.facts.isEmpty():
        append_new_members(wh, inc.members, run)
        append_new_facts(wh, inc.facts, run)
    note = wh.spark.createDataFrame([(version,)], "store_version long")
    if wh.exists(LOADS):
        wh.append(LOADS, note)
    else:
        wh.create(LOADS, note)
    return inc.facts


def second_day_load(spark: SparkSession, tables: str) -> DataFrame:
    """The facts that a second load appends after new search results changed the store, the feed being the same."""
    t = TableFolder(spark, tables)
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    store = SplitTable.create(wh, STORE, t.posting_store.select(*S.STORE_COLUMNS), "_id")
    load_changes(wh, store, t.raw_postings)
    responses, landing = t.api_responses, f"{wh.root}/_landing/api"
    land_responses(responses, landing)
    fold_lines(store, read_lines(spark, landing), responses.schema, "search")
    return load_changes(wh, store)
