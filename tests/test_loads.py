"""Loads that write: idempotent reruns, recovery, empty increments, snapshots and round trips."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from starloom import schemas as S
from starloom.plans import load, store
from starloom.plans.load import append_new_members, feed_increment_from, load_star, materialise_increment, seed_from_tables
from starloom.session import work_area
from starloom.sources.jsonio import JSON_OPTIONS
from starloom.sources.split import SplitTable
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse


def test_append_then_rerun_appends_nothing(spark, sf001):
    out = {r.table_name: r.rows_appended for r in load.rerun_appends_nothing(spark, sf001).collect()}
    assert out == {t: 0 for t in ("fact_job", "dim_company", "dim_via", "dim_city", "dim_state", "posting_exceptions")}


def test_stopped_load_rerun_equals_clean_load(spark, sf001):
    raw = TableFolder(spark, sf001).raw_postings
    clean_wh = seed_from_tables(spark, sf001)
    load_star(clean_wh, feed_increment_from(clean_wh, raw))
    wh = seed_from_tables(spark, sf001)
    stopped = materialise_increment(wh, feed_increment_from(wh, raw), "stopped")
    append_new_members(wh, stopped.members, "stopped")
    load_star(wh, feed_increment_from(wh, raw), "rerun")
    assert spark_rows(wh.table("fact_job")) == spark_rows(clean_wh.table("fact_job"))
    for d in S.DIMENSIONS:
        assert spark_rows(wh.table(d)) == spark_rows(clean_wh.table(d))


def test_no_new_postings_writes_nothing(spark, sf001):
    wh = seed_from_tables(spark, sf001)
    raw = TableFolder(spark, sf001).raw_postings
    load_star(wh, feed_increment_from(wh, raw))
    versions = {t: wh.table(t).inputFiles() for t in ("fact_job",) + tuple(S.DIMENSIONS)}
    assert load_star(wh, feed_increment_from(wh, raw)) == {t: 0 for t in versions}
    assert versions == {t: wh.table(t).inputFiles() for t in versions}


def test_staging_refresh_replaces_contents(spark, sf001):
    got = load.refresh_staging_table(spark, sf001)
    valid = spark.read.parquet(f"{sf001}/raw_postings.parquet")
    from starloom.plans.feed import valid_feed_rows

    assert spark_rows(got) == spark_rows(valid_feed_rows(valid).select(*S.STAGED_COLUMNS))


def test_compact_exception_log_keeps_one_copy_each(spark, sf001):
    wh = seed_from_tables(spark, sf001)
    before = wh.table("posting_exceptions")
    copies = load.compact_exceptions(wh)
    after = wh.table("posting_exceptions")
    assert after.count() == before.distinct().count() == copies.count()
    assert copies.agg(F.sum("n_copies")).first()[0] == before.count()


def test_landed_responses_read_back_equal(spark, odd):
    back_ids = store.land_api_responses(spark, odd)
    src = TableFolder(spark, odd).api_responses
    non_empty = src.where(F.size("jobs_results") > 0)
    assert back_ids.count() == non_empty.count()


def test_replace_works_after_a_failed_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create("t", spark.range(3))
    with pytest.raises(Exception):
        wh.replace("t", spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    assert wh.table("t").count() == 3
    wh.replace("t", spark.range(7))
    assert wh.table("t").count() == 7


def test_store_batches_fold_into_whatever_version_is_latest(spark, sf001):
    t, wh = TableFolder(spark, sf001), Warehouse(spark, work_area(spark, "batches"))
    responses = t.api_responses.orderBy("fetched_at", "response_id").limit(10)
    lines = responses.select(F.to_json(F.struct(*responses.columns), JSON_OPTIONS).alias("value"))
    split = SplitTable.create(wh, store.STORE, t.posting_store, "_id", 4)
    split.update(split.rows(), lambda old: old)  # another job's version comes between
    for stream in ("one", "one", "two"):  # a replay, then a new stream that starts at 0 again
        store.fold_lines(split, lines, responses.schema, stream, 0)
    assert spark_rows(split.rows()) == spark_rows(store.upsert_responses(t.posting_store, responses))
