"""Corrections of loaded facts, and feeds in several layouts, on small hand-worked tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.keys import uuid5
from starloom.plans.amend import mend_fact_keys, refresh_facts
from starloom.plans.staging import stage_rows
from starloom.sources.warehouse import seed_warehouse

STAGED_DDL = ", ".join(f"{c} {t}" for c, t in S.STAGED_TYPES.items())
FACT_DDL = ", ".join(f"{c} {S.STAGED_TYPES.get(c, 'string')}" for c in S.FACT_COLUMNS)
STORE_DDL = (
    "_id string, title string, company_name string, location string, via string, description string, extensions array<string>, "
    "detected_extensions struct<posted_at string, schedule_type string, work_from_home boolean, salary string>, thumbnail string, timestamp timestamp_ntz"
)
EARLY, LATE = dt.datetime(2026, 7, 1), dt.datetime(2026, 8, 1)


def rows_of(spark, ddl, rows):
    names = [part.split()[0] for part in ddl.split(", ")] if "<" not in ddl else list(S.STORE_COLUMNS)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def warehouse(spark, folder, facts):
    dims = {
        "dim_company": [("c2", "acme"), ("c1", "acme"), ("c0", None)],
        "dim_via": [("v1", " jobbly")],
        "dim_city": [("t1", "austin")],
        "dim_state": [("s1", "tx")],
    }
    tables = {d: spark.createDataFrame(dims[d], f"id string, {value} string") for d, (value, _key) in S.DIMENSIONS.items()}
    return seed_warehouse(spark, str(folder), tables | {"fact_job": rows_of(spark, FACT_DDL, facts)})


def facts_by_job(wh):
    return {r.job_id: r for r in wh.table("fact_job").collect()}


def key_of(spark, value):
    return spark.range(1).select(uuid5(F.lit(value))).first()[0]


def test_broken_keys_take_the_member_of_the_postings_first_row(spark, tmp_path):
    sound = {"company_id": "c2", "via_id": "v1", "city_id": "t1", "state_id": "s1", "title": "t"}
    wh = warehouse(spark, tmp_path, [
        sound | {"job_id": "sound"},
        sound | {"job_id": "gone", "company_id": "no such id", "via_id": None},
        sound | {"job_id": "new city", "city_id": None},
        sound | {"job_id": "no row", "state_id": "no such id"},
    ])
    row = {"title": "other", "company_name": "ACME", "via": "via Jobbly", "location": "Austin, TX"}
    feed = [
        row | {"job_id": "sound", "company_name": "Else"},
        row | {"job_id": "gone"},
        row | {"job_id": "gone", "company_name": "Later"},
        row | {"job_id": "new city", "location": "Waco, TX", "company_name": "Unused"},
    ]
    valid = rows_of(spark, f"_file string, _line bigint, {STAGED_DDL}", [r | {"_file": "f", "_line": i} for i, r in enumerate(feed)])
    for run in ("first", "second"):
        mend_fact_keys(wh, stage_rows(None, valid), run)
        got = facts_by_job(wh)
        assert got["sound"].company_id == "c2"
        assert (got["gone"].company_id, got["gone"].via_id, got["gone"].title) == ("c1", "v1", "t")
        assert got["new city"].city_id == key_of(spark, "waco")
        assert got["no row"].state_id == "no such id"
        assert sorted(r.city for r in wh.table("dim_city").collect()) == ["austin", "waco"]
        assert wh.table("dim_company").count() == 3


def test_newer_documents_refresh_facts(spark, tmp_path):
    old = {"company_id": "c1", "via_id": "v1", "city_id": "t1", "state_id": "s1", "title": "old", "posted_at": "1 day ago", "salary": 5.0, "timestamp": EARLY}
    wh = warehouse(spark, tmp_path, [
        old | {"job_id": "a"},
        old | {"job_id": "a", "timestamp": LATE, "title": "newer fact"},
        old | {"job_id": "undated", "timestamp": None},
        old | {"job_id": "same time"},
        old | {"job_id": "no document"},
    ])
    doc = {"title": " new ", "company_name": "N/A", "location": "Waco, TX", "via": "via Jobbly", "timestamp": dt.datetime(2026, 7, 15)}
    store = rows_of(spark, STORE_DDL, [
        doc | {"_id": "a\t", "detected_extensions": (" ", "Full-time", None, None)},
        doc | {"_id": "a\n", "title": "second key of the same time"},
        doc | {"_id": "a", "title": "earlier", "timestamp": dt.datetime(2026, 7, 14)},
        doc | {"_id": "undated", "location": None, "company_name": "Fresh"},
        doc | {"_id": "same time", "timestamp": EARLY, "company_name": "Unused"},
        doc | {"_id": "not loaded", "company_name": "Unused"},
    ])
    for run in ("first", "second"):
        refresh_facts(wh, store, run)
        rows = wh.table("fact_job").collect()
        got = {(r.job_id, r.title): r for r in rows}
        assert sorted(got) == [("a", "new"), ("a", "newer fact"), ("no document", "old"), ("same time", "old"), ("undated", "new")]
        changed = got["a", "new"]
        assert (changed.company_id, changed.state_id, changed.posted_at, changed.schedule_type) == ("c1", "s1", "1 day ago", "Full-time")
        assert (changed.city_id, changed.salary, changed.timestamp) == (key_of(spark, "waco"), 5.0, doc["timestamp"])
        assert (got["undated", "new"].city_id, got["undated", "new"].company_id) == ("t1", key_of(spark, "fresh"))
        assert {r.company_name for r in wh.table("dim_company").collect()} == {"acme", None, "fresh"}
