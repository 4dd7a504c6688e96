"""The posting store split by key: what an update rewrites, changes between versions, broken lines."""

import json

from starloom import schemas as S
from starloom.plans import store as stores
from starloom.session import work_area
from starloom.sources.jsonio import parse_lines, read_landed_responses
from starloom.sources.split import SplitTable
from starloom.sources.warehouse import Warehouse

import pytest

ROWS = "_id string, n int, at int"


def split(spark, rows, parts=8):
    wh = Warehouse(spark, work_area(spark, "split"))
    return SplitTable.create(wh, "items", spark.createDataFrame(rows, ROWS), "_id", parts)


def put(spark, table, rows, **note):
    new = spark.createDataFrame(rows, ROWS)
    return table.update(new, lambda old: old.join(new, "_id", "left_anti").unionByName(new), **note)


def content(df):
    return sorted(map(tuple, df.collect()))


def test_an_update_rewrites_only_the_parts_it_touches(spark):
    rows = [(f"k{i}", i, 0) for i in range(100)]
    table = split(spark, rows)
    before, first = table._version().folders, table.version()
    touched = put(spark, table, [("k7", 70, 1)])
    after = table._version().folders
    assert len(touched) == 1 and {p for p in after if after[p] != before[p]} == set(touched)
    assert content(table.rows()) == sorted([r for r in rows if r[0] != "k7"] + [("k7", 70, 1)])
    assert content(table.rows(first)) == sorted(rows)


def test_changes_between_versions(spark):
    table = split(spark, [(f"k{i}", i, 0) for i in range(20)])
    start = table.version()
    put(spark, table, [("k1", 1, 5), ("k2", None, 5)])
    put(spark, table, [("new", 3, 5)])
    assert content(table.changed_since(start, ignore=["at"])) == [("k2", None, 5), ("new", 3, 5)]
    assert content(table.changed_since(table.version())) == []


def test_a_batch_applies_once(spark):
    table = split(spark, [])
    assert content(table.rows()) == []
    assert put(spark, table, [("a", 1, 1)], source="s", batch=0)
    assert not put(spark, table, [("a", 2, 2)], source="s", batch=0)
    assert put(spark, table, [("a", 3, 3)], source="other", batch=0)
    assert put(spark, table, [(None, 3, 3)]) == []
    assert content(table.rows()) == [("a", 3, 3)]


def response(number, *results):
    """A landed response, made up for the test."""
    return json.dumps({"response_id": number, "fetched_at": f"2026-07-0{number}T00:00:00.000000", "jobs_results": list(results)})


def test_broken_lines_are_kept_apart_and_the_others_load(spark):
    cut = response(2, {"job_id": "a", "title": "never"}, {"job_id": "b"})[:-9]
    lines = [response(1, {"job_id": "a", "title": "old"}), cut, "", "not json", response(3, {"job_id": "c", "title": "new"})]
    schema = spark.createDataFrame([], "response_id long, fetched_at timestamp_ntz").schema.add("jobs_results", _array(S.JOB_RESULT))
    text = spark.createDataFrame([(x,) for x in lines], "value string")
    assert sorted(r.broken or "" for r in parse_lines(text, schema).collect()) == ["", "", "not json", cut]
    wh = Warehouse(spark, work_area(spark, "broken"))
    kinds = spark.createDataFrame([], schema)
    table = SplitTable.create(wh, stores.STORE, stores.upsert_responses(_no_documents(spark), kinds), "_id", 3)
    for _ in range(2):
        assert stores.fold_lines(table, text, schema, "test") == (2, 2)
        assert sorted((r["_id"], r.title) for r in table.rows().collect()) == [("a", "old"), ("c", "new")]
        assert {r.broken for r in wh.read_intermediate("broken_responses").collect()} == {cut, "not json"}


def test_a_broken_line_fails_a_plain_read(spark, tmp_path):
    (tmp_path / "part.json").write_text('{"response_id": 1}\n{"response_id"')
    schema = spark.createDataFrame([], "response_id long").schema
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        read_landed_responses(spark, str(tmp_path), schema).collect()


def _array(kind):
    from pyspark.sql.types import ArrayType

    return ArrayType(kind)


def _no_documents(spark):
    kinds = {f.name: f.dataType.simpleString() for f in S.JOB_RESULT.fields}
    return spark.createDataFrame([], ", ".join(["_id string", *[f"{c} {kinds[c]}" for c in S.DOCUMENT_FIELDS], "timestamp timestamp_ntz"]))
