"""Versions of store documents, running values over split keys, a consolidated star and skill pairs, beside plain versions."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.operators.dedup import distinct_rows
from starloom.operators.history import ordered_blocks, with_earlier_values, with_number_and_next
from starloom.plans.rekeying import consolidate
from starloom.plans.reports import skill_pairs
from starloom.plans.store import upsert_responses
from starloom.plans.versions import document_versions
from starloom.session import checkpoint_dir
from starloom.sources.warehouse import seed_warehouse

T0 = dt.datetime(2026, 7, 1)


def test_running_values_of_a_key_in_many_blocks(spark):
    checkpoint_dir(spark)
    rng = random.Random(5)
    rows = [("hot" if n % 3 else f"k{n % 7}", n, rng.choice([None, None, "x", "y"]), rng.choice([None, n])) for n in range(600)]
    blocks = ordered_blocks(spark.createDataFrame(rows, "k string, n int, a string, b int").repartition(4), "k", ["n"], blocks=9)
    assert blocks.where("k = 'hot'").select("_block").distinct().count() > 3
    want, last, places = {}, {}, Counter()
    for k, n, a, b in rows:
        places[k] += 1
        old = last.get(k, (None, None))
        want[n] = (*old, places[k])
        last[k] = (a if a is not None else old[0], b if b is not None else old[1])
    earlier = {r.n: tuple(r.before) for r in with_earlier_values(blocks, "k", ["n"], ["a", "b"]).collect()}
    assert earlier == {n: w[:2] for n, w in want.items()}
    numbered = with_number_and_next(blocks, "k", "n", "place", "after").collect()
    assert {r.n: r.place for r in numbered} == {n: w[2] for n, w in want.items()}
    following = {k: [n for key, n, *_ in rows if key == k] for k in places}
    assert {(r.n, r.after) for r in numbered} == {pair for ns in following.values() for pair in zip(ns, [*ns[1:], None])}


def plain_versions(store, responses):
    """``{_id: [(valid_from, state)]}`` by applying one result after the other."""
    found = {d._id: [(None, tuple(d[f] for f in S.DOCUMENT_FIELDS))] for d in store}
    moments = {}
    for r in sorted(responses, key=lambda r: (r.fetched_at, r.response_id)):
        for result in r.jobs_results or []:
            if result.job_id is not None:
                moments.setdefault(r.fetched_at, {}).setdefault(result.job_id, []).append(result)
    for at, by_key in moments.items():
        for key, results in by_key.items():
            old = found[key][-1][1] if key in found else (None,) * len(S.DOCUMENT_FIELDS)
            state = old
            for result in results:
                state = tuple(s if result[f] is None else result[f] for f, s in zip(S.DOCUMENT_FIELDS, state))
            if key not in found or state != old:
                found.setdefault(key, []).append((at, state))
    return found


def check_versions(store, responses, blocks):
    got = {}
    for r in sorted(document_versions(store, responses, blocks).collect(), key=lambda r: (r._id, r.version)):
        got.setdefault(r._id, []).append(r)
    want = plain_versions(store.collect(), responses.collect())
    assert {k: [(r.valid_from, tuple(r[f] for f in S.DOCUMENT_FIELDS)) for r in rows] for k, rows in got.items()} == want
    for rows in got.values():
        assert [r.version for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
    return got


def test_versions_of_a_posting_with_most_results(spark):
    """Made-up results: one posting changes back and forth, some responses share a fetch time."""
    schemas = {n: spark.read.parquet(f"{data_dir('sf0.001')}/{n}.parquet").schema for n in ("posting_store", "api_responses")}
    rng = random.Random(8)

    def result():
        given = {"job_id": rng.choice(["hot"] * 5 + ["a", "b", None]), "title": rng.choice([None, "T", "U"]), "extensions": rng.choice([None, [], ["x", None]])}
        return tuple(given.get(f.name) for f in S.JOB_RESULT.fields)

    def rows(name, dicts):
        return spark.createDataFrame([tuple(d.get(f.name) for f in schemas[name].fields) for d in dicts], schemas[name])

    responses = rows("api_responses", [
        {"response_id": n, "_file": str(n), "fetched_at": T0 + dt.timedelta(hours=n // 2), "jobs_results": [result() for _ in range(n % 4)] or None}
        for n in range(120)
    ])
    store = rows("posting_store", [{"_id": k, "title": "T", "timestamp": T0} for k in ("hot", "quiet")])
    got = check_versions(store, responses, blocks=6)
    assert len(got["hot"]) > 20 and len(got["quiet"]) == 1
    assert document_versions(store.limit(0), responses.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_versions_are_the_store(spark, scale):
    store, responses = (spark.read.parquet(f"{data_dir(scale)}/{n}.parquet") for n in ("posting_store", "api_responses"))
    got = check_versions(store, responses, blocks=None)
    latest = {k: tuple(rows[-1][f] for f in S.DOCUMENT_FIELDS) for k, rows in got.items()}
    assert latest == {d._id: tuple(d[f] for f in S.DOCUMENT_FIELDS) for d in upsert_responses(store, responses).collect()}


def test_distinct_rows_keep_apart_what_shares_a_fingerprint(spark):
    nan = float("nan")
    rows = [("a", None, 1.0), (None, "a", 1.0), ("a", None, nan), (None, None, None), ("x" * 9000, "b", 0.5)]
    df = spark.createDataFrame(rows * 300, "s string, t string, d double").repartition(5)
    want = sorted(map(str, rows))
    assert sorted(str(tuple(r)) for r in distinct_rows(df).collect()) == want
    assert sorted(str(tuple(r)) for r in distinct_rows(df, F.lit(1)).collect()) == want
    zeros = spark.createDataFrame([(0.0,), (-0.0,)], "d double")
    assert distinct_rows(zeros).count() == 1


def test_consolidated_star_has_one_id_per_value(spark, tmp_path):
    companies = [("1", "acme"), ("2", "acme"), ("2", "zeta"), ("3", "zeta"), ("4", None), ("5", None), ("5", "only b"), ("6", None), ("6", None)]
    dims = {d: spark.createDataFrame([("1", "v")], f"id string, {value} string") for d, (value, _key) in S.DIMENSIONS.items()}
    dims["dim_company"] = spark.createDataFrame(companies, "id string, company_name string")
    schema = ", ".join(f"{c} {S.STAGED_TYPES.get(c, 'string')}" for c in S.FACT_COLUMNS)
    facts = [tuple({"job_id": "j", "company_id": c, "via_id": "1", "city_id": "gone"}.get(n) for n in S.FACT_COLUMNS) for c in ("1", "2", "2", "3", "4", "5", "6", "9", None)]
    wh = seed_warehouse(spark, str(tmp_path), dims | {"fact_job": spark.createDataFrame(facts, schema)})
    for run in ("first", "second"):
        consolidate(wh, run)
        assert Counter(r.company_id for r in wh.table("fact_job").collect()) == Counter(["1", "3", "4", "5", "9", None])
        assert {tuple(r) for r in wh.table("dim_company").collect()} == {("1", "acme"), ("3", "zeta"), ("4", None), ("5", "only b")}
        assert wh.table("dim_company").count() == 4


def test_skill_pairs_and_their_lift(spark):
    lists = [["SQL", "r "], ["r", "sql", "Sql"], ["sql"], ["go", "r", "sql"], ["go"], [], None]
    fact = spark.createDataFrame([(None if s is None else str(s),) for s in lists], "skills string")
    sets = [sorted({s.strip().lower() for s in skills}) for skills in lists if skills]
    single, pairs = Counter(s for one in sets for s in one), Counter(p for one in sets for p in combinations(one, 2))
    got = {(r.skill_a, r.skill_b): (r.n_postings, round(r.lift, 9)) for r in skill_pairs(fact).collect()}
    assert got == {(a, b): (n, round(n * len(sets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
