"""Fates, key plans, pay and times of postings, on hand-worked rows (all made up for the tests)."""

import datetime as dt

import pytest
from compare import data_dir

from starloom.plans import offers, rekeying, reports, store, tracing

T0 = dt.datetime(2026, 7, 10, 12)


@pytest.fixture(scope="module")
def table(spark):
    """Rows of one of the tables from dicts; columns that a dict lacks are null."""

    def build(name, rows, **defaults):
        schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        return spark.createDataFrame([tuple((defaults | r).get(f.name) for f in schema.fields) for r in rows], schema)

    return build


@pytest.fixture(scope="module")
def feed(table):
    def build(*rows):
        full = {"title": "Analyst", "company_name": "Acme", "location": "Troy, NY", "via": "via Board"}
        return table("raw_postings", [dict(_file=f, _line=n, job_id=j) | more for f, n, j, more in rows], **full)

    return build


def test_each_record_has_the_first_fate_that_applies(feed, table):
    raw = feed(
        ("b", 0, "x", {}), ("a", 5, " x ", {}), ("a", 6, "x", {}), ("a", 7, "old", {}), ("a", 8, "kept", {}),
        ("a", 9, " NA ", {}), ("a", 10, "y", {"title": None}), ("a", 11, None, {}), ("a", 12, "both", {}),
    )
    documents = table("posting_store", [{"_id": "kept\t"}, {"_id": "both"}], timestamp=T0)
    fact = table("fact_job", [{"job_id": "old"}, {"job_id": "old"}, {"job_id": "both"}])
    got = {(r._file, r._line): (r.fate, r.kept_file, r.kept_line) for r in tracing.record_fates(raw, documents, fact).collect()}
    alone = {5: "new", 7: "loaded", 8: "store_wins", 9: "no_id", 10: "quarantined", 11: "quarantined", 12: "loaded"}
    assert got == {("a", n): (fate, None, None) for n, fate in alone.items()} | {("a", 6): ("repeat", "a", 5), ("b", 0): ("repeat", "a", 5)}


def test_recovery_takes_the_next_valid_record(feed, table):
    bad = {"company_name": None}
    raw = feed(("a", 0, "x", {}), ("a", 1, "x", bad), ("a", 2, "x", bad), ("b", 0, "x", {}), ("b", 1, "x", {}), ("b", 2, "x", bad), ("b", 3, None, {}))
    log = table("posting_exceptions", [{"job_id": "x"}, {"job_id": "x"}, {"job_id": "other"}, {"job_id": None}])
    got = sorted((r.source, r._line, r.by_file, r.by_line) for r in tracing.recovered_exceptions(raw, log).collect() if r.source == "feed")
    assert got == [("feed", 1, "b", 0), ("feed", 2, "b", 0)]
    logged = [(r._file, r.by_file, r.by_line) for r in tracing.recovered_exceptions(raw, log).collect() if r.source == "log"]
    assert logged == [(None, "a", 0)] * 2


def test_facts_move_to_the_smallest_id_of_their_value(table):
    dims = {
        "dim_company": table("dim_company", [{"id": i, "company_name": v} for i, v in (("1", "acme"), ("2", "acme"), ("3", "acme "), ("4", None), ("5", None), ("2", "zeta"))]),
        **{f"dim_{d}": table(f"dim_{d}", [{"id": "1", d: "v"}]) for d in ("via", "city", "state")},
    }
    fact = table("fact_job", [{"job_id": f"j{c}", "company_id": c} for c in ("1", "2", "2", "3", "5", "9", None)], via_id="1", city_id="8")
    got = sorted(map(tuple, rekeying.moved_facts(fact, dims).collect()), key=str)
    assert got == [("j2", "company", "acme", "2", "1")] * 2 + [("j5", "company", None, "5", "4")]


def test_boards_that_hold_via_inside_change(feed, table):
    raw = feed(("a", 0, "x", {"via": "via Aviajobs"}), ("a", 1, "x", {"via": "via Aviajobs"}), ("a", 2, "y", {"via": "Via Aviajobs"}), ("a", 3, "z", {}))
    dim = table("dim_via", [{"id": "7", "via": " ajobs"}, {"id": "6", "via": " ajobs"}, {"id": "8", "via": " board"}])
    fact = table("fact_job", [{"job_id": k, "via_id": k} for k in ("6", "7", "7", "8")])
    got = {r.old_value: (r.new_value, r.old_id if r.n_facts else None, r.n_records, r.n_facts) for r in rekeying.changed_boards(raw, dim, fact).collect()}
    assert got == {" ajobs": (" aviajobs", "6", 2, 3), "via ajobs": ("via aviajobs", None, 1, 0)}


def test_first_posting_time_is_the_earliest(spark):
    rows = [
        ("x", "3 days ago", T0), (" x", "1 HOUR ago ", T0), ("x", "30 days", T0), ("x", None, T0), ("x", "40 days ago", None),
        ("y", "30+ days ago", T0), ("y", "30 days ago", T0), ("y", "123456 days ago", T0), ("z", "yesterday", T0), ("NA", "1 day ago", T0), (None, "1 day ago", T0),
    ]
    records = spark.createDataFrame(rows, "job_id string, posted_at string, at timestamp_ntz")
    got = {r.job_id: (T0 - r.first_posted, r.or_earlier) for r in offers.first_posted(records).collect()}
    assert got == {"x": (dt.timedelta(days=3), False), "y": (dt.timedelta(days=30), True)}


def test_pay_text_gives_amounts_and_period(table):
    pay = {
        "a": ("22–30 an hour", None), "b": (" $100K – 130.55k A Year", None), "c": ("good pay", ["Full-time", "1,200.5 a week", "9 a day"]),
        "d": (None, ["100 a fortnight", None]), "e": (None, None), "f": ("5-6 a month\n", []),
    }
    rows = [{"_id": k, "detected_extensions": (None, None, None, s), "extensions": x} for k, (s, x) in pay.items()]
    got = {r._id: (r.low, r.high, r.salary_type) for r in offers.pay_ranges(table("posting_store", rows, timestamp=T0)).collect()}
    assert got == {"a": (22, 30, "hourly"), "b": (100000, 130550, "yearly"), "c": (1200.5, 1200.5, "a week"), "f": (5, 6, "monthly")}


def test_field_changes_count_every_differing_result(table):
    def response(n, *results):
        schema = ("title", "company_name", "location", "via", "description", "extensions", "detected_extensions", "job_id", "thumbnail")
        return {"response_id": n, "_file": str(n), "fetched_at": T0 + dt.timedelta(hours=n), "jobs_results": [tuple(r.get(c) for c in schema) for r in results]}

    responses = table(
        "api_responses",
        [
            response(1, {"job_id": "k", "title": "A"}, {"job_id": "k", "title": "B", "via": "v"}, {"job_id": "new", "title": "A"}),
            response(2, {"job_id": "k"}, {"job_id": "k", "title": "A", "via": "v"}, {"job_id": "new", "extensions": ["x"]}, {"title": "no key"}),
        ],
    )
    known = table("posting_store", [{"_id": "k", "title": "A"}, {"_id": "quiet", "title": "A"}], timestamp=T0)
    changes = store.field_changes(known, responses).collect()
    assert len(changes) == 16
    got = {(r._id, r.field): (r.n_changes, (r.last_changed - T0).seconds // 3600) for r in changes if r.n_changes}
    assert got == {("k", "title"): (2, 2), ("k", "via"): (1, 1), ("new", "extensions"): (1, 2)}


def test_skill_medians_beside_those_of_all(spark, table, tmp_path):
    rows = [("['SQL', 'sql ']", "yearly", 10.0), ("['sql', 'r']", "yearly", 20.0), (None, "yearly", 90.0), ("['sql']", None, 5.0), ("['sql']", "yearly", float("nan"))]
    table("fact_job", [{"job_id": "x", "skills": s, "salary_type": p, "salary": a} for s, p, a in rows]).write.parquet(f"{tmp_path}/fact_job.parquet")
    got = {(r.skill, r.salary_type): tuple(r)[2:] for r in reports.skill_pay_premium(spark, str(tmp_path)).collect()}
    assert got == {("sql", "yearly"): (2, 15.0, 20.0), ("r", "yearly"): (1, 20.0, 20.0), ("sql", None): (1, 5.0, 5.0)}
