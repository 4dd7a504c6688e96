"""Loading a feed that is all text, and jobs that record what they return."""

import datetime as dt

import pytest
from compare import data_dir, spark_rows

from starloom import schemas as S
from starloom.plans import load
from starloom.sources.warehouse import Warehouse


@pytest.fixture
def warehouses(monkeypatch):
    """The warehouses that a job makes."""
    made, seed = [], load.seed_from_tables
    monkeypatch.setattr(load, "seed_from_tables", lambda *a, **k: made.append(seed(*a, **k)) or made[-1])
    return made


def test_validation_is_recorded(spark, warehouses):
    rows = load.recorded_validation(spark, data_dir("sf0.001"))
    staged = warehouses[0].table("staging_table")
    assert spark_rows(staged) == spark_rows(rows.where("not quarantined").select(staged.columns))


def test_new_exceptions_are_appended(spark, warehouses):
    new = load.logged_exceptions(spark, data_dir("sf0.001"))
    before = spark.read.parquet(f"{data_dir('sf0.001')}/posting_exceptions.parquet").select(new.columns)
    assert spark_rows(warehouses[0].table("posting_exceptions").select(new.columns)) == spark_rows(before) + spark_rows(new)


def test_new_facts_and_members_are_appended(spark, warehouses):
    facts = load.appended_full_facts(spark, data_dir("sf0.001"))
    wh: Warehouse = warehouses[0]
    before = spark.read.parquet(f"{data_dir('sf0.001')}/fact_job.parquet").select(facts.columns)
    assert spark_rows(wh.table("fact_job").select(facts.columns)) == spark_rows(before) + spark_rows(facts)
    for table, (_value, key) in S.DIMENSIONS.items():
        assert facts.join(wh.table(table).withColumnRenamed("id", key), key, "left_anti").isEmpty()
