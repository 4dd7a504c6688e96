"""Rows at each stage of a feed load, counted while they are written, against the plain queries."""

import pytest

from starloom.plans import feed, load
from starloom.schemas import STAGED_COLUMNS
from starloom.session import work_area
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse


def test_an_empty_feed_counts_as_nothing(spark, sf001):
    wh = load.seed_from_tables(spark, sf001, names=load.STAR_TABLES)
    inc, counts = load.counted_increment(wh, TableFolder(spark, sf001).raw_postings.limit(0), "empty")
    assert counts == dict.fromkeys(("raw", "quarantined", "valid", "distinct", "not_loaded", "fact"), 0)
    assert inc.facts.isEmpty()


def test_rows_are_counted_by_condition(spark):
    wh = Warehouse(spark, work_area(spark, "warehouse"))
    rows, counts = wh.write_counted("numbers", spark.range(100).repartition(7), low=load.F.col("id") < 10, all=load.F.lit(True))
    assert rows.count() == 100 and counts == {"low": 10, "all": 100}
