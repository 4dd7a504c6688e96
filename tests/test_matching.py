"""Links between postings, and the tables that matching and training shuffle."""

from pyspark.sql import functions as F

from starloom.operators.similarity import shingle_hashes, word_shingles
from starloom.plans.matching import _links_by, repost_clusters
from starloom.plans.models import with_learnable_types
from starloom.session import work_area


def test_only_shared_values_link_postings(spark):
    rows = spark.createDataFrame([("b", "x"), ("a", "x"), ("c", "x"), ("c", "x"), ("d", "alone"), ("e", None), ("f", None)], "job_id string, text string")
    assert sorted(map(tuple, _links_by(rows, F.col("text")).collect())) == [("a", "b"), ("a", "c")]


def test_reposts_are_linked_through_text_and_place(spark):
    folder = work_area(spark, "reposts")
    rows = [
        ("c", "same text", "Acme", "Cook", "Bonn"),
        (" b ", "same text", None, "Cook", "Bonn"),
        ("a", "other", " ACME", "cook", "bonn "),
        ("d", "third", None, "Cook", "Bonn"),
        (None, "third", "Acme", "Cook", "Bonn"),
    ]
    spark.createDataFrame(rows, "job_id string, description string, company_name string, title string, location string").write.parquet(f"{folder}/raw_postings.parquet")
    assert sorted(map(tuple, repost_clusters(spark, folder).collect())) == [("a", "a"), ("b", "a"), ("c", "a")]


def test_shingle_hashes_stand_for_shingles(spark):
    text = F.lit("one two three four five six one two three four five")
    row = spark.range(1).select(shingle_hashes(text).alias("h"), F.size(word_shingles(text)).alias("n")).first()
    assert len(set(row.h)) == row.n and all(isinstance(h, int) for h in row.h)


def test_learnable_types_are_found_without_shuffling_texts(spark):
    labelled = spark.createDataFrame([("full", "text")] * 20 + [("part", "text")], "label_text string, text string")
    assert with_learnable_types(labelled).count() == 21
    plan = with_learnable_types(labelled)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
