"""Entity matching in the feed: near-duplicate descriptions, company alias clusters, repost clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import strip_ws
from starloom.operators.dedup import first_per_key
from starloom.operators.graph import connected_components
from starloom.operators.similarity import shingle_hashes, similar_pairs
from starloom.plans.store import response_elements
from starloom.session import checkpoint_dir
from starloom.sources.tables import TableFolder


def _non_empty(c):
    s = strip_ws(c)
    return F.when(s != "", s)


def near_duplicate_descriptions(spark: SparkSession, tables: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of postings whose first descriptions have 5-word-shingle Jaccard >= ``threshold``.

    Identical texts are grouped first, so LSH runs once per distinct text and
    a text shared by many postings yields its pairs (similarity 1.0) directly.
    """
    raw = TableFolder(spark, tables).read("raw_postings", ["_file", "_line", "job_id", "description"])
    raw = raw.select(_non_empty("job_id").alias("job_id"), "_file", "_line", "description", F.sha2("description", 256).alias("text_id"))
    posts = raw.drop("description").where(F.col("job_id").isNotNull())
    checkpoint_dir(spark)
    # Postings go by the digest of their text, so only one copy of each text is shuffled.
    first = first_per_key(posts, "job_id", ["_file", "_line"]).where(F.col("text_id").isNotNull())
    members = first.select("job_id", "text_id").checkpoint()
    texts = raw.where(F.col("text_id").isNotNull()).groupBy("text_id").agg(F.first("description").alias("description"))
    texts = texts.join(members.select("text_id").distinct(), "text_id", "left_semi")
    # Shingles feed both the signatures and the exact scores; compute them once.
    texts = texts.select("text_id", shingle_hashes(F.col("description")).alias("shingles")).checkpoint()
    pairs = similar_pairs(texts, "text_id", "shingles", threshold)
    across = (
        pairs.join(members.select(F.col("text_id").alias("a"), F.col("job_id").alias("ja")), "a")
        .join(members.select(F.col("text_id").alias("b"), F.col("job_id").alias("jb")), "b")
        .select(F.least("ja", "jb").alias("job_id_a"), F.greatest("ja", "jb").alias("job_id_b"), "similarity")
    )
    same = (
        members.alias("x")
        .join(members.alias("y"), "text_id")
        .where(F.col("x.job_id") < F.col("y.job_id"))
        .select(F.col("x.job_id").alias("job_id_a"), F.col("y.job_id").alias("job_id_b"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(same)


def _name_rows(t: TableFolder) -> DataFrame:
    """(company name, job id) from feed rows, store documents and search results, stripped."""
    raw = t.read("raw_postings", ["company_name", "job_id"]).select(
        _non_empty("company_name").alias("name"), _non_empty("job_id").alias("job_id")
    )
    docs = t.read("posting_store", ["company_name", "_id"]).select(
        _non_empty("company_name").alias("name"), _non_empty("_id").alias("job_id")
    )
    results = response_elements(t.api_responses).select(
        _non_empty("company_name").alias("name"), _non_empty("job_id").alias("job_id")
    )
    return raw.unionByName(docs).unionByName(results).where(F.col("name").isNotNull())


def company_alias_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Company names linked by a shared posting id or equal lower-case text, as connected clusters."""
    checkpoint_dir(spark)
    rows = _name_rows(TableFolder(spark, tables))
    name_node = F.concat(F.lit("n:"), F.col("name"))
    by_job = rows.where(F.col("job_id").isNotNull()).select(
        name_node.alias("src"), F.concat(F.lit("j:"), F.col("job_id")).alias("dst")
    )
    by_case = rows.select(name_node.alias("src"), F.concat(F.lit("l:"), F.lower("name")).alias("dst"))
    names = rows.select("name").distinct()
    comp = connected_components(names.select(F.concat(F.lit("n:"), F.col("name")).alias("node")), by_job.unionByName(by_case))
    named = comp.where(F.col("node").startswith("n:")).select(F.expr("substring(node, 3)").alias("company_name"), "component")
    clusters = named.groupBy("component").agg(F.min("company_name").alias("cluster"), F.count(F.lit(1)).alias("cluster_size"))
    return named.join(clusters, "component").select("company_name", "cluster", "cluster_size")


def _links_by(rows: DataFrame, value: Column) -> DataFrame:
    """Links ``(src, dst)`` from the smallest posting id with each non-null ``value`` to all others that have it."""
    # A digest stands for a long text, and a value of one posting alone links nothing.
    held = rows.select("job_id", F.unhex(F.sha2(value, 256)).alias("_value")).where(F.col("_value").isNotNull())
    shared = held.groupBy("_value").agg(F.min("job_id").alias("src"), F.max("job_id").alias("_last")).where("src < _last")
    return held.join(shared, "_value").where("job_id != src").select("src", F.col("job_id").alias("dst")).distinct()


def repost_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Posting ids linked by an identical description or identical company, title and location."""
    checkpoint_dir(spark)
    raw = TableFolder(spark, tables).read("raw_postings", ["job_id", "description", "company_name", "title", "location"])
    rows = raw.select(
        _non_empty("job_id").alias("job_id"),
        "description",
        *[F.lower(strip_ws(c)).alias(c) for c in ("company_name", "title", "location")],
    ).where(F.col("job_id").isNotNull())
    triple_ok = F.col("company_name").isNotNull() & F.col("title").isNotNull() & F.col("location").isNotNull()
    triple = F.when(triple_ok, F.to_json(F.array("company_name", "title", "location")))
    links = _links_by(rows, F.col("description")).unionByName(_links_by(rows, triple)).checkpoint()
    # Every linked id has a partner, and the smallest id of a component names it.
    clusters = connected_components(links.select(F.col("src").alias("node")), links)
    return clusters.select(F.col("node").alias("job_id"), F.col("component").alias("cluster"))
