"""Approximate statistics over the feed in one pass with bounded memory per group.

* distinct companies per board: HyperLogLog sketches (``hll_sketch_agg``),
  mergeable, so partial sketches combine before the shuffle;
* description length quantiles: Greenwald-Khanna summaries
  (``percentile_approx``), rank error at most ``1/accuracy`` of the rows;
* most frequent companies: per-company counts with map-side combining, then a
  threshold on the share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import strip_ws
from starloom.plans.reports import with_share
from starloom.sources.tables import TableFolder

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _non_empty(c: str):
    s = strip_ws(c)
    return F.when(s != "", s)


def approx_companies_per_board(spark: SparkSession, tables: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct lower-cased companies per stripped board text.

    ``lg_config_k=14`` gives a relative standard error near 0.8%; small groups
    are counted exactly by the sketch's list mode and rounded to whole counts.
    """
    raw = TableFolder(spark, tables).read("raw_postings", ["via", "company_name"])
    rows = raw.select(_non_empty("via").alias("via"), F.lower(_non_empty("company_name")).alias("company"))
    rows = rows.where(F.col("via").isNotNull() & F.col("company").isNotNull())
    return rows.groupBy("via").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("company", lg_config_k)).cast("double").alias("approx_companies")
    )


def approx_description_length_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of description length in code points (rank error at most n/accuracy)."""
    raw = TableFolder(spark, tables).read("raw_postings", ["description"])
    lengths = raw.where(F.col("description").isNotNull()).select(F.char_length("description").alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    picked = lengths.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return picked.select(F.posexplode("v").alias("i", "length")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("length").cast("bigint")
    )


def approx_top_companies(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Companies (stripped, lower-cased) whose share of the rows with a company exceeds ``min_share``.

    Counts are combined per task before the shuffle, so the hot company costs
    one counter per task; ``est_rows`` is the count.
    """
    raw = TableFolder(spark, tables).read("raw_postings", ["company_name"])
    companies = raw.select(F.lower(_non_empty("company_name")).alias("company_name")).where(
        F.col("company_name").isNotNull()
    )
    counts = companies.groupBy("company_name").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    shared = with_share(counts, "est_rows", "_share")
    return shared.where(F.col("_share") > F.lit(min_share)).select("company_name", "est_rows")
