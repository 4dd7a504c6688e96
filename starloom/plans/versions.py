"""History of the posting store: every version of each document and the time in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.operators.history import BLOCK, ordered_blocks, with_earlier_values, with_number_and_next
from starloom.plans.store import response_elements
from starloom.session import checkpoint_dir, work_area
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse

VERSION_COLUMNS = ("_id", "version", "valid_from", "valid_to", *S.DOCUMENT_FIELDS)


def document_versions(store: DataFrame, responses: DataFrame, blocks: int | None = None) -> DataFrame:
    """``VERSION_COLUMNS``: one row for each state that a document had, from the store as given to the last response.

    All results fetched at the same time count as one change. A state that
    returns later is a new version. Stored documents hold from null on, current
    versions to null. A key's results are first combined for each fetch time,
    and a key with very many of them is spread over ``blocks``.
    """
    checkpoint_dir(store.sparkSession)
    results = response_elements(responses).withColumnRenamed("job_id", "_id").where(F.col("_id").isNotNull())
    place = F.struct("response_id", "pos")
    latest = [F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f) for f in S.DOCUMENT_FIELDS]
    moments = results.groupBy("_id", F.col("fetched_at").alias("valid_from")).agg(*latest)

    documents, changed = store.select("_id", *S.DOCUMENT_FIELDS), results.select("_id").distinct()
    # Stored documents have no fetch time, and nulls sort first.
    steps = moments.unionByName(documents.join(changed, "_id", "left_semi"), allowMissingColumns=True).withColumn("_known", F.lit(True))
    steps = with_earlier_values(ordered_blocks(steps, "_id", ["valid_from"], blocks), "_id", ["valid_from"], ["_known", *S.DOCUMENT_FIELDS])
    differs = [f"({f} is not null and not ({f} <=> before.{f}))" for f in S.DOCUMENT_FIELDS]
    starts = steps.where(f"before._known is null or {' or '.join(differs)}")
    states = [F.coalesce(f, f"before.{f}").alias(f) for f in S.DOCUMENT_FIELDS]
    starts = starts.select(BLOCK, "_id", "valid_from", *states).checkpoint()

    versions = with_number_and_next(starts, "_id", "valid_from", "version", "valid_to").select(*VERSION_COLUMNS)
    untouched = documents.join(changed, "_id", "left_anti").withColumn("version", F.lit(1))
    return versions.unionByName(untouched, allowMissingColumns=True)


def posting_versions(spark: SparkSession, tables: str) -> DataFrame:
    """The history table of the posting store, written and read back."""
    t, wh = TableFolder(spark, tables), Warehouse(spark, work_area(spark, "versions"))
    wh.create("posting_versions", document_versions(t.posting_store, t.api_responses))
    return wh.table("posting_versions")
