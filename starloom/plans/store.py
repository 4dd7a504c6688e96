"""The keyed posting store: fold landed search responses into it, replay it, audit it.

Each landed response holds an ordered ``jobs_results`` array. Elements apply in
order of ``fetched_at``, then ``response_id``, then array position; the key is
the element's ``job_id`` exactly as given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.functions.text import strip_ws
from starloom.operators.documents import compare_stores, explode_results, fold_updates
from starloom.operators.history import ordered_blocks, with_earlier_values
from starloom.session import checkpoint_dir, work_area
from starloom.sources.jsonio import land_responses, parse_lines, read_landed_responses
from starloom.sources.split import SplitTable
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse

STORE = "posting_store"
RESULT_ORDER = ("fetched_at", "response_id", "pos")


def response_elements(responses: DataFrame) -> DataFrame:
    """One row per search result with its response id, fetch time and position."""
    return explode_results(responses, keep=["response_id", "fetched_at"])


def upsert_responses(store: DataFrame, responses: DataFrame) -> DataFrame:
    """The whole store after folding every result of ``responses`` into it."""
    updates = response_elements(responses).withColumnRenamed("job_id", "_id")
    return fold_updates(
        store.select(*S.STORE_COLUMNS),
        updates,
        key="_id",
        fields=S.DOCUMENT_FIELDS,
        seq=RESULT_ORDER,
        stamp="fetched_at",
    ).select(*S.STORE_COLUMNS)


def result_key(result: Column, schema: T.StructType) -> Column:
    """The key of a search result, be it a struct or a variant."""
    if isinstance(schema["jobs_results"].dataType.elementType, T.VariantType):
        return F.try_variant_get(result, "$.job_id", "string")
    return result["job_id"]


def open_store(wh: Warehouse) -> SplitTable:
    """The split posting store of a warehouse."""
    return SplitTable(wh, STORE, "_id")


def fold_lines(
    store: SplitTable,
    lines: DataFrame,
    schema: T.StructType,
    source: str,
    batch: int = 0,
    fold: Callable[[DataFrame, DataFrame], DataFrame] = upsert_responses,
) -> tuple[int, int]:
    """Fold landed JSON lines into the split store; the number of lines that loaded and of those that were broken.

    ``schema`` has the response fields to read, and ``fold`` applies responses to
    documents.
    Only whole responses apply. The text of every broken line goes to the
    table ``broken_responses`` and the two counts to ``response_loads``, once for
    each ``source`` and ``batch`` however often they are loaded.
    """
    wh, run = store.wh, f"responses/source={source}/batch={batch:09d}"
    read = wh.write_intermediate(f"{run}/lines", parse_lines(lines, schema))
    whole, broken = read.where("broken is null").drop("broken"), read.where("broken is not null").select("broken")
    wh.write_intermediate(f"broken_responses/source={source}/batch={batch:09d}", broken)
    counts = read.agg(F.count_if(F.col("broken").isNull()).alias("n_loaded"), F.count("broken").alias("n_broken"))
    loaded = wh.write_intermediate(f"response_loads/source={source}/batch={batch:09d}", counts).first()
    keys = whole.select(F.explode("jobs_results").alias("_r")).select(result_key(F.col("_r"), schema).alias("_id"))
    store.update(keys, lambda old: fold(old, whole), source, batch)
    return loaded.n_loaded, loaded.n_broken


def field_changes(store: DataFrame, responses: DataFrame) -> DataFrame:
    """``(_id, field, n_changes, last_changed)`` for every key in a result and every document field.

    A result changes a field when it carries a value other than the one just
    before. The result that inserts a key changes nothing.
    """
    results = response_elements(responses).withColumnRenamed("job_id", "_id").where(F.col("_id").isNotNull())
    results = results.select("_id", *S.DOCUMENT_FIELDS, *RESULT_ORDER)
    known = store.select("_id", *S.DOCUMENT_FIELDS).join(results.select("_id").distinct(), "_id", "left_semi")
    # Stored documents have no place in the order of results, and nulls sort first.
    steps = results.unionByName(known, allowMissingColumns=True).withColumn("_known", F.lit(True))
    checkpoint_dir(steps.sparkSession)
    steps = with_earlier_values(ordered_blocks(steps, "_id", RESULT_ORDER), "_id", RESULT_ORDER, ["_known", *S.DOCUMENT_FIELDS])

    def changed(field: str) -> Column:
        return F.col(field).isNotNull() & F.col("before._known").isNotNull() & ~F.col(field).eqNullSafe(F.col(f"before.{field}"))

    marked = steps.select("_id", "fetched_at", *[changed(f).alias(f) for f in S.DOCUMENT_FIELDS])
    counts = marked.groupBy("_id").agg(
        *[
            F.struct(F.lit(f).alias("field"), F.count_if(f).alias("n_changes"), F.max(F.when(F.col(f), F.col("fetched_at"))).alias("last_changed")).alias(f)
            for f in S.DOCUMENT_FIELDS
        ]
    )
    return counts.select("_id", F.explode(F.array(*S.DOCUMENT_FIELDS)).alias("_f")).select("_id", "_f.*")


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def upsert_api_results(spark: SparkSession, tables: str) -> DataFrame:
    """The posting store after every landed search result is folded in."""
    t = TableFolder(spark, tables)
    return upsert_responses(t.posting_store, t.api_responses)


def explode_response_results(spark: SparkSession, tables: str) -> DataFrame:
    """One row per search result: position, fetch time, fields as given, optional extension fields."""
    el = response_elements(TableFolder(spark, tables).api_responses)
    return el.select(
        "response_id",
        "pos",
        "fetched_at",
        "job_id",
        "title",
        "company_name",
        "location",
        "via",
        "description",
        "extensions",
        F.col("detected_extensions.posted_at").alias("posted_at"),
        F.col("detected_extensions.schedule_type").alias("schedule_type"),
    )


def upsert_outcome_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Keys the fold inserted, updated or left unchanged, counted."""
    t = TableFolder(spark, tables)
    before = t.posting_store
    after = upsert_responses(before, t.api_responses)
    keys = response_elements(t.api_responses).select(F.col("job_id").alias("_id")).where(F.col("_id").isNotNull())
    outcomes = compare_stores(before, after, "_id", S.DOCUMENT_FIELDS, keys)
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_keys"))


def store_as_of(spark: SparkSession, tables: str, as_of: str = "2026-08-15 00:00:00") -> DataFrame:
    """The store as it stood at ``as_of``: only responses fetched by then are replayed."""
    t = TableFolder(spark, tables)
    responses = t.api_responses.where(F.col("fetched_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    store = upsert_responses(t.posting_store, responses)
    return store.select("_id", "title", "company_name", "location", "via", "description", "timestamp")


def store_field_history(spark: SparkSession, tables: str) -> DataFrame:
    """How often search results changed each field of each posting, and when last."""
    t = TableFolder(spark, tables)
    return field_changes(t.posting_store, t.api_responses)


def api_update_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per posting (key stripped): results, responses, first and last fetch, distinct descriptions."""
    el = response_elements(TableFolder(spark, tables).api_responses)
    return (
        el.select(strip_ws("job_id").alias("job_id"), "response_id", "fetched_at", "description")
        .where(F.col("job_id").isNotNull())
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("n_results"),
            F.count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_fetched"),
            F.max("fetched_at").alias("last_fetched"),
            F.count_distinct("description").alias("n_descriptions"),
        )
    )


def store_key_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Stored keys that collide once white space is stripped, with the latest document's key."""
    store = TableFolder(spark, tables).read("posting_store", ["_id", "timestamp"])
    return (
        store.groupBy(strip_ws("_id").alias("job_id"))
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.max_by("_id", F.struct("timestamp", "_id")).alias("latest_id"),
        )
        .where(F.col("n_docs") >= 2)
    )


def land_api_responses(spark: SparkSession, tables: str, landing: str | None = None) -> DataFrame:
    """Land non-empty responses as JSON Lines, read them back with the table's schema.

    Returns ``(response_id, fetched_at, n_results)`` of what was read back.
    """
    responses = TableFolder(spark, tables).api_responses
    landing = landing or work_area(spark, "landing") + "/api"
    land_responses(responses, landing)
    back = read_landed_responses(spark, landing, responses.schema)
    return back.select("response_id", "fetched_at", F.size("jobs_results").alias("n_results"))
