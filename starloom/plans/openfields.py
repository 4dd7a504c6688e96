"""A posting store that keeps every field of a search result, also those that no schema names.

The fields that the loader works with are typed columns. All others lie in one
column ``further`` of type VARIANT, an object with a value for each field. Both
follow the same rule: a value given replaces the stored one whole, and an absent
or null field keeps it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.plans.store import RESULT_ORDER, upsert_responses
from starloom.sources.split import SplitTable

#: A landed response whose results keep all their fields.
OPEN_RESPONSE = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("jobs_results", T.ArrayType(T.VariantType())),
    ]
)
_KNOWN = [f.name for f in S.JOB_RESULT.fields]


def with_further(documents: DataFrame) -> DataFrame:
    """Documents of the plain store, without further fields yet."""
    return documents.select(*S.STORE_COLUMNS, F.lit(None).cast("variant").alias("further"))


def _fields(rows: DataFrame, column: str) -> DataFrame:
    """A row for each field of the object in ``column``, as ``key`` and ``value``, beside the other columns."""
    return rows.lateralJoin(rows.sparkSession.tvf.variant_explode(F.col(column).outer())).drop(column, "pos")


def upsert_open_responses(store: DataFrame, responses: DataFrame) -> DataFrame:
    """``store`` after the results of ``responses`` (of OPEN_RESPONSE) are folded in, field by field."""
    known = F.transform(
        "jobs_results",
        lambda r: F.struct(*[F.try_variant_get(r, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in S.JOB_RESULT.fields]),
    )
    documents = upsert_responses(store, responses.withColumn("jobs_results", known))

    results = responses.select("fetched_at", "response_id", F.posexplode("jobs_results").alias("pos", "result"))
    results = results.select(F.try_variant_get("result", "$.job_id", "string").alias("_id"), F.struct(F.lit(1).alias("new"), *RESULT_ORDER).alias("at"), "result")
    given = _fields(results.where("_id is not null"), "result").where(~F.col("key").isin(_KNOWN) & ~F.is_variant_null("value"))
    never = F.struct(F.lit(0).alias("new"), *[F.lit(None).cast(results.schema["at"].dataType[c].dataType).alias(c) for c in RESULT_ORDER])
    stored = _fields(store.select("_id", never.alias("at"), "further"), "further")
    last = stored.unionByName(given).groupBy("_id", "key").agg(F.max_by("value", "at").alias("value"))
    further = last.groupBy("_id").agg(F.to_variant_object(F.map_from_entries(F.collect_list(F.struct("key", "value")))).alias("further"))
    return documents.join(further, "_id", "left")


def further_fields(store: SplitTable) -> DataFrame:
    """``(_id, field, value)`` for every further field of every document; texts as they are, other values as JSON."""
    fields = _fields(store.rows().select("_id", "further"), "further")
    return fields.select("_id", F.col("key").alias("field"), F.col("value").cast("string").alias("value"))
