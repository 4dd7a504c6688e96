"""Keyed document operators: explode response envelopes, fold updates into a store, flatten documents.

The store holds the latest state of every posting seen, one document per key.
An update replaces each top-level field it carries (non-null) whole and keeps
the rest; the last update by sequence wins field by field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.listtext import list_text
from starloom.functions.text import strip_ws


def explode_results(responses: DataFrame, array_col: str = "jobs_results", keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element with its 0-based ``pos``; null or empty arrays give none.

    The element's fields become top-level columns next to the ``keep`` columns.
    """
    exploded = responses.select(*keep, F.posexplode(array_col).alias("pos", "_el"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), "_el.*")


def fold_updates(
    store: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Sequence[str],
    seq: Sequence[str | Column],
    stamp: str | Column,
    stamp_col: str = "timestamp",
) -> DataFrame:
    """Apply ``updates`` to ``store`` and return the whole new store, one row per key.

    ``updates`` has ``key``, the ``fields`` and the ordering columns ``seq``. For
    each key and field the result is the value of the last update (by ``seq``)
    that carries it non-null, else the stored value. ``stamp_col`` becomes
    ``stamp`` of the key's last update; untouched keys keep their row. Updates
    with a null key are skipped.

    It is one aggregation over the union of store and updates: ``max_by`` keeps
    partial results per task, so a key updated in a third of all rows is
    combined before the shuffle.
    """
    seq_cols = [F.col(c) if isinstance(c, str) else c for c in seq]
    stamp = F.col(stamp) if isinstance(stamp, str) else stamp
    # Store rows order before every update: rank 0 vs 1, then the update sequence.
    upd = updates.where(F.col(key).isNotNull()).select(
        F.col(key).alias(key),
        *[F.col(f) for f in fields],
        stamp.alias(stamp_col),
        F.struct(F.lit(1).alias("_r"), *[c.alias(f"_s{i}") for i, c in enumerate(seq_cols)]).alias("_seq"),
    )
    null_seq = [F.lit(None).cast(upd.schema["_seq"].dataType[f"_s{i}"].dataType) for i in range(len(seq_cols))]
    old = store.select(
        F.col(key),
        *[F.col(f) for f in fields],
        F.col(stamp_col),
        F.struct(F.lit(0).alias("_r"), *[c.alias(f"_s{i}") for i, c in enumerate(null_seq)]).alias("_seq"),
    )
    both = old.unionByName(upd)
    aggs = [F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_seq"))).alias(f) for f in fields]
    aggs.append(F.max_by(F.col(stamp_col), F.col("_seq")).alias(stamp_col))
    return both.groupBy(key).agg(*aggs).select(key, *fields, stamp_col)


def flatten_documents(docs: DataFrame, key: str = "_id", keep: Sequence[str] = ()) -> DataFrame:
    """Project posting documents to flat staged columns.

    The key and text fields are stripped of white space, ``extensions`` becomes
    list text, ``posted_at`` and ``schedule_type`` come from the optional
    ``detected_extensions``; feed-only columns are typed nulls. ``keep`` columns
    are carried in front unchanged.
    """
    return docs.select(
        *keep,
        strip_ws(key).alias("job_id"),
        *[strip_ws(c).alias(c) for c in ("title", "company_name", "location", "via", "description")],
        list_text("extensions").alias("extensions"),
        F.col("detected_extensions.posted_at").alias("posted_at"),
        F.col("detected_extensions.schedule_type").alias("schedule_type"),
        F.lit(None).cast("string").alias("wfh"),
        F.col("timestamp"),
        F.lit(None).cast("string").alias("salary_type"),
        F.lit(None).cast("double").alias("salary"),
    )


def compare_stores(before: DataFrame, after: DataFrame, key: str, fields: Sequence[str], keys: DataFrame) -> DataFrame:
    """Per key in ``keys``: 'inserted' (absent before), 'updated' (a field differs), else 'unchanged'.

    Fields are compared null-safely, nested values included.
    """
    b = before.select(F.col(key).alias("_k"), F.struct(*fields).alias("_before"))
    a = after.select(F.col(key).alias("_k"), F.struct(*fields).alias("_after"))
    k = keys.select(F.col(key).alias("_k")).distinct()
    j = k.join(a, "_k", "inner").join(b, "_k", "left")
    outcome = (
        F.when(F.col("_before").isNull(), F.lit("inserted"))
        .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(F.col("_k").alias(key), outcome.alias("outcome"))
