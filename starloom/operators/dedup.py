"""Order-aware deduplication: first row per key, distinct rows keeping the first copy.

Both are aggregations with ``min_by`` over an explicit order, not window sorts:
Spark combines partial results on the map side, so a key holding a third of all
rows is reduced in every task before the shuffle instead of being sorted whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def first_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per ``key``: the row that sorts first by ``order`` (ascending, nulls first).

    Rows with a null key form one group, as ``GROUP BY`` treats nulls as equal.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    picked = (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*others), _order_struct(order)).alias("_row"))
        .select(*keys, "_row.*")
    )
    return picked.select(*df.columns)


def distinct_keep_first(df: DataFrame, columns: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Drop rows repeating ``columns`` (nulls equal), keeping the columns of the first copy by ``order``.

    Columns outside ``columns`` (order or lineage columns) come from the first copy.
    """
    return first_per_key(df, list(columns), order)


def distinct_rows(df: DataFrame, fingerprint: Column | None = None) -> DataFrame:
    """The different rows of ``df``, each once; nulls equal each other, and so do NaNs and both zeros.

    Rows are grouped by a 64-bit ``fingerprint`` of all columns, and whole rows
    are compared only within a group. So long texts are not part of the shuffle
    key, and rows that share a fingerprint by chance stay apart. Repeats are
    dropped in every task before the shuffle.
    """
    columns = df.columns
    # A set of rows tells a negative zero from a positive one.
    numbers = [c for c, kind in df.dtypes if kind in ("float", "double")]
    df = df.withColumns({c: F.when(F.col(c) != 0, F.col(c)).when(F.col(c) == 0, F.lit(0).cast(df.schema[c].dataType)) for c in numbers})
    fingerprint = F.xxhash64(*columns) if fingerprint is None else fingerprint
    groups = df.groupBy(fingerprint.alias("_fingerprint")).agg(F.collect_set(F.struct(*columns)).alias("_rows"))
    return groups.select(F.explode("_rows").alias("_row")).select("_row.*")
