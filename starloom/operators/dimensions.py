"""Dimension key resolution: swap a value for its stored id, or mint a deterministic one.

A dimension is ``(id, value)``, insert-only. A value stored under several ids
resolves to the smallest id; the null value matches the null member. A value the
dimension lacks gets the UUIDv5 of its text, so re-running a load, or loading
the same value from two places, yields the same key without coordination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import uuid5


def dimension_lookup(dim: DataFrame, value_col: str, id_col: str = "id") -> DataFrame:
    """``(value, stored_id)``: one row per stored value (null included), its smallest id."""
    return dim.groupBy(F.col(value_col).alias("value")).agg(F.min(id_col).alias("stored_id"))


def attach_key(df: DataFrame, dim: DataFrame, value_col: str, key_col: str, dim_value_col: str | None = None) -> DataFrame:
    """Add ``key_col``: the stored id of the row's value, else the value's UUIDv5.

    The lookup is a left join on the value, null-safe, against a table with one
    row per value, so it never multiplies rows. Spark broadcasts the lookup
    when its measured size is under the broadcast threshold and shuffles both
    sides otherwise; adaptive execution splits skewed values.
    """
    lookup = dimension_lookup(dim, dim_value_col or value_col)
    lk = lookup.alias("lk")
    joined = df.alias("d").join(lk, F.col(f"d.{value_col}").eqNullSafe(F.col("lk.value")), "left")
    key = F.coalesce(F.col("lk.stored_id"), uuid5(F.col(f"d.{value_col}")))
    return joined.select(*[F.col(f"d.{c}") for c in df.columns], key.alias(key_col))


def new_members(df: DataFrame, dim: DataFrame, value_col: str, dim_value_col: str | None = None) -> DataFrame:
    """``(id, value)`` for each distinct value of ``df`` that the dimension does not hold."""
    values = df.select(F.col(value_col).alias("value")).distinct()
    stored = dim.select(F.col(dim_value_col or value_col).alias("value")).distinct()
    fresh = values.alias("v").join(stored.alias("s"), F.col("v.value").eqNullSafe(F.col("s.value")), "left_anti")
    return fresh.select(uuid5(F.col("value")).alias("id"), F.col("value"))


def resolve_value(dim: DataFrame, value_col: str, id_col: str = "id") -> DataFrame:
    """``(id, value)``: each stored id with the smallest value stored under it.

    Used to turn fact keys back into names; an id stored twice resolves once.
    """
    return dim.groupBy(F.col(id_col).alias("id")).agg(F.min(value_col).alias("value"))
