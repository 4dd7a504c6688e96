"""Column-level operators: drop by pattern or name, rename by position, conform to a schema."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class SchemaMismatch(ValueError):
    """The input lacks a column the operator needs, or has the wrong number of columns."""


def drop_by_pattern(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """Drop every column whose name matches the regular expression ``pattern``."""
    rx = re.compile(pattern)
    return df.drop(*[c for c in df.columns if rx.search(c) and c not in keep])


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; every one of them must exist."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise SchemaMismatch(f"columns to drop are missing: {missing}")
    return df.drop(*names)


def rename_positional(df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Give the columns other than ``keep`` the ``names``, by position.

    Any other number of columns is an error, as a feed with a column too many or
    too few would otherwise load values under the wrong names.
    """
    data_cols = [c for c in df.columns if c not in keep]
    if len(data_cols) != len(names):
        raise SchemaMismatch(f"expected {len(names)} columns to rename, found {len(data_cols)}: {data_cols}")
    return df.select(*[F.col(c) for c in keep], *[F.col(s).alias(d) for s, d in zip(data_cols, names)])


def conform_columns(df: DataFrame, columns: Sequence[str], types: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order; an absent column becomes a typed null."""
    types = types or {}
    out = []
    for c in columns:
        if c in df.columns:
            out.append(F.col(c))
        else:
            out.append(F.lit(None).cast(types.get(c, "string")).alias(c))
    return df.select(*out)
