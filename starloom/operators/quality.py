"""Row-quality operators: conform cells, flag incomplete rows, render the exception log text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import NA_WORDS, conform_text, null_na_words

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def conform_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NA words become null and white space is stripped in string columns; NaN doubles become null.

    Other types pass through. Column order is kept.
    """
    columns = set(columns or df.columns)
    kinds = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in df.columns:
        kind = kinds[name]
        if name in columns and isinstance(kind, T.StringType):
            out.append(conform_text(name).alias(name))
        elif name in columns and isinstance(kind, (T.DoubleType, T.FloatType)):
            out.append(F.when(~F.isnan(name), F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def null_words(df: DataFrame, columns: Sequence[str], words: Sequence[str] = NA_WORDS) -> DataFrame:
    """Null cells that are exactly one of ``words`` (empty string included) in ``columns``."""
    columns = set(columns)
    return df.select(*[null_na_words(c, words).alias(c) if c in columns else F.col(c) for c in df.columns])


def missing_any(required: Sequence[str], non_empty: Sequence[str] = ()) -> Column:
    """True when any ``required`` column is null or any ``non_empty`` column is ''."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    for c in non_empty:
        cond = cond | (F.col(c) == F.lit(""))
    return cond


def flag_rows(df: DataFrame, required: Sequence[str], non_empty: Sequence[str] = (), name: str = "quarantined") -> DataFrame:
    """Add a boolean column that marks incomplete rows; the two classes partition the input."""
    return df.withColumn(name, missing_any(required, non_empty))


def double_text(c: Column | str) -> Column:
    """Shortest decimal text of a double that reads back to the same value (no exponent)."""
    c = F.col(c) if isinstance(c, str) else c
    # The JVM writes some large and small numbers with a digit too many, so 15 and 16 digits are tried first.
    s = c.cast("string")
    shorter = [F.replace(F.upper(F.format_string(f"%.{n}e", c)), F.lit("+")) for n in (14, 15)]
    s = F.when(s.contains("E"), F.coalesce(*[F.when(t.try_cast("double") == c, t) for t in shorter], s)).otherwise(s)
    # These come as d.dddE±n: their digits are set around the point at its place.
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.replace(F.regexp_extract(s, r"^-?([0-9.]+)E", 1), F.lit(".")), "(?<=.)0+$", "")
    power = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    zeros = F.repeat(F.lit("0"), F.greatest(power + 1 - F.length(digits), F.lit(0)))
    whole = F.concat(F.substring(digits, F.lit(1), power + 1), zeros)
    rest = F.when(F.length(digits) > power + 1, F.substring(digits, power + 2, F.length(digits))).otherwise(F.lit("0"))
    large = F.concat(sign, whole, F.lit("."), rest)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(F.isnan(c), F.lit("nan")).when(~s.contains("E"), s).when(power >= 0, large).otherwise(small)


def as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Render ``columns`` as text: timestamps with microseconds, doubles as shortest decimals."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in columns:
        kind = kinds[c]
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            out.append(F.date_format(c, TIMESTAMP_TEXT_FORMAT).alias(c))
        elif isinstance(kind, (T.DoubleType, T.FloatType)):
            out.append(double_text(c).alias(c))
        else:
            out.append(F.col(c).cast("string").alias(c))
    return df.select(*out)
