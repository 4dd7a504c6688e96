"""Type the rows of a feed whose columns are all text, and name what keeps a row from loading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.plans.feed import ORDER_COLUMNS

_MOMENT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def typed_cells() -> dict[str, Column]:
    """The typed columns by name; a text that can't be read is null."""
    return {
        "timestamp": F.when(F.col("timestamp").rlike(_MOMENT), F.col("timestamp").try_cast("timestamp_ntz")),
        "salary": F.when(F.col("salary").rlike(_NUMBER), F.col("salary").try_cast("double")),
    }


def row_problems() -> Column:
    """The columns that keep a conformed text row from loading, joined by commas; null if it loads.

    Required columns must be filled. An empty time or pay is fine, an unreadable one isn't.
    """
    missing = [F.when(F.col(c).isNull() | ((F.col(c) == "") if c == "job_id" else F.lit(False)), c) for c in S.REQUIRED_COLUMNS]
    unreadable = [F.when((F.col(c) != "") & typed.isNull(), c) for c, typed in typed_cells().items()]
    names = F.concat_ws(",", *missing, *unreadable)
    return F.when(names != "", names)


def type_rows(text: DataFrame) -> DataFrame:
    """Conformed text rows with time and pay typed, and their ``problems``."""
    typed = typed_cells()
    return text.select(*ORDER_COLUMNS, *[typed.get(c, F.col(c)).alias(c) for c in S.STAGED_COLUMNS], row_problems().alias("problems"))
