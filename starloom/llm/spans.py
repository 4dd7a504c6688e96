"""Spans found in texts: a column of (kind, start, end, score), and its digest forms.

Positions are code points; the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def with_spans(docs: DataFrame, text_col: str, spans_col: str, finder: Callable[[], Callable[[str], Iterable[Span]]]) -> DataFrame:
    """``docs`` with the spans that the finder sees in each whole text; all other columns pass through.

    ``finder`` is called once in each task and returns the function for a
    text. A null or empty text has no spans. An existing column ``spans_col``
    is replaced.
    """
    docs = docs.drop(spans_col)
    names, text_at = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = finder()
        for batch in batches:
            texts = batch.column(text_at)
            found = [[s._asdict() for s in find(texts[i].as_py())] if texts[i].is_valid else [] for i in range(len(texts))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, _ARROW)], [*names, spans_col])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(spans_col, SPANS)]))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: Column | str) -> Column:
    """``kind:start:end`` of each span, joined by commas in the order of the column."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: str, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(list(kinds)))
