"""Streaming fold of landed search responses into the keyed posting store.

Each micro-batch reads the lines of newly landed JSON files, folds the whole
responses among them into the store and keeps the broken lines apart. The store
is split by key, so a batch rewrites only the parts that hold its postings. The
new version notes the stream and the batch it applied, in the same commit. A
batch replayed after a failure therefore finds itself applied and does nothing,
and one that failed half-way left no trace.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.store import fold_lines, open_store
from starloom.sources.warehouse import Warehouse


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a running stream keeps in its checkpoint; a new checkpoint has a new one."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def batch_limit(files: int | None = None) -> dict[str, str]:
    """Reader options that take the oldest files first, and in each batch so many files or, by default, a gigabyte of them."""
    limit = {"maxFilesPerTrigger": str(files)} if files else {"maxBytesPerTrigger": str(1 << 30)}
    return {"latestFirst": "false", **limit}


def response_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the lines of JSON files landing under ``folder``, oldest first."""
    return spark.readStream.options(lineSep="\n", **batch_limit(files_per_batch)).text(folder)


def start_store_upsert(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start folding landed responses into the split store of a warehouse."""
    wh = Warehouse(spark, warehouse)

    def fold(lines: DataFrame, batch: int) -> None:
        fold_lines(open_store(wh), lines, schema, stream_id(spark, checkpoint), batch)

    writer = response_stream(spark, landing, files_per_batch).writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
