"""Streaming loads of the postings feed as CSV files land.

Each micro-batch is a ``foreachBatch`` call over the records of newly landed
files, oldest first: whole files up to a size, so a backlog of many small files
takes few batches. Progress lives in the stream checkpoint; every write a batch makes is idempotent, so a batch that is
replayed after a failure changes nothing:

* the star load appends only members and job ids the warehouse lacks, and a
  per-batch load log is written once under ``_work/load_log``, under the ids of stream and batch;
* validation counts are written to ``_work/validation_counts`` under the same ids, replacing
  any earlier attempt of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas as S
from starloom.plans.feed import validate_feed
from starloom.plans.load import load_star
from starloom.plans.staging import stage
from starloom.plans.star import build_increment, new_rows
from starloom.sources.csvio import read_options
from starloom.sources.warehouse import Warehouse
from starloom.streaming.store import batch_limit, stream_id


def feed_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream of feed records from CSV files landing under ``folder``, oldest file first."""
    return spark.readStream.schema(schema).options(**read_options(), **batch_limit(files_per_batch)).csv(folder)


def load_feed_batch(wh: Warehouse, batch: DataFrame, batch_id: int, stream: str) -> None:
    """Load one micro-batch of a stream of feed records into the star; safe to replay.

    ``_file`` is a struct of the time at which the file arrived and its ``path``. So the
    first record of a posting is that of the earliest file, as if files were loaded one by one.
    """
    log_path = f"load_log/stream={stream}/batch={batch_id:09d}"
    run = f"stream={stream}/batch={batch_id:09d}"
    fresh = wh.write_intermediate(f"{run}/fresh", new_rows(stage(None, batch), wh.table("fact_job", ["job_id"])))
    if not wh.has_intermediate(log_path):
        # The ids this batch adds, with the file that delivered each, written before any append.
        log = fresh.groupBy("job_id").agg(F.min("_file")["path"].alias("first_file"))
        wh.write_intermediate(log_path, log)
    load_star(wh, build_increment(fresh, {t: wh.table(t) for t in S.DIMENSIONS}), run)


def start_feed_star_load(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the file-triggered star load: each landed feed file is loaded once, in arrival order."""
    wh = Warehouse(spark, warehouse)
    arrival = F.struct(F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("_file").alias("path"))
    writer = (
        feed_stream(spark, landing, schema, files_per_batch)
        .withColumn("_file", arrival)
        .writeStream.foreachBatch(lambda df, bid: load_feed_batch(wh, df, bid, stream_id(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_by_stream(wh: Warehouse) -> DataFrame:
    """``(job_id, first_file)`` for every posting the stream appended."""
    if not wh.intermediate_exists("load_log"):
        return wh.spark.createDataFrame([], "job_id string, first_file string")
    return wh.read_intermediate("load_log").select("job_id", "first_file")


def count_feed_batch(wh: Warehouse, batch: DataFrame, batch_id: int, stream: str) -> None:
    """Valid and quarantined records per file of one micro-batch of a stream; a replay rewrites the same rows."""
    v = validate_feed(batch)
    counts = v.groupBy("_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("quarantined")).alias("n_valid"),
        F.count_if(F.col("quarantined")).alias("n_quarantined"),
    )
    wh.write_intermediate(f"validation_counts/stream={stream}/batch={batch_id:09d}", counts)


def start_validation_counts(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start counting valid and quarantined records per landed feed file."""
    wh = Warehouse(spark, warehouse)
    writer = (
        feed_stream(spark, landing, schema, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: count_feed_batch(wh, df, bid, stream_id(spark, checkpoint)))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def validation_counts(wh: Warehouse) -> DataFrame:
    """Per file: records, valid and quarantined, over all batches so far."""
    if not wh.intermediate_exists("validation_counts"):
        return wh.spark.createDataFrame([], "_file string, n_rows bigint, n_valid bigint, n_quarantined bigint")
    counts = wh.read_intermediate("validation_counts")
    return counts.groupBy("_file").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "n_valid", "n_quarantined")]
    )
