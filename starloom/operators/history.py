"""Running values over each key's rows in order, also for a key that holds a large part of all rows.

A window by key alone sorts a hot key in one task. Here the rows are cut into
ranges by key and order, so a hot key's rows lie in several blocks, each of
them a group of its own. What a block needs to know of the blocks before or
after it comes from one summary row for each block of a split key. Only the
first and the last key of a block can be split, so there are at most two such
rows for each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_block"


def ordered_blocks(df: DataFrame, key: str, order: Sequence[str], blocks: int | None = None) -> DataFrame:
    """``df`` with the number of each row's block, ascending by ``key``, then ``order`` (nulls first).

    The rows are checkpointed, since a second run could cut them elsewhere; this
    needs a checkpoint folder on the session. Without ``blocks``, Spark chooses
    how many there are.
    """
    cut = df.repartitionByRange(*([blocks] if blocks else []), key, *order)
    return cut.withColumn(BLOCK, F.spark_partition_id()).checkpoint()


def _split_parts(rows: DataFrame, key: str, *summaries: Column) -> DataFrame:
    """``summaries`` of each block's rows of every key that has rows in several blocks."""
    ends = rows.groupBy(BLOCK).agg(F.array_distinct(F.array(F.min(key), F.max(key))).alias("_ends"))
    split = ends.select(F.explode("_ends").alias(key)).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Fewer keys than blocks.
    return rows.join(F.broadcast(split.select(key)), key, "left_semi").groupBy(BLOCK, key).agg(*summaries)


def with_earlier_values(rows: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """``rows`` of ``ordered_blocks`` with a struct ``before``: each field's last non-null value in the key's earlier rows.

    ``order`` must be unique within a key, and ``key`` never null.
    """
    place = F.struct(*order)
    parts = _split_parts(rows, key, *[F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f) for f in fields])
    earlier_blocks = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(BLOCK, key, F.struct(*[F.last(f, ignorenulls=True).over(earlier_blocks).alias(f) for f in fields]).alias("_carried"))
    earlier_rows = Window.partitionBy(BLOCK, key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    before = [F.coalesce(F.last(f, ignorenulls=True).over(earlier_rows), F.col(f"_carried.{f}")).alias(f) for f in fields]
    return rows.join(carried, [BLOCK, key], "left").withColumn("before", F.struct(*before)).drop("_carried")


def with_number_and_next(rows: DataFrame, key: str, time: str, number: str, following: str) -> DataFrame:
    """``rows`` with their place in the key's order of ``time``, from 1, and the next row's ``time`` (null for the last).

    ``rows`` are some or all rows of ``ordered_blocks`` by ``time``. Within a key,
    times are unique, and only the first may be null.
    """
    parts = _split_parts(rows, key, F.count(F.lit(1)).alias("_n"), F.min(time).alias("_from"))
    by_block = Window.partitionBy(key).orderBy(BLOCK)
    earlier = F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    carried = parts.select(BLOCK, key, earlier.alias("_earlier"), F.lead("_from").over(by_block).alias("_later"))
    in_block = Window.partitionBy(BLOCK, key).orderBy(time)
    place = F.row_number().over(in_block) + F.coalesce("_earlier", F.lit(0))
    after = F.coalesce(F.lead(time).over(in_block), "_later")
    return rows.join(carried, [BLOCK, key], "left").withColumns({number: place.cast("int"), following: after}).drop("_earlier", "_later")
