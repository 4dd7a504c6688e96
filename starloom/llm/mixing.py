"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate, the number of times that the mix should take it.
Among all rates that bring each source to its target number of words, entropy
balancing picks those closest to taking every document once. They have the form
``exp(tilt * size)`` with one tilt for each source, the solution of the convex
dual problem, found by Newton's method for all sources in parallel. No rate
exceeds a cap.

Rates depend on source and size alone, so the table is first reduced to the
number of documents of each size in each source. Rates are then rounded to whole copies along the sizes, so that
what is rounded up in one document is rounded down in the next of like size,
and each source stays within about one long document of its target.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir
from starloom.sources.tables import read_table

#: A copy count never exceeds this, nor a target this many times its source's size.
MOST_COPIES = 3
#: Relative error of a source's rates at which the search for its tilt ends.
TOLERANCE = 1e-3
#: Times that the rest which rounding leaves in a source is made up by one document.
CORRECTIONS = 2
#: Documents of one source and size are ranked in this many groups.
RANK_GROUPS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, LF, VT, FF and CR; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """``(source, source_size, target)`` for sources of these sizes; ``source`` is a struct of its ``name``.

    The sources in order of code points, null last, take the weights in turn and
    share the size of all. A target stops at ``most`` times the size of its
    source; what is over is shared again by weight among the others.
    """
    # One row for each source.
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source.name").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    # A source is full from the level (words for each unit of weight) at which its target meets its limit. In order
    # of that level, all up to some source are full, and the others share what these leave.
    table = sources.withColumn("weight", weight.cast("double")).withColumn("limit", F.col("source_size") * float(most))
    by_level = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source.name").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    table = table.withColumn("level", left / weight_left)
    table = table.withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    open_level = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("full"), F.col("limit")).otherwise(open_level * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def solve_tilt(size: np.ndarray, n: np.ndarray, target: float, most: int = MOST_COPIES) -> tuple[float, float]:
    """``(unit, tilt)`` for which ``n`` documents of each size, at rates ``min(most, exp(tilt * size / unit))``, have ``target`` words.

    Newton's method on the logarithm of the words taken, which is nearly a
    straight line over the tilt, within a bracket that halves whenever a step
    would leave it.
    """
    words = (size * n).astype(float)
    unit = words.sum() / n.sum()
    x, cap = size / unit, np.log(most)
    low, high, tilt = -1000.0, cap / x.min() + 1, 0.0
    if target >= words.sum() * (most - TOLERANCE):
        return unit, high
    while high - low > 1e-12:
        rate = np.exp(np.minimum(tilt * x, cap))
        taken = (words * rate).sum()
        if abs(taken - target) <= TOLERANCE * target:
            break
        low, high = (low, tilt) if taken > target else (tilt, high)
        slope = (words * rate * x)[tilt * x < cap].sum()
        step = tilt - np.log(taken / target) * taken / slope if slope > 0 and taken > 0 else low
        tilt = step if low < step < high else (low + high) / 2
    return unit, tilt


def _tilts(sizes: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``(source, unit, tilt)``. A source is one group of its distinct sizes, which follow its longest text, not its rows."""

    def solve(group: pa.Table) -> pa.Table:
        group = group.sort_by("size")  # sums of floating-point numbers depend on their order
        unit, tilt = solve_tilt(group["size"].to_numpy(), group["n"].to_numpy(), group["target"][0].as_py(), most)
        return pa.table({"source": group["source"].slice(0, 1), "unit": [unit], "tilt": [tilt]})

    kind = sizes.schema["source"].dataType.simpleString()
    grouped = sizes.join(targets.select("source", "target"), "source").groupBy("source")
    return grouped.applyInArrow(solve, f"source {kind}, unit double, tilt double")


def _corrected(each: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """One more or one less copy, in each source, of the document whose size is closest to what rounding left over.

    A row is told from all others of its source by size, part and place, also if it repeats another.
    """
    taken = each.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"))
    off = targets.join(taken, "source").select("source", (F.col("target") - F.col("taken")).alias("off"))
    rest = F.abs(F.abs("off") - F.col("size"))
    possible = (rest < F.abs("off")) & F.when(F.col("off") > 0, F.col("copies") < most).otherwise(F.col("copies") > 0)
    row = F.struct("size", "part", "place")
    best = each.join(off, "source").where(possible).groupBy("source").agg(
        F.min(F.struct(rest.alias("rest"), row.alias("row"), F.signum("off").cast("long").alias("more"))).alias("best")
    )
    chosen = best.select("source", F.col("best.row").alias("chosen"), "best.more")
    copies = F.col("copies") + F.when(row == F.col("chosen"), F.col("more")).otherwise(0)
    return each.join(chosen, "source", "left").select("id", "source", "size", "part", "place", copies.alias("copies"))


def _copies(docs: DataFrame, id_col: str, text_col: str, source_col: str, most: int) -> DataFrame:
    """``(id, source, size, copies, source_size, target)`` for each row; ``source`` is a struct of its ``name``."""
    checkpoint_dir(docs.sparkSession)
    # As a struct, a null source equals another and joins like any name.
    sized = docs.select(
        F.col(id_col).alias("id"), F.struct(F.col(source_col).alias("name")).alias("source"), word_count(F.col(text_col)).alias("size")
    )
    sized = sized.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(RANK_GROUPS))).checkpoint()
    parts = sized.groupBy("source", "size", "part").agg(F.count("*").alias("n")).checkpoint()
    sizes = parts.where("size > 0").groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cyclic_targets(sources, most=most).checkpoint()
    tilts = _tilts(sizes, targets, most)

    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.log(F.lit(float(most)))))
    rated = sizes.join(tilts, "source").select("source", "size", "n", rate.alias("rate"))
    # Copies over all documents up to a place follow the sum of their rates, so they are spread along the sizes.
    so_far = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    rated = rated.withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(so_far), F.lit(0.0))).drop("n")
    in_size = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranked = parts.withColumn("offset", F.coalesce(F.sum("n").over(in_size), F.lit(0)))
    placed = ranked.drop("n").join(rated, ["source", "size"], "left")
    place = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("id", F.lit(1)), "id"))
    each = sized.withColumn("place", place).join(placed, ["source", "size", "part"])
    end = F.col("before") + (F.col("offset") + F.col("place")) * F.col("rate")
    copies = F.floor(end + 0.5) - F.floor(end - F.col("rate") + 0.5)
    each = each.select("id", "source", "size", "part", "place", F.coalesce(F.least(copies, F.lit(most)), F.lit(1)).cast("long").alias("copies"))
    for _ in range(CORRECTIONS):
        each = _corrected(each.checkpoint(), targets, most)
    return each.join(targets, "source").select("id", "source", "size", "copies", "source_size", "target")


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """``(id, size, source_size, target, copies, taken)``: how often the mix takes each document.

    ``size`` is the number of words, ``source_size`` that of all documents of
    the source, ``target`` the words the mix should take from it, and ``taken``
    what it takes from this document: ``copies`` times its size. A document
    without words is taken once. Null sources are one source. Results follow
    from the rows alone, so reruns agree; rows equal in id, source and size may
    swap their copies.
    """
    mixed = _copies(docs, id_col, text_col, source_col, most)
    return mixed.select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", most: int = MOST_COPIES) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as it is taken, all columns unchanged.

    Rows equal in id, source and size share their copies: each is taken their
    mean number of times, rounded up or down at random with a fixed seed.
    """
    key = F.struct("id", "source", "size").alias("key")
    shared = _copies(docs, id_col, text_col, source_col, most).groupBy(key).agg(F.avg("copies").alias("copies")).where("copies != 1")
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct(F.col(id_col).alias("id"), F.struct(F.col(source_col).alias("name")).alias("source"), word_count(F.col(text_col)).alias("size")).alias("key"),
        F.rand(7).alias("chance"),
    )
    often = F.floor(F.coalesce("copies", F.lit(1.0)) + F.col("chance")).cast("int")
    return rows.join(shared, "key", "left").select("row", F.explode(F.array_repeat(F.lit(1), often))).select("row.*")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mix_documents(read_table(spark, tables, "documents"))
