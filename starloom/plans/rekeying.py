"""Changing dimension keys: which facts would move, before anything is moved, and the clean-up that moves them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.text import null_na_words, remove_literal
from starloom.operators.dedup import distinct_rows
from starloom.operators.dimensions import attach_key, dimension_lookup, resolve_value
from starloom.operators.quality import null_words
from starloom.plans.feed import valid_feed_rows
from starloom.plans.load import STAR_TABLES, seed_from_tables
from starloom.plans.staging import LOWERED_NA_WORDS
from starloom.plans.star import read_dimensions
from starloom.sources.tables import TableFolder
from starloom.sources.warehouse import Warehouse


def moved_facts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows, per dimension, whose key is not the smallest id of the value it stands for.

    An id with several values stands for the smallest. All dimensions' moves
    are one table, so the facts are read and joined once.
    """
    moves = []
    for table, (value_col, _key) in S.DIMENSIONS.items():
        held, kept = resolve_value(dims[table], value_col).alias("h"), dimension_lookup(dims[table], value_col).alias("k")
        both = held.join(kept, F.col("h.value").eqNullSafe(F.col("k.value"))).where("h.id != k.stored_id")
        moves.append(both.select(F.lit(S.DIMENSION_NAMES[table]).alias("dimension"), "h.value", F.col("h.id").alias("old_id"), F.col("k.stored_id").alias("new_id")))
    keys = [F.struct(F.lit(S.DIMENSION_NAMES[t]).alias("dimension"), F.col(key).alias("old_id")) for t, (_value, key) in S.DIMENSIONS.items()]
    each = fact.select("job_id", F.explode(F.array(*keys)).alias("_key")).select("job_id", "_key.*")
    return each.join(reduce(DataFrame.unionByName, moves), ["dimension", "old_id"]).select("job_id", "dimension", "value", "old_id", "new_id")


def changed_boards(raw: DataFrame, dim_via: DataFrame, fact: DataFrame) -> DataFrame:
    """Board values that differ if only a leading 'via' is removed from the board text, with both keys and the facts affected."""

    def cleaned(board: Column) -> Column:
        return null_na_words(F.lower(board), LOWERED_NA_WORDS)

    boards = null_words(valid_feed_rows(raw).select("via"), ["via"])
    pairs = boards.groupBy(
        cleaned(remove_literal("via", "via")).alias("old_value"), cleaned(F.regexp_replace("via", r"\Avia", "")).alias("new_value")
    ).agg(F.count(F.lit(1)).alias("n_records"))
    pairs = pairs.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    keyed = attach_key(attach_key(pairs, dim_via, "old_value", "old_id", "via"), dim_via, "new_value", "new_id", "via")

    # As a struct, a null value equals another.
    keyed = keyed.withColumn("_old", F.struct(F.col("old_value").alias("value")))
    stored = dim_via.select(F.struct(F.col("via").alias("value")).alias("_old"), F.col("id").alias("via_id"))
    ids = keyed.select("_old", F.col("old_id").alias("via_id")).unionByName(stored).distinct()
    held = fact.groupBy("via_id").agg(F.count(F.lit(1)).alias("_n"))
    facts = ids.join(held, "via_id").groupBy("_old").agg(F.sum("_n").alias("_n"))
    return keyed.join(facts, "_old", "left").select(
        "old_value", "new_value", "old_id", "new_id", "n_records", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_facts")
    )


def consolidate(wh: Warehouse, run: str = "consolidate") -> None:
    """Leave one id per dimension value, give facts that id, and drop exact copies of facts.

    An id with several values belongs to the smallest (null only if it has no
    other), and a value keeps the smallest id that belongs to it. The facts are
    replaced first: the ids that they then hold mean the same in the old
    dimensions, so a stopped job can be run again.
    """
    facts, members = wh.table("fact_job"), {}
    for table, (value_col, key) in S.DIMENSIONS.items():
        held = wh.write_intermediate(f"{run}/{table}", resolve_value(wh.table(table), value_col))
        members[table] = dimension_lookup(held, "value")
        kept = members[table].withColumnRenamed("value", "_value")
        moved = held.join(kept, F.col("value").eqNullSafe(F.col("_value"))).where("id != stored_id")
        facts = facts.join(moved.select(F.col("id").alias(key), F.col("stored_id").alias("_new")), key, "left")
        facts = facts.withColumn(key, F.coalesce("_new", key)).drop("_new")
    wh.replace("fact_job", distinct_rows(facts.select(*S.FACT_COLUMNS)))
    for table, (value_col, _key) in S.DIMENSIONS.items():
        wh.replace(table, members[table].select(F.col("stored_id").alias("id"), F.col("value").alias(value_col)))


# ---------------------------------------------------------------------------
# Queries over the folder of input tables.
# ---------------------------------------------------------------------------


def dimension_dedup_plan(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows that would move if each dimension value kept only its smallest id."""
    t = TableFolder(spark, tables)
    return moved_facts(t.read("fact_job", ["job_id", *(key for _value, key in S.DIMENSIONS.values())]), read_dimensions(t))


def board_key_migration(spark: SparkSession, tables: str) -> DataFrame:
    """Board values and keys that would change if only a leading 'via' were removed."""
    t = TableFolder(spark, tables)
    return changed_boards(t.raw_postings, t.dim_via, t.read("fact_job", ["via_id"]))


def consolidate_star(spark: SparkSession, tables: str) -> DataFrame:
    """The fact table after the star is consolidated: one id per dimension value, no exact copies of facts."""
    wh = seed_from_tables(spark, tables, names=STAR_TABLES)
    consolidate(wh)
    return wh.table("fact_job").select(*S.FACT_COLUMNS)
