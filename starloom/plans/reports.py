"""Analyst reports over the loaded star: postings by company, board, place, schedule, pay, skill and day.

Fact keys resolve to names through the dimensions: an id stored under several
values resolves to the smallest value; a null or unknown key resolves to null,
which is a group of its own. Dimension lookups are one row per id, so the joins
never multiply fact rows; Spark broadcasts them when their measured size is
under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom import schemas as S
from starloom.functions.listtext import parse_list_text
from starloom.functions.text import strip_ws
from starloom.operators.dimensions import resolve_value
from starloom.sources.tables import TableFolder


def resolve_fact(fact: DataFrame, dims: dict[str, DataFrame], which: tuple[str, ...]) -> DataFrame:
    """Fact rows with the named dimension values (``company_name``, ``via``, ``city``, ``state``) added."""
    out = fact
    for table in which:
        value_col, key_col = S.DIMENSIONS[table]
        values = resolve_value(dims[table], value_col).withColumnRenamed("id", "_rid").withColumnRenamed("value", value_col)
        out = out.join(values, out[key_col] == values["_rid"], "left").drop("_rid")
    return out


def _fact_with(spark: SparkSession, tables: str, which: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    t = TableFolder(spark, tables)
    keys = tuple(S.DIMENSIONS[w][1] for w in which)
    fact = t.read("fact_job", list(dict.fromkeys(columns + keys)))
    return resolve_fact(fact, {w: t.read(w) for w in which}, which)


def with_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count / total``; the total is a scalar subquery over the (small) per-group counts."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def postings_per_company(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows and distinct postings per company."""
    f = _fact_with(spark, tables, ("dim_company",), ("job_id",))
    return f.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("job_id").alias("n_jobs")
    )


def postings_per_location(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows per (state, city), the 'anywhere' bucket included."""
    f = _fact_with(spark, tables, ("dim_state", "dim_city"), ())
    return f.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n_postings"))


def postings_per_board(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows and distinct hiring companies per job board."""
    f = _fact_with(spark, tables, ("dim_via", "dim_company"), ())
    return f.groupBy("via").agg(
        F.count(F.lit(1)).alias("n_postings"), F.count_distinct("company_name").alias("n_companies")
    )


def schedule_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows and their share per schedule type."""
    fact = TableFolder(spark, tables).read("fact_job", ["schedule_type"])
    counts = fact.groupBy("schedule_type").agg(F.count(F.lit(1)).alias("n_postings"))
    return with_share(counts, "n_postings", "share")


def remote_share_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per state: fact rows, rows marked work-from-home, and their share."""
    f = _fact_with(spark, tables, ("dim_state",), ("wfh",))
    is_remote = F.lower(strip_ws("wfh")) == F.lit("true")
    return (
        f.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n_postings"), F.count_if(is_remote).alias("n_remote"))
        .withColumn("remote_share", F.col("n_remote") / F.col("n_postings"))
    )


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    Values are first counted per (group, value), so a hot group is reduced to
    its distinct values before the per-group running count.
    """
    hist = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wg = Window.partitionBy(group)
    hist = hist.withColumn("_upto", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(wg))
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def covers(p: Column) -> Column:
        return (F.col("_upto") - F.col("_c") <= p) & (p < F.col("_upto"))

    picked = hist.groupBy(group).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("_lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("_hi"),
    )
    return picked.select(group, ((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def pay_summary_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Count, min, max, mean and exact median of pay per pay period (no conversion)."""
    fact = TableFolder(spark, tables).read("fact_job", ["salary_type", "salary"])
    paid = fact.where(F.col("salary").isNotNull() & ~F.isnan("salary"))
    stats = paid.groupBy("salary_type").agg(
        F.count(F.lit(1)).alias("n_postings"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.avg("salary").alias("avg_salary"),
    )
    med = exact_median(paid, "salary_type", "salary").withColumnRenamed("median", "median_salary")
    return stats.join(med, stats["salary_type"].eqNullSafe(med["salary_type"]), "left").select(
        stats["salary_type"], "n_postings", "min_salary", "max_salary", "avg_salary", "median_salary"
    )


def distinct_skills(skills: str) -> Column:
    """The skills of a list text, stripped and lower-cased, each once."""
    return F.array_distinct(F.transform(parse_list_text(skills), lambda s: F.lower(strip_ws(s))))


def skill_pay_premium(spark: SparkSession, tables: str) -> DataFrame:
    """Per skill and pay period: fact rows with pay, their median pay, and the median of all rows of that period."""
    fact = TableFolder(spark, tables).read("fact_job", ["skills", "salary_type", "salary"])
    paid = fact.where(F.col("salary").isNotNull() & ~F.isnan("salary"))
    # Structs as keys: a null period equals another.
    paid = paid.withColumn("period", F.struct("salary_type"))
    skilled = paid.select(F.explode(distinct_skills("skills")).alias("skill"), "period", "salary")
    skilled = skilled.select(F.struct("skill", "period").alias("asked"), "salary")
    counts = skilled.groupBy("asked").agg(F.count(F.lit(1)).alias("n_postings"))
    medians = exact_median(skilled, "asked", "salary").withColumnRenamed("median", "median_salary")
    overall = exact_median(paid, "period", "salary").withColumnRenamed("median", "median_all")
    per_skill = counts.join(medians, "asked").select("asked.skill", "asked.period", "n_postings", "median_salary")
    return per_skill.join(overall, "period").select("skill", "period.salary_type", "n_postings", "median_salary", "median_all")


def skill_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows listing each skill (stripped, lower-cased) at least once."""
    fact = TableFolder(spark, tables).read("fact_job", ["skills"])
    return (
        fact.select(F.explode(distinct_skills("skills")).alias("skill"))
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )


def skill_pairs(fact: DataFrame) -> DataFrame:
    """``(skill_a, skill_b, n_postings, lift)`` for all pairs of skills that a row of ``fact`` lists together.

    ``lift`` is how much more often the two meet than by chance. Rows with the
    same skills are counted first, so each list is paired once.
    """
    lists = fact.groupBy(F.array_sort(distinct_skills("skills")).alias("skills")).agg(F.count(F.lit(1)).alias("n")).where("size(skills) > 0")
    single = lists.select(F.explode("skills").alias("skill"), "n").groupBy("skill").agg(F.sum("n").alias("n"))
    firsts = lists.select("skills", "n", F.posexplode("skills").alias("at", "skill_a"))
    # The list is sorted, so what follows a skill is greater.
    pairs = firsts.select("skill_a", F.explode(F.expr("slice(skills, at + 2, size(skills))")).alias("skill_b"), "n")
    pairs = pairs.groupBy("skill_a", "skill_b").agg(F.sum("n").alias("n_postings"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("skill").alias(f"skill_{side}"), F.col("n").cast("double").alias(f"n_{side}")), f"skill_{side}")
    total = lists.agg(F.sum("n")).scalar()
    return pairs.select("skill_a", "skill_b", "n_postings", (F.col("n_postings") * total / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def skills_asked_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of skills that fact rows list together, and how much more often than by chance."""
    return skill_pairs(TableFolder(spark, tables).read("fact_job", ["skills"]))


def daily_loaded_postings(spark: SparkSession, tables: str) -> DataFrame:
    """Fact rows per UTC day of their timestamp, with a running total.

    The running total is a window over the per-day counts, one row per day.
    """
    fact = TableFolder(spark, tables).read("fact_job", ["timestamp"])
    per_day = (
        fact.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("cumulative", F.sum("n_postings").over(w).cast("bigint"))


def top_companies_per_state(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` companies with most fact rows in each state (ties: smaller name first).

    ``row_number() <= k`` lets Spark keep only the top rows per state in every
    task before the shuffle (a window group limit), so a hot state stays cheap.
    """
    f = _fact_with(spark, tables, ("dim_company", "dim_state"), ())
    counts = (
        f.where(F.col("company_name").isNotNull())
        .groupBy("state", "company_name")
        .agg(F.count(F.lit(1)).alias("n_postings"))
    )
    w = Window.partitionBy("state").orderBy(F.col("n_postings").desc(), F.col("company_name").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int"), "company_name", "n_postings")
    )


def company_board_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Per company: distinct boards used and the most used board (ties: smallest name)."""
    f = _fact_with(spark, tables, ("dim_company", "dim_via"), ())
    pairs = (
        f.where(F.col("company_name").isNotNull())
        .groupBy("company_name", "via")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return pairs.groupBy("company_name").agg(
        F.count("via").alias("n_boards"),
        F.min_by("via", F.when(F.col("via").isNotNull(), F.struct(-F.col("_n"), F.col("via")))).alias("top_board"),
    )


def posting_wide_view(spark: SparkSession, tables: str) -> DataFrame:
    """One row per fact row with company, board, city and state names resolved."""
    cols = ("job_id", "title", "schedule_type", "wfh", "timestamp", "salary_type", "salary")
    f = _fact_with(spark, tables, tuple(S.DIMENSIONS), cols)
    return f.select(
        "job_id", "company_name", "via", "city", "state", "title", "schedule_type", "wfh", "timestamp",
        "salary_type", "salary",
    )
