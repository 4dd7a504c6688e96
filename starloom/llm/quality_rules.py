"""Quality rules whose thresholds follow the data: outliers of each source and language are filtered.

Fixed limits on symbols, repetition or word length fit one kind of text and
fail on the next. Here every language within a source sets its own, from
quantile sketches (KLL) of its documents. Sketches merge: each task sketches
what it reads, and groups too small to judge by themselves take the sketch of
their language, or of everything. The limits are then joined to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.measures import characters_in_words, full_lines, in_repeated_windows, per_text, repeated_lines, symbols
from starloom.llm.words import Words, slices
from starloom.session import checkpoint_dir
from starloom.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Ratios under the adaptive limits. The number is the least distance between a limit and the quartile
#: it is measured from: differences below it are ordinary in any text. It decides for what most texts lack,
#: symbols and repeats, whose quartiles coincide. Good texts repeat up to a third of their lines.
RATIOS = {"word_length": 0.5, "symbol_share": 0.25, "repeat_share": 0.4, "dup_line_share": 0.4}
#: Ratios of which too little counts as well.
TWO_SIDED = ("word_length",)
#: Interquartile ranges from the quartile to the limit, and documents that a group needs for limits of its own.
REACH, LEAST_DOCUMENTS = 6.0, 100


def text_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` without its text, with the counts of ``COUNTS`` for each row, and ``n_lines``, its lines with a word."""
    others = [c for c in docs.columns if c != text_col]
    docs = docs.select(*others, text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(len(others))):
                words = Words(texts)
                repeated = in_repeated_windows(words, words.hashes())
                counts = [words.counts, characters_in_words(words), symbols(words), repeated_lines(words), per_text(repeated, words.first), full_lines(words)]
                passed = batch.slice(row, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*passed, *[pa.array(c, pa.int64()) for c in counts]], [*others, *COUNTS, "n_lines"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]]
    return docs.mapInArrow(count, ", ".join([*kinds, *[f"{c} long" for c in (*COUNTS, "n_lines")]]))


def _ratios() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbol_share": F.col("n_symbols") / words,
        "repeat_share": F.col("n_repeat_words") / words,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def adaptive_limits(measured: DataFrame, keys: list[str], least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``(*keys, <ratio>_low, <ratio>_high)`` for each group of ``keys``, null keys included.

    A group of fewer than ``least`` documents takes the limits of all groups
    with its first key, and if those are too few, the limits of all documents.
    """
    sketches = measured.groupBy(*keys).agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS]).withColumn("_all", F.lit(1)).checkpoint()

    def merged(suffix: str, *by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias(f"n_{suffix}"), *[F.kll_merge_agg_double(r).alias(f"{r}_{suffix}") for r in RATIOS])

    wide = merged("wide", keys[0]).withColumnRenamed(keys[0], "_key")
    joined = sketches.join(wide, F.col(keys[0]).eqNullSafe(F.col("_key")), "left").join(merged("all", "_all"), "_all")
    limits = []
    for ratio, ordinary in RATIOS.items():
        sketch = F.when(F.col("n") >= least, F.col(ratio)).when(F.col("n_wide") >= least, F.col(f"{ratio}_wide")).otherwise(F.col(f"{ratio}_all"))
        q1, q3 = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        distance = F.greatest(REACH * (q3 - q1), F.lit(ordinary))
        limits.append((q3 + distance).alias(f"{ratio}_high"))
        if ratio in TWO_SIDED:
            limits.append((q1 - distance).alias(f"{ratio}_low"))
    return joined.select(*keys, *limits)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``(id, *keys, counts, base_failed, failed_rules, kept)``: one row per document.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    three-word windows that the text repeats. Of the others, a document is
    dropped when a ratio of ``RATIOS`` lies outside the limits of its group;
    ``failed_rules`` names them. Documents that fail the base rules do not
    count towards the limits. Null texts have no words, null keys form a group.
    """
    checkpoint_dir(docs.sparkSession)
    counted = text_counts(docs.select(id_col, *keys, text_col), text_col).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    )
    counted = counted.withColumns(_ratios()).checkpoint()
    limits = adaptive_limits(counted.where(~F.col("base_failed")), list(keys))
    limits = limits.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in limits.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    broken = [F.when(F.col(r) > F.col(f"{r}_high"), F.lit(r)) for r in RATIOS] + [F.when(F.col(r) < F.col(f"{r}_low"), F.lit(r)) for r in TWO_SIDED]
    rules = F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*broken)))
    judged = counted.join(limits, same, "left").withColumn("failed_rules", rules)
    return judged.select(id_col, *keys, *COUNTS, "base_failed", "failed_rules", (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_quality(read_table(spark, tables, "documents")).drop("lang", "source")
