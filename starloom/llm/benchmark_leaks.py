"""Benchmark items that occur in training texts, found by winnowed fingerprints.

A window is ten words in a row of a benchmark item. It is known by one
fingerprint: the smallest hash of the runs of five words in it. Equal windows
choose the same fingerprint wherever they stand, so no shared window is missed,
and most windows of a text are set aside by looking up one number.

The lookup table holds a bit for each fingerprint of the benchmark and never
grows beyond a fixed size. Windows of the training texts that pass it are joined
to those of the benchmark on fingerprint and words, which removes every chance
hit. No task holds more than a slice of texts and the table of bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import Words, slices, text_bytes, window_hashes, window_starts, word_strings
from starloom.session import work_area
from starloom.sources.tables import read_table

#: The lookup table has so many bits for each fingerprint, and at most so many in all (8 MB).
BITS_EACH, MOST_BITS = 64, 2**26

#: What a byte counts as: ASCII letters in lower case, other ASCII characters but digits as a space.
_AS_WORD = np.arange(256, dtype=np.uint8)
_AS_WORD[[*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]] = 0x20
_AS_WORD[0x41:0x5B] = np.arange(0x61, 0x7B)


def _plain(texts: pa.Array) -> pa.Array:
    """The texts in lower case (A to Z alone), with a space for each character that belongs to no word."""
    data, bounds = text_bytes(texts)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(_AS_WORD[data]))


def _fingerprints(hashes: np.ndarray, width: int, gram: int) -> np.ndarray:
    """The smallest hash of ``gram`` words in the ``width`` words from each place on."""
    gram = min(gram, width)
    grams = window_hashes(hashes, np.arange(max(len(hashes) - gram + 1, 0)), gram)
    least = grams[: max(len(hashes) - width + 1, 0)].copy()
    for shift in range(1, width - gram + 1):
        np.minimum(least, grams[shift : shift + len(least)], out=least)
    return least


def _window_rows(words: Words, starts: np.ndarray, widths: np.ndarray, fingerprints: np.ndarray) -> pa.Array:
    """For each text of the slice, its windows that start at ``starts``, with their words joined by a space."""
    order = np.argsort(starts, kind="stable")
    starts, widths, fingerprints = starts[order], widths[order], fingerprints[order]
    ends = np.cumsum(widths)
    picked = np.repeat(starts - (ends - widths), widths) + np.arange(widths.sum())
    lists = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), word_strings(words).take(pa.array(picked)))
    text_of = np.searchsorted(words.first, starts, "right") - 1
    rows = pa.StructArray.from_arrays(
        [
            pa.array(starts - words.first[text_of], pa.int64()),
            pa.array(widths, pa.int64()),
            pa.array(fingerprints.view(np.int64)),
            pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string()),
        ],
        ["start", "width", "fingerprint", "words"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.first), pa.int32()), rows)


def _with_windows(texts: DataFrame, choose) -> DataFrame:
    """``(id, n_words, windows)`` of ``(id, text)``; ``choose`` picks starts, widths and fingerprints from a slice's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(1)):
                words = Words(_plain(part))
                windows = _window_rows(words, *choose(words))
                ids = batch.column(0).slice(at, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(words.counts, pa.int64()), windows], ["id", "n_words", "windows"])

    kind = texts.schema[0].dataType.simpleString()
    window = "struct<start: long, width: long, fingerprint: long, words: string>"
    return texts.mapInArrow(run, f"id {kind}, n_words long, windows array<{window}>")


def _all_windows(width: int, gram: int):
    """Every window of an item; an item with fewer words than ``width`` is one window."""

    def choose(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, found = words.hashes(), []
        for w in range(1, width + 1):
            starts = window_starts(words.counts, w) if w == width else words.first[:-1][words.counts == w]
            found.append((starts, np.full(len(starts), w), _fingerprints(hashes, w, gram)[starts]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return choose


def _known_windows(widths: list[int], gram: int, bits: np.ndarray):
    """The windows of a text whose fingerprints are in the lookup table."""
    mask = np.uint64(len(bits) * 8 - 1)

    def choose(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        none = np.zeros(0, np.int64)
        hashes, found = words.hashes(), [(none, none, none.view(np.uint64))]
        for w in widths:
            starts = window_starts(words.counts, w)
            fingerprints = _fingerprints(hashes, w, gram)[starts]
            slots = (fingerprints & mask).astype(np.int64)
            known = (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
            found.append((starts[known], np.full(known.sum(), w), fingerprints[known]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    return choose


def _lookup_table(windows: DataFrame) -> np.ndarray:
    """Bits set at the last digits of every fingerprint; Spark builds them, and at most ``MOST_BITS`` reach the driver."""
    size = 2**15
    while size < min(windows.count() * BITS_EACH, MOST_BITS):
        size *= 2
    place = F.col("fingerprint").bitwiseAND(size - 1) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    for part, found in parts.collect():
        bits[(part - 1) * 4096 : part * 4096] = np.frombuffer(found, np.uint8)
    return bits


def _covered(spans: str) -> Column:
    """How many words lie in at least one of the ``(start, width)`` spans, which are sorted."""

    def add(done: Column, span: Column) -> Column:
        end = span["start"] + span["width"]
        new = F.greatest(end - F.greatest(done["end"], span["start"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["end"], end).alias("end"))

    none = F.lit(0).cast("long")
    return F.aggregate(spans, F.struct(none.alias("n"), none.alias("end")), add, lambda done: done["n"])


def benchmark_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    gram: int = 5,
) -> DataFrame:
    """``(id, n_words, n_hit, items)`` for each row of ``docs``: the words that it shares with benchmark items.

    A word is a run of ASCII letters in either case, digits and characters
    beyond ASCII. A window is ``width`` words in a row of an item, or the whole
    item if it has fewer. ``n_hit`` counts the words of a text that lie in an
    occurrence of any window, and ``items`` lists the ids, as sorted text, of
    the items that have an occurring window. ``gram`` is the length of the runs
    whose hashes are fingerprints.

    Null and empty texts have no words and hit nothing; items without words
    are never hit. Rows with equal or null ids have a result each. An item
    without an id marks words but isn't listed. Other columns aren't read.
    """
    spark, folder = docs.sparkSession, work_area(docs.sparkSession, "benchmark-leaks")
    found = _with_windows(items.select(F.col(item_id_col).cast("string"), F.col(item_text_col).cast("string")), _all_windows(width, gram))
    each = found.select("id", F.explode("windows").alias("w")).select("id", "w.width", "w.fingerprint", "w.words")
    each.groupBy("width", "fingerprint", "words").agg(F.collect_set("id").alias("items")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    widths = sorted(row.width for row in windows.select("width").distinct().collect())

    choose = _known_windows(widths, gram, _lookup_table(windows))
    marked = _with_windows(docs.select(F.col(id_col), F.col(text_col).cast("string")), choose)
    marked.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    candidates = texts.select("row", F.explode("windows").alias("w")).select("row", "w.start", "w.width", "w.fingerprint", "w.words")
    hits = candidates.join(windows, ["width", "fingerprint", "words"]).groupBy("row")
    hits = hits.agg(F.sort_array(F.collect_list(F.struct("start", "width"))).alias("spans"), F.collect_set("items").alias("items"))
    hits = hits.select("row", _covered("spans").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    none = F.array().cast("array<string>")
    return texts.join(hits, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items")
    )


def document_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items it shares words with."""
    hits = benchmark_hits(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
