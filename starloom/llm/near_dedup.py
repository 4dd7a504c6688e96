"""Near-duplicate documents by DartMinHash signatures, banded joining and exact verification.

A signature has ``k`` coordinates. Two weighted sets agree on a coordinate with
probability equal to their weighted Jaccard similarity. Darts are thrown at the
plane of every element, one axis its weight and the other a rank, at places
that depend on the element alone; the darts below an element's weight count,
and each coordinate keeps the earliest (Christiani, "DartMinHash: Fast
Sketching for Weighted Sets", 2020). A set needs about ``k ln k`` darts in all,
however many elements it has.

Documents that share a band of coordinates are candidates. Their sets of word
shingles are compared exactly, so every reported link is real; one pair with
similarity 0.8 is missed with probability 0.0002 (16 bands of 4). Within a
bucket, all members are first compared with the one that shares most buckets
with others. Members that are
still in different groups after that are paired by their rarest shingles: two
sets that are similar enough must share one of the few rarest of both. A bucket
of thousands of half-alike texts thus costs few comparisons, not millions, and
no link between groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.words import OTHER_BASE, WORD_BASE, Words, mix, run_hashes, slices, window_hashes, window_starts
from starloom.operators.graph import connected_components
from starloom.session import checkpoint_dir
from starloom.sources.tables import read_table

#: Chance that a unit square has at most 0, 1, 2, ... darts, at one dart a square on average.
_DARTS = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(18)])
_EMPTY = np.uint64(2**64 - 1)


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray | None, n_sets: int, k: int) -> np.ndarray:
    """Signatures ``(n_sets, k)`` of weighted sets.

    ``owner`` is the set of each element, ``elements`` a 64-bit hash of it, and
    ``weights`` its weight (positive; None: 1 each, repeats of an element then
    count once). A set without elements gets the largest value everywhere.
    """
    signature = np.full(n_sets * k, _EMPTY, np.uint64)
    total = np.bincount(owner, weights, n_sets)
    with np.errstate(divide="ignore"):
        step = k * (math.log(k) + 2) / total
    low = np.zeros(n_sets)
    while len(owner):
        high = low + step
        first = np.floor(low[owner]).astype(np.int64)
        ranks = np.ceil(high[owner]).astype(np.int64) - first
        layers = np.ceil(weights).astype(np.int64) if weights is not None else 1
        squares = ranks * layers
        of = np.repeat(np.arange(len(owner)), squares)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(squares) - squares, squares)
        rank, layer = first[of] + nth % ranks[of], nth // ranks[of]
        seed = mix(elements[of] + rank.astype(np.uint64) * np.uint64(OTHER_BASE) + layer.astype(np.uint64) * np.uint64(WORD_BASE))
        thrown = np.searchsorted(_DARTS, (seed >> np.uint64(11)) * 2.0**-53, "right")
        dart_of = np.repeat(np.arange(len(of)), thrown)
        nth = np.arange(len(dart_of)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        dart = mix(seed[dart_of] + (nth + 1).astype(np.uint64) * np.uint64(OTHER_BASE))
        at = rank[dart_of] + (dart >> np.uint64(32)) * 2.0**-32
        set_of = owner[of[dart_of]]
        hit = (at >= low[set_of]) & (at < high[set_of])
        if weights is not None:
            height = layer[dart_of] + (mix(dart + np.uint64(1)) >> np.uint64(11)) * 2.0**-53
            hit &= height < weights[of[dart_of]]
        dart, at, set_of = dart[hit], at[hit], set_of[hit]
        slot = set_of * k + (mix(dart) % np.uint64(k)).astype(np.int64)
        # The rank comes first; the dart's own bits tell darts of one rank apart.
        np.minimum.at(signature, slot, ((at * 2.0**32).astype(np.uint64) << np.uint64(20)) | (dart & np.uint64(0xFFFFF)))
        short = (signature.reshape(n_sets, k) == _EMPTY).any(axis=1)
        low = high
        still = short[owner]
        owner, elements, weights = owner[still], elements[still], None if weights is None else weights[still]
    return signature.reshape(n_sets, k)


def _shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every shingle; a text of fewer than ``width`` words is one shingle."""
    hashes, counts = words.hashes(), words.counts
    starts = window_starts(counts, width)
    short = np.flatnonzero((counts > 0) & (counts < width))
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - width + 1, 0))
    return np.concatenate([owner, short]), np.concatenate(
        [window_hashes(hashes, starts, width), run_hashes(hashes, words.first[short], words.first[short + 1], WORD_BASE)]
    )


def _list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def signature_bands(docs: DataFrame, id_col: str, text_col: str, width: int, bands: int, rows: int) -> DataFrame:
    """``(id, same_a, same_b, bands)``: two hashes of the whole word sequence, and a key for each band."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                words = Words(texts)
                hashes, n = words.hashes(), len(texts)
                whole = [run_hashes(hashes, words.first[:-1], words.first[1:], b).view(np.int64) for b in (WORD_BASE, OTHER_BASE)]
                owner, elements = _shingles(words, width)
                signature = dart_signatures(owner, elements, None, n, bands * rows)
                starts = np.arange(n * bands) * rows
                band = np.tile(np.arange(bands, dtype=np.uint64), n)
                keys = mix(run_hashes(signature.ravel(), starts, starts + rows, OTHER_BASE) + band).view(np.int64)
                some = words.counts > 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), *map(pa.array, whole), _list_array(keys[np.repeat(some, bands)], some * bands, pa.int64())],
                    ["id", "same_a", "same_b", "bands"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(sign, f"id {kind}, same_a long, same_b long, bands array<long>")


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``(id, shingles)``: the distinct shingles of each text as 32-bit hashes.

    In a text of 1,000 words, one pair in ten thousand has a shingle too many
    in common at this length of hash, which moves its similarity by 0.001.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                owner, elements = _shingles(Words(texts), width)
                both = np.unique((owner.astype(np.uint64) << np.uint64(32)) | (elements >> np.uint64(32)))
                counts = np.bincount((both >> np.uint64(32)).astype(np.int64), minlength=len(texts))
                values = both.astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), _list_array(values, counts, pa.int32())], ["id", "shingles"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(collect, f"id {kind}, shingles array<int>")


def bucket_heads(shared: DataFrame) -> DataFrame:
    """``(key, item, head)`` for the items of buckets ``(key, item, n)`` of size ``n``.

    The head is the item that meets the most others over all its buckets. Copies with small
    changes are nearer to the text they come from than to each other, and that text meets the most.
    """
    met = shared.groupBy("item").agg(F.sum("n").alias("met"))
    first = F.min(F.struct(-F.col("met"), "item"))["item"]
    heads = shared.join(met, "item").groupBy("key").agg(first.alias("head"))
    return shared.select("key", "item").join(heads, "key")


def _alike(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Those of the pairs ``(src, dst)`` whose shingle sets have at least this Jaccard similarity."""
    both = pairs.join(sets.select(F.col("id").alias("src"), F.col("shingles").alias("a")), "src").join(
        sets.select(F.col("id").alias("dst"), F.col("shingles").alias("b")), "dst"
    )
    common = F.size(F.array_intersect("a", "b"))
    return both.where(common >= threshold * (F.size("a") + F.size("b") - common)).select("src", "dst")


def _rare_pairs(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(src, dst)`` of ``(item, component)`` in different components that may have this similarity.

    With the shingles of every set ordered from rare to common, a set of n that
    is similar to one at most as large has one of its first n - tn + 1 in common
    with it, and the smaller one has that among its first n - 2tn / (1 + t) + 1.
    """
    items = members.join(sets.withColumnRenamed("id", "item"), "item").select("item", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    often = items.groupBy("shingle").agg(F.count("*").alias("often"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("often", "shingle"))
    ranked = items.join(often, "shingle").withColumn("rank", rank)
    ranked = ranked.where((F.col("rank") <= F.col("n") - F.ceil(threshold * F.col("n") - 1e-6) + 1) & (F.col("often") > 1))
    short = ranked.where(F.col("rank") <= F.col("n") - F.ceil(2 * threshold / (1 + threshold) * F.col("n") - 1e-6) + 1)
    a, b = short.alias("a"), ranked.alias("b")
    most = F.least(F.col("a.n") - F.col("a.rank"), F.col("b.n") - F.col("b.rank")) + 1
    fits = (F.struct("a.n", "a.item") < F.struct("b.n", "b.item")) & (F.col("a.n") >= threshold * F.col("b.n") - 1e-6)
    fits &= (F.col("a.component") != F.col("b.component")) & (most >= threshold / (1 + threshold) * (F.col("a.n") + F.col("b.n")) - 1e-6)
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & fits)
    return pairs.select(F.col("a.item").alias("src"), F.col("b.item").alias("dst")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    bands: int = 16,
    rows: int = 4,
) -> DataFrame:
    """``(id, class_id, class_size, kept)``: one row per document, with the smallest id of its group.

    Documents are linked when the sets of their ``width``-word shingles have a
    Jaccard similarity of at least ``threshold``; a group is all that links
    connect. ``kept`` marks the document that a deduplicated table holds.

    Null texts count as empty, and texts without words are copies of each
    other. A text of fewer than ``width`` words is one shingle. Rows with a
    null id each stay alone with a null ``class_id``. Rows that repeat an id and
    its text are one document: each of them carries its group and its ``kept``.
    """
    checkpoint_dir(docs.sparkSession)
    signed = signature_bands(docs, id_col, text_col, width, bands, rows).checkpoint()
    known = signed.where(F.col("id").isNotNull())
    distinct = known.groupBy("same_a", "same_b").agg(F.min("id").alias("item"), F.first("bands").alias("bands"))
    slots = distinct.select("item", F.explode("bands").alias("key"))
    shared = slots.join(slots.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
    members = bucket_heads(shared).checkpoint()
    sets = shingle_sets(
        docs.join(members.select(F.col("item").alias(id_col)).distinct(), id_col, "left_semi"), id_col, text_col, width
    ).checkpoint()
    with_head = members.where("item != head").select(F.col("head").alias("src"), F.col("item").alias("dst")).distinct()
    links = _alike(with_head, sets, threshold).checkpoint()
    nodes = members.select(F.col("item").alias("node")).distinct()
    groups = connected_components(nodes, links).checkpoint()

    placed = members.join(groups.withColumnRenamed("node", "item"), "item").select("key", "item", "component")
    split = placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    members_apart = placed.join(split.select("key"), "key", "left_semi").select("item", "component").distinct()
    apart = _rare_pairs(members_apart, sets, threshold)
    more = _alike(apart, sets, threshold).checkpoint()
    if not more.isEmpty():
        # The groups found so far are the nodes now.
        of = [groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group")) for end in ("src", "dst")]
        between = more.join(of[0], "src").join(of[1], "dst").select(F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
        joined = connected_components(between.select(F.col("src").alias("node")), between)
        joined = joined.select(F.col("node").alias("component"), F.col("component").alias("merged"))
        groups = groups.join(joined, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))

    texts = distinct.select("same_a", "same_b", "item").join(groups.withColumnRenamed("node", "item"), "item", "left")
    texts = texts.select("same_a", "same_b", F.coalesce("component", "item").alias("class_id"))
    classed = known.select("id", "same_a", "same_b").join(texts, ["same_a", "same_b"]).select("id", "class_id")
    sizes = classed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    grouped = classed.join(sizes, "class_id").select("id", "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))
    alone = signed.where(F.col("id").isNull()).select("id", F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"), F.lit(True).alias("kept"))
    return grouped.unionByName(alone).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings: float) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id; all columns unchanged.

    A document is an id with its text, so an id that comes with several texts
    loses only those that have a near duplicate. Rows with a null id stay.
    """
    document = F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col)).alias("document")
    groups = near_duplicate_groups(docs.select(document, F.col(text_col).alias("text")), "document", "text", **settings)
    groups = groups.where("class_size > 1").select("document", "class_id")
    members = docs.select(F.col(id_col).alias("id"), document).join(groups, "document").checkpoint()
    first = members.groupBy("class_id").agg(F.min(F.struct("id", "document")).alias("first"))
    dropped = members.join(first, "class_id").where(F.col("document") != F.col("first.document")).select("document")
    return docs.select(F.struct("*").alias("row"), document).join(dropped, "document", "left_anti").select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
