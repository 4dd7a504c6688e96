"""Removal of passages that occurred before, found through anchors at the positions of a difference cover.

A window of 20 words is repeated when the same words start somewhere earlier.
Comparing all windows of a corpus would ship a hash for every word. Instead,
short runs of words are hashed only where the position modulo 13 is 0, 1, 3 or
9. The differences of these four numbers give every number modulo 13, so two
equal windows, wherever they start, have a place within their first 13 words
where both positions are in the cover, and share the 8 words there. Only
windows with such a shared anchor are extended to their full length and
compared.

Documents are dealt into blocks of a few megabytes by a hash of their id, and
only packed arrays of hashes move between the blocks. Each block sends a hash
once, however often it holds it, so a passage in a third of all documents costs
no task more than one entry for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import OTHER_BASE, Words, mix, slices, window_hashes, window_starts
from starloom.sources.tables import read_table

#: Every difference modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _in_cover(positions: np.ndarray) -> np.ndarray:
    return np.isin(np.arange(PERIOD), COVER)[positions % PERIOD]


class _Block:
    """The documents of a block in order of id, with the hashes of their words."""

    def __init__(self, block: pa.Table, window: int):
        self.rows = block.sort_by([("id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.window = window
        self.parts = [texts for _, texts in slices(self.rows["text"])]
        words = [Words(texts) for texts in self.parts]
        none = [np.zeros(0, np.uint64)]
        self.hashes = np.concatenate([w.hashes() for w in words] + none)
        self.counts = np.concatenate([w.counts for w in words] + [np.zeros(0, np.int64)])
        self.first = np.cumsum(self.counts) - self.counts

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors start, and their hashes."""
        width = self.window - PERIOD + 1
        starts = window_starts(self.counts, width)
        inside = starts - np.repeat(self.first, np.maximum(self.counts - width + 1, 0))
        starts = starts[_in_cover(inside)]
        return starts, window_hashes(self.hashes, starts, width)

    def windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows start, their hashes, and a second hash that deals them out."""
        starts = window_starts(self.counts, self.window)
        return starts, window_hashes(self.hashes, starts, self.window), window_hashes(self.hashes, starts, self.window, OTHER_BASE)

    def document_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first + self.counts, starts, "right")


def _share(keys: np.ndarray, n: int) -> np.ndarray:
    """A number below ``n`` for each key, never falling as keys rise."""
    return ((keys >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)


def _packed(share: np.ndarray, block: int, **columns: np.ndarray) -> pa.Table:
    """A row for each share with the block and its values as bytes; ``share`` is sorted."""
    at = np.flatnonzero(np.diff(share, prepend=-1))
    ends = np.append(at, len(share))[1:]
    blobs = {k: pa.array([v[a:b].tobytes() for a, b in zip(at, ends, strict=True)], pa.binary()) for k, v in columns.items()}
    return pa.table({"share": pa.array(share[at], pa.int64()), "block": pa.array(np.full(len(at), block), pa.int64()), **blobs})


def _unpacked(rows: pa.Table, column: str, kind: type = np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """All values of a packed column and, for each, the number of its row."""
    values = [np.frombuffer(x, kind) for x in rows[column].to_pylist()]
    return np.concatenate(values + [np.zeros(0, kind)]), np.repeat(np.arange(len(values)), [len(v) for v in values])


def _by_block(rows: pa.Table, of: np.ndarray, hashes: np.ndarray) -> pa.Table:
    """The hashes as one packed row for each block that sent them."""
    blocks = rows["block"].to_numpy()[of]
    order = np.argsort(blocks, kind="stable")
    blocks, hashes = blocks[order], hashes[order]
    at = np.flatnonzero(np.diff(blocks, prepend=-1))
    blobs = [hashes[a:b].tobytes() for a, b in zip(at, np.append(at, len(blocks))[1:], strict=True)]
    return pa.table({"block": pa.array(blocks[at], pa.int64()), "hashes": pa.array(blobs, pa.binary())})


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted keys: whether each is the first of its run, and the length of its run."""
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(first)
    return first, np.repeat(np.diff(np.append(at, len(keys))), np.diff(np.append(at, len(keys))))


def _send_anchors(window: int, n: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        _, hashes = _Block(table, window).anchors()
        hashes = np.unique(hashes)
        return _packed(_share(hashes, n), key[0].as_py(), hashes=hashes)

    return send


def _shared_anchors(rows: pa.Table) -> pa.Table:
    """To each block, those of its anchors that another block has too."""
    hashes, of = _unpacked(rows, "hashes")
    order = np.argsort(hashes, kind="stable")
    _, length = _runs(hashes[order])
    return _by_block(rows, of[order][length > 1], hashes[order][length > 1])


def _send_windows(window: int, n: int):
    def send(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        block = _Block(table, window)
        at, anchors = block.anchors()
        # A repeat within the block is found there; here, only anchors of other blocks count.
        hit = np.zeros(len(block.hashes) + 1, np.int64)
        hit[1:][at[np.isin(anchors, _unpacked(shared, "hashes")[0])]] = 1
        np.cumsum(hit, out=hit)
        starts, hashes, dealt = block.windows()
        some = hit[starts + PERIOD] > hit[starts]
        starts, hashes, dealt = starts[some], hashes[some], dealt[some]
        order = np.lexsort((hashes, _share(dealt, n)))  # stable: the smallest id comes first
        starts, hashes, share = starts[order], hashes[order], _share(dealt, n)[order]
        first, _ = _runs(hashes)
        ids = block.rows["id"].to_numpy()[block.document_of(starts[first])]
        return _packed(share[first], key[0].as_py(), hashes=hashes[first], ids=ids.astype(np.int64))

    return send


def _later_windows(rows: pa.Table) -> pa.Table:
    """To each block, those of its windows that another block has under a smaller id."""
    hashes, of = _unpacked(rows, "hashes")
    ids, _ = _unpacked(rows, "ids", np.int64)
    order = np.lexsort((ids, hashes))
    first, _ = _runs(hashes[order])
    return _by_block(rows, of[order][~first], hashes[order][~first])


def _cut(window: int):
    def cut(table: pa.Table, later: pa.Table) -> pa.Table:
        block = _Block(table, window)
        starts, hashes, _ = block.windows()
        order = np.argsort(hashes, kind="stable")
        first, _ = _runs(hashes[order])
        again = np.isin(hashes, _unpacked(later, "hashes")[0])
        again[order[~first]] = True
        change = np.zeros(len(block.hashes) + 1, np.int64)
        np.add.at(change, starts[again], 1)
        np.add.at(change, starts[again] + window, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept_texts, at = [], 0
        for texts in block.parts:
            words = Words(texts)
            kept_texts.append(_join_kept(words, keep[at : at + len(words)]))
            at += len(words)
        removed = np.add.reduceat(np.append(~keep, False), block.first) * (block.counts > 0) if len(block.first) else block.first
        return pa.table(
            {
                "id": block.rows["id"],
                "n_words": pa.array(block.counts, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "kept_text": pa.chunked_array(kept_texts, pa.string()),
            }
        )

    return cut


def _join_kept(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    change = np.zeros(len(words.data) + 1, np.int8)
    change[starts] += 1
    change[ends] -= 1
    stay = np.cumsum(change, dtype=np.int8)[:-1].astype(bool)
    # A word that another one follows in its text has white space behind it, which becomes the space between them.
    gaps = ends[:-1][text_of[:-1] == text_of[1:]]
    stay[gaps] = True
    data = words.data.copy()
    data[gaps] = 0x20
    offsets = np.concatenate([[0], np.cumsum(stay)])[words.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.counts), pa.py_buffer(offsets), pa.py_buffer(data[stay]))


def cut_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, block_bytes: int = 8_000_000
) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)``: each text without the words of windows that occurred before.

    A window is ``window`` consecutive words of one text. Every word of a
    window is removed if the same words also start earlier: in a text with a
    smaller id, or further up in the same one. All windows are judged on the
    texts as they come in. The kept words are joined by one space.

    ``id`` is a whole number. Null texts have no words. Rows with a null id
    come after all others. Rows that share an id are taken in the order of
    their texts, so of two equal rows one loses its repeated words.
    ``block_bytes`` is the text that a task holds at a time, and a longer text
    is held alone. Windows are equal when a hash of at least 64 bits is.
    """
    if window < PERIOD + 2:
        raise ValueError(f"a window has at least {PERIOD + 2} words")
    last = F.lit(2**63 - 1)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    n = max(1, -(-size // block_bytes))
    blocks = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(n)).alias("block"), F.coalesce(F.col(id_col).cast("long"), last).alias("id"), F.col(text_col).alias("text")
    )
    hashes = "share long, block long, hashes binary"
    anchors = blocks.groupBy("block").applyInArrow(_send_anchors(window, n), hashes)
    shared = anchors.groupBy("share").applyInArrow(_shared_anchors, "block long, hashes binary")
    windows = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_windows(window, n), f"{hashes}, ids binary")
    later = windows.groupBy("share").applyInArrow(_later_windows, "block long, hashes binary")
    cut = blocks.groupBy("block").cogroup(later.groupBy("block")).applyInArrow(
        _cut(window), "id long, n_words long, n_removed long, kept_text string"
    )
    return cut.select(F.nullif("id", last).alias(id_col), "n_words", "n_removed", "kept_text")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages of 20 words are cut."""
    cut = cut_repeated_passages(read_table(spark, tables, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
