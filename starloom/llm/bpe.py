"""Byte-level BPE encoding and decoding by replaying merges over all words of a batch at once.

A text is split by the tokenizer's pattern, and the distinct pieces of
several megabytes of text lie in one array of symbols. An index
from merge rank to the places where that pair stands is walked in order of
rank. Each merge is applied everywhere at once, and only the pairs next to a
changed place are looked up again and entered under their new rank. The work
follows the number of merges in distinct pieces, not the length of the texts.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import slices
from starloom.sources.tables import read_table

#: Contractions, letters, digits and other signs with at most one space before them, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_RANK = np.int32(2**31 - 1)
_ROWS_OUT = 500
#: Text whose distinct pieces are merged together. More text shares more pieces, but takes about 20 times its size in memory.
BATCH_BYTES = 4_000_000


class Vocabulary:
    """The tokens of a rank file (lines of base64 token and rank) and every pair that merges into one."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        pairs = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.merged = np.array([r for _, r in pairs], np.int32)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the token that two neighbours merge into, which is its id too."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.merged[at], _NO_RANK)


def _by_rank(ranks: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(ranks, kind="stable")
    ranks, places = ranks[order], places[order]
    at = np.flatnonzero(np.diff(ranks, prepend=-1))
    cuts = [*at.tolist(), len(ranks)]
    for i, rank in enumerate(ranks[at].tolist()):
        if rank != _NO_RANK:
            yield rank, places[cuts[i] : cuts[i + 1]]


def merge_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all pieces in a row, and how many each piece has."""
    lengths = np.array([len(p) for p in pieces], np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    n = len(data)
    # One more place behind the last stands for "no neighbour".
    symbol = np.append(vocabulary.of_byte[data], 0)
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    ends = np.cumsum(lengths)[lengths > 0]
    after[ends - 1] = n
    before[ends[:-1]] = n
    before[0] = n
    rank = np.full(n + 1, _NO_RANK, np.int32)
    inner = np.flatnonzero(after[:n] != n).astype(np.int32)
    bytes_rank = vocabulary.rank(np.repeat(vocabulary.of_byte, 256), np.tile(vocabulary.of_byte, 256))
    rank[inner] = bytes_rank[data[inner].astype(np.int64) << 8 | data[inner + 1]] if len(inner) else rank[inner]

    index = {r: [places] for r, places in _by_rank(rank[inner], inner)}
    queue = list(index)
    heapq.heapify(queue)
    alive = np.ones(n + 1, bool)
    alive[n] = False
    while queue:
        r = heapq.heappop(queue)
        entered = index.pop(r)
        left = entered[0] if len(entered) == 1 else np.unique(np.concatenate(entered))
        left = left[rank[left] == r]
        if len(left) > 1:
            # Of pairs that overlap, as in "aaaa", every other one merges, from the left.
            overlaps = after[left[:-1]] == left[1:]
            if overlaps.any():
                place = np.arange(len(left))
                run = np.maximum.accumulate(np.where(np.append(True, ~overlaps), place, 0))
                left = left[(place - run) % 2 == 0]
        if not len(left):
            continue
        right = after[left]
        follow = after[right]
        symbol[left] = r
        after[left] = follow
        before[follow] = left
        alive[right] = False
        rank[right] = _NO_RANK
        previous = before[left]
        touched = np.concatenate([left, previous[previous != n]])
        then = after[touched]
        new = np.where(then != n, vocabulary.rank(symbol[touched], symbol[then]), _NO_RANK)
        rank[touched] = new
        some = new != _NO_RANK
        for new_rank, places in _by_rank(new[some], touched[some]):
            if new_rank in index:
                index[new_rank].append(places)
            else:
                index[new_rank] = [places]
                heapq.heappush(queue, new_rank)
    tokens = np.add.reduceat(np.append(alive[:n], False), np.append(0, np.cumsum(lengths))[:-1]) * (lengths > 0) if len(pieces) else lengths
    return symbol[:n][alive[:n]], tokens


def _gather(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of ``lengths[i]`` consecutive values from ``offsets[i]``, for every i in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(offsets - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Numbers(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def _split(texts: pa.Array, pattern: regex.Pattern) -> tuple[list[list[str]], np.ndarray, np.ndarray]:
    """The pieces of each distinct stretch of text, and the stretches of all texts in a row with each text's count.

    A stretch is a space and what stands between it and the next. The pattern
    never matches across its end, unless spaces follow each other or end the
    text; such a text is one stretch.
    """
    seen = _Numbers()
    rows, counts = [np.zeros(0, np.int32)], []
    for text in texts.to_pylist():
        # A key with a space in front stands for a stretch without one, and the other way round.
        if not text or "  " in text or text[-1] == " ":
            keys = [" " + (text or "")]
        else:
            keys = text.split(" ")
            if keys[0]:
                keys[0] = " " + keys[0]
            else:
                del keys[0]
        rows.append(np.fromiter(map(seen.__getitem__, keys), np.int32, len(keys)))
        counts.append(len(keys))
    pieces = [pattern.findall(key[1:] if key[0] == " " else " " + key) for key in seen]
    return pieces, np.concatenate(rows), np.array(counts, np.int64)


def _stretch_tokens(vocabulary: Vocabulary, stretches: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all stretches in a row, and where each begins and the last ends."""
    pieces = _Numbers()
    piece = np.fromiter(map(pieces.__getitem__, chain.from_iterable(stretches)), np.int32)
    ids, tokens = merge_pieces(vocabulary, [p.encode() for p in pieces])
    lengths = tokens[piece]
    ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum([len(s) for s in stretches], dtype=np.int64))]
    return ids[_gather((np.cumsum(tokens) - tokens)[piece], lengths)], ends


def _with_column(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def _encoded(vocabulary: Vocabulary, split: regex.Pattern, batch: pa.RecordBatch, text_at: int) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """The batch in parts of a few rows, each with the token ids of its texts."""
    for start, texts in slices(batch.column(text_at), BATCH_BYTES):
        stretches, stretch, counts = _split(texts, split)
        ids, ends = _stretch_tokens(vocabulary, stretches)
        at = np.append(0, np.cumsum(counts))
        for row in range(0, len(texts), _ROWS_OUT):
            end = min(row + _ROWS_OUT, len(texts))
            own = stretch[at[row] : at[end]]
            lengths = ends[own + 1] - ends[own]
            bounds = np.append(0, np.cumsum(lengths))[at[row : end + 1] - at[row]]
            column = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids[_gather(ends[own], lengths)], pa.int32()))
            yield batch.slice(start + row, end - row), column


def _decoded(vocabulary: Vocabulary, lists: pa.ListArray) -> pa.Array:
    """The bytes that each list of token ids stands for; null for null."""
    ids = lists.flatten().to_numpy()
    counts = np.array(lists.value_lengths().fill_null(0), np.int64)
    lengths = vocabulary.lengths[ids]
    data = vocabulary.data[_gather(vocabulary.offsets[ids], lengths)]
    bounds = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].astype(np.int32)
    valid = None if not lists.null_count else pa.array(lists.is_valid()).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(lists), [valid, pa.py_buffer(bounds), pa.py_buffer(data)])


def encode(
    docs: DataFrame, text_col: str, rank_file: bytes, pattern: str = SPLIT, ids_col: str = "token_ids", lossless_col: str | None = None
) -> DataFrame:
    """``docs`` with a column of token ids (``array<int>``) for ``text_col``; all other columns pass through.

    ``rank_file`` holds the tokenizer's ranks, ``pattern`` how it splits texts.
    Special tokens are not recognised: their spelling is ordinary text. A null
    or empty text has no tokens. An existing column ``ids_col`` is replaced.
    With ``lossless_col``, that column tells whether the ids, decoded again on
    the spot, give the same text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))
    docs = docs.drop(ids_col, *([lossless_col] if lossless_col else []))
    names, text_at = docs.columns, docs.columns.index(text_col)
    names = [*names, ids_col, *([lossless_col] if lossless_col else [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern)
        for batch in batches:
            for part, ids in _encoded(vocabulary.value, split, batch, text_at):
                columns = [*part.columns, ids]
                if lossless_col:
                    texts = part.column(text_at).fill_null("").cast(pa.binary())
                    columns.append(pc.equal(_decoded(vocabulary.value, ids), texts))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = _with_column(docs, ids_col, T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(run, schema.add(lossless_col, T.BooleanType()) if lossless_col else schema)


def decode(docs: DataFrame, ids_col: str, rank_file: bytes, bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with a column of the bytes that the token ids stand for; all other columns pass through.

    Null ids give null. An existing column ``bytes_col`` is replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(rank_file))
    docs = docs.drop(bytes_col)
    names, ids_at = docs.columns, docs.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary.value
        for whole in batches:
            for row in range(0, len(whole), _ROWS_OUT):
                batch = whole.slice(row, _ROWS_OUT)
                column = _decoded(v, batch.column(ids_at))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*names, bytes_col])

    return docs.mapInArrow(run, _with_column(docs, bytes_col, T.BinaryType()))


def read_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file from ``folder``, or from the one that the variable TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: every text encoded, and decoded again."""
    encoded = encode(docs.select("doc_id", "text"), "text", rank_file).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    return decode(encoded, "token_ids", rank_file).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document."""
    return token_digests(read_table(spark, tables, "documents"), read_ranks())
