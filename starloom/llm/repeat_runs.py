"""Stretches of a text that repeat a few words over and over, found exactly.

A run is a stretch of words in which each word equals the one ``q`` places on,
for at least four periods of ``q`` words, and which no neighbouring word
extends. Loops of a crawler or a generator look like this, whatever they repeat.

For every period ``q`` only the places ``0, 3q, 6q, ...`` of a text are looked at,
since a run has one of them in its first three periods. Most are ruled out by
comparing the few words around them. From the others the run is measured in both
directions with longest common extensions: suffixes are sorted only where their
position modulo 13 is in a difference cover, so from any two places at most 12
words are compared before both stand on sorted suffixes, whose common length is
a minimum over a range of neighbours.

Slices of texts are searched together, so the cost for each text is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.words import Words, slices, word_strings

#: Every difference modulo PERIOD is one of two members of COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
_IN_COVER = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
#: For two remainders modulo PERIOD, how many places on both are in the cover.
AHEAD = np.array([[(_IN_COVER[a : a + PERIOD] & _IN_COVER[b : b + PERIOD]).argmax() for b in range(PERIOD)] for a in range(PERIOD)])
#: A run has so many periods and so many words at least.
PERIODS, WORDS = 4, 6
#: Places of texts that are looked at together.
PLACES = 2_000_000


class Runs(NamedTuple):
    """Runs in order of start and period; starts are places in the whole sequence."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _ranks(*keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 on that order the rows of ``keys``, the first key foremost; equal rows share a number."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


class Extensions:
    """Lengths of the longest equal stretches from two places of a sequence on.

    Every text ends with a value that occurs nowhere else, so no stretch crosses
    into the next text.
    """

    def __init__(self, values: np.ndarray):
        self.values = np.concatenate([values, np.arange(-1, -2 * PERIOD - 1, -1)])
        self.places = np.flatnonzero(_IN_COVER[np.arange(len(values) + PERIOD) % PERIOD])
        #: The sample that stands at a place.
        self.sample = np.full(len(values) + PERIOD, -1)
        self.sample[self.places] = np.arange(len(self.places))
        self._sort_samples()

    def _sort_samples(self) -> None:
        """Rank the sampled suffixes by ever longer beginnings and note how much neighbours share."""
        step, jump = PERIOD, len(COVER)
        ranks = _ranks(*(self.values[self.places + s] for s in range(PERIOD)))
        levels = [(step, jump, ranks)]
        while ranks.max(initial=-1) + 1 < len(ranks):
            ranks = _ranks(ranks, self._further(ranks, np.arange(len(ranks)), jump))
            step, jump = step * 2, jump * 2
            levels.append((step, jump, ranks))
        self.rank = ranks
        order = np.argsort(ranks)
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int64)
        for step, jump, ranks in reversed(levels):
            same = self._further(ranks, a, 0) == self._further(ranks, b, 0)
            same &= (a < len(ranks)) & (b < len(ranks))
            shared[same] += step
            a[same] += jump
            b[same] += jump
        ends = np.append(self.places, len(self.values))
        a, b = ends[np.minimum(a, len(order))], ends[np.minimum(b, len(order))]
        shared += self._compare(a, b, np.full(len(a), PERIOD))
        # Minima of neighbours over 1, 2, 4, ... places.
        self.minima = [shared]
        while 2 ** len(self.minima) <= len(shared):
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _further(ranks: np.ndarray, at: np.ndarray, jump: int) -> np.ndarray:
        """The rank of the sample ``jump`` samples on; -1 behind the last."""
        return np.append(ranks, -1)[np.minimum(at + jump, len(ranks))]

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal values from ``a`` and ``b`` on, compared one by one up to ``most``."""
        shared, going, last = np.zeros(len(a), np.int64), np.arange(len(a)), len(self.values) - 1
        for s in range(int(most.max(initial=0))):
            x, y = a[going] + s, b[going] + s
            going = going[(s < most[going]) & (np.maximum(x, y) <= last) & (self.values[np.minimum(x, last)] == self.values[np.minimum(y, last)])]
            shared[going] += 1
        return shared

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The common length from each pair of different places."""
        few = AHEAD[a % PERIOD, b % PERIOD]
        shared = self._compare(a, b, few)
        on = np.flatnonzero(shared == few)
        x, y = self.rank[self.sample[a[on] + few[on]]], self.rank[self.sample[b[on] + few[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for n in np.unique(level):
            at = level == n
            shared[on[at]] += np.minimum(self.minima[n][low[at]], self.minima[n][high[at] - 2**n])
        return shared


def _places(counts: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places to look at and their periods, for texts of ``counts`` words that begin at ``first``."""
    counts, first = counts[counts >= WORDS], first[counts >= WORDS]
    order = np.argsort(-counts, kind="stable")
    counts, first = counts[order], first[order]
    places, periods, size = [], [], 0
    for q in range(1, int(counts.max(initial=0)) // PERIODS + 1):
        n = np.searchsorted(-counts, -PERIODS * q, "right")
        many = (counts[:n] - q - 1) // (3 * q) + 1
        at = np.repeat(first[:n] - 3 * q * (np.cumsum(many) - many), many) + 3 * q * np.arange(many.sum())
        places.append(at)
        periods.append(np.full(len(at), q))
        size += len(at)
        if size > PLACES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, size = [], [], 0
    if places:
        yield np.concatenate(places), np.concatenate(periods)


def _likely(values: np.ndarray, counts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that equal the one a period on, along with as many neighbours as any run has."""
    padded = np.concatenate([np.full(WORDS, -1), values, np.full(WORDS, -2)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for places, periods in _places(counts, first):
        same = values[places] == values[places + periods]
        places, periods = places[same], periods[same]
        around = np.ones(len(places), np.int64)
        for way in (1, -1):
            going = np.arange(len(places))
            for s in range(1, WORDS - 1):
                x = places[going] + way * s + WORDS
                going = going[padded[x] == padded[np.minimum(x + periods[going], len(padded) - 1)]]
                around[going] += 1
        likely = around >= WORDS - 1
        found.append((places[likely], periods[likely]))
    places, periods = (np.concatenate(x) for x in zip(*found, strict=True))
    return places, periods


def find_runs(values: np.ndarray, counts: np.ndarray) -> Runs:
    """All runs in texts of ``counts`` words each; ``values`` are their words as numbers from 0 on."""
    first = np.cumsum(counts) - counts
    # A value of its own behind each text keeps the texts apart.
    text_of = np.repeat(np.arange(len(counts)), counts)
    apart = np.full(len(values) + len(counts), -1)
    apart[np.arange(len(values)) + text_of] = values
    ends = first + counts + np.arange(len(counts))
    apart[ends] = values.max(initial=0) + 1 + np.arange(len(counts))
    places, periods = _likely(apart, counts, first + np.arange(len(counts)))
    if not len(places):
        return Runs(*np.zeros((3, 0), np.int64))

    # Only texts with likely places are sorted.
    owner = np.searchsorted(ends, places)
    texts = np.unique(owner)
    sizes = counts[texts] + 1
    moved = np.cumsum(sizes) - sizes
    begins = ends[texts] - counts[texts]
    part = apart[np.repeat(begins - moved, sizes) + np.arange(sizes.sum())]
    slot = np.searchsorted(texts, owner)
    at = places - begins[slot] + moved[slot]
    forward = Extensions(part)(at, at + periods)
    # Read backwards, the value that ends a text stands before it; the first text needs one more.
    mirrored = np.append(part[::-1], part.max() + 1)
    last = len(part) - 1
    backward = Extensions(mirrored)(last - at, last - at - periods) - 1
    start, length = at - backward, backward + forward + periods
    long = (length >= PERIODS * periods) & (length >= WORDS)
    slot, start, length, periods = slot[long], start[long], length[long], periods[long]
    start = start - moved[slot] + first[texts[slot]]
    # A multiple of the period finds the same stretch.
    order = np.lexsort((periods, length, start))
    start, length, periods = start[order], length[order], periods[order]
    new = np.ones(len(order), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, periods = start[new], length[new], periods[new]
    order = np.lexsort((periods, start))
    return Runs(start[order], length[order], periods[order])


def _kept_words(n: int, runs: Runs) -> np.ndarray:
    """Whether each word stands in no run, or only in first periods."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, runs.start + runs.period, 1)
    np.add.at(change, runs.start + runs.length, -1)
    return np.cumsum(change)[:-1] == 0


RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def collapse_runs(docs: DataFrame, text_col: str = "text", runs_col: str = "runs", kept_col: str = "collapsed_text") -> DataFrame:
    """``docs`` with the runs of each text, and the text with a single period left of each run.

    A run is a stretch of words with smallest period ``q``, at least ``4q`` and
    six words long, that can't be extended. ``runs_col`` lists start (the number of
    its first word, from 0), length and period, by start, then period.
    ``kept_col`` has the words left after dropping those that any run holds
    behind its first ``q``, joined by one space. A word is what stands between
    white space, unchanged.

    Null and empty texts have no runs and an empty text left. All other columns
    pass through, except those that have the names of the two results. A text
    is searched whole, however long. Repeated rows are rows of their own.
    """
    docs = docs.drop(runs_col, kept_col)
    names, text_at = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in slices(batch.column(text_at)):
                words = Words(part)
                strings = word_strings(words)
                runs = find_runs(strings.dictionary_encode().indices.to_numpy().astype(np.int64), words.counts)
                keep = _kept_words(len(words), runs)
                left = np.concatenate([[0], np.cumsum(keep)])[words.first]
                lists = pa.LargeListArray.from_arrays(left, strings.filter(pa.array(keep)))
                text_of = np.searchsorted(words.first, runs.start, "right") - 1
                rows = pa.StructArray.from_arrays([pa.array(x) for x in (runs.start - words.first[text_of], runs.length, runs.period)], RUN.names)
                found = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs.start, words.first), pa.int32()), rows)
                text = pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(at, len(part)).columns, found, text], [*names, runs_col, kept_col])

    new = [T.StructField(runs_col, T.ArrayType(RUN)), T.StructField(kept_col, T.StringType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *new]))


def run_report(docs: DataFrame) -> DataFrame:
    """For each document the number of its runs, the longest of them, and digests of all runs and of the text left."""
    found = collapse_runs(docs.select("doc_id", "text"))
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", F.array_max(ranked)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
