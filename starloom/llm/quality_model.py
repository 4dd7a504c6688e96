"""A quality classifier without hand-made labels: heuristics vote, and a linear scorer learns from them.

Several labellers look at one property of a text each and vote good, bad or
nothing. None is reliable. Expectation-maximisation over how often each
combination of votes occurs estimates how accurate each labeller is, and with
that the probability that a text with given votes is good. These posterior
labels train a logistic scorer on hashed features of the words' shapes, which
judges texts on which no labeller is sure as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.llm.measures import in_repeated_windows, per_text, symbols
from starloom.llm.words import OTHER_BASE, Words, mix, run_hashes, slices
from starloom.session import checkpoint_dir
from starloom.sources.tables import read_table

#: Buckets of the hashed features, and documents that the scorer is fitted on at most.
BUCKETS, FIT_DOCUMENTS = 4096, 20_000

#: A text is kept from this probability of being good: losing a good text is worse than keeping a bad one.
KEEP_FROM = 0.3

#: Words added to each text's count when shares are taken.
FEW_WORDS = 5

#: For each labeller, up to where its property makes it vote good and from where bad. Every fault shows in two properties
#: or more, so the labellers overlap.
LABELLERS = {
    "share of words that are not plain": (0.2, 0.4),
    "share of words in repeated windows": (0.25, 0.5),
    "symbols per word": (0.1, 0.35),
    "share of words equal to the one before": (0.1, 0.3),
    "share of letters in upper case": (0.2, 0.6),
    "shouts (!) per word": (0.1, 0.4),
    "share of words that are single signs": (0.1, 0.25),
}
_ABSTAIN, _GOOD, _BAD = 0, 1, 2

#: Bytes by class: all lower case letters and all beyond ASCII are one, upper case and digits one each, signs their own.
_CLASS = np.arange(256, dtype=np.uint64) + np.uint64(1)
_CLASS[ord("a") : ord("z") + 1] = _CLASS[128:] = 1000
_CLASS[ord("A") : ord("Z") + 1] = 1001
_CLASS[ord("0") : ord("9") + 1] = 1002
_UPPER = (_CLASS == 1001)
_LETTER = _UPPER | (_CLASS == 1000)


def _properties(words: Words, hashes: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """One row for each text with what the labellers look at, in their order."""
    n = np.maximum(words.counts, 1)
    same = np.zeros(len(words), bool)
    same[1:] = hashes[1:] == hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    letter = _LETTER[words.data]
    lone = words.ends - words.starts == 1
    signs = lone & (_CLASS[words.data[words.starts]] < 1000)
    # A plain word has letters or digits and at most one sign.
    odd = np.concatenate([[0], np.cumsum(_CLASS[words.data] < 1000)])
    plain = (odd[words.ends] - odd[words.starts] <= 1) & ~signs
    return np.stack(
        [
            per_text(~plain, words.first) / n,
            per_text(repeated, words.first) / n,
            symbols(words) / n,
            per_text(same, words.first) / n,
            per_text(_UPPER[words.data], words.bounds) / np.maximum(per_text(letter, words.bounds), 1),
            per_text(words.data == ord("!"), words.bounds) / n,
            per_text(signs, words.first) / n,
        ],
        axis=1,
    )


def _shapes(words: Words) -> np.ndarray:
    """A bucket for the shape of each word: its classes of characters, with runs of one class drawn together."""
    classes = _CLASS[words.data]
    turn = np.ones(len(classes) + 1, bool)
    turn[1:-1] = classes[1:] != classes[:-1]
    turn[words.starts] = True
    place = np.concatenate([[0], np.cumsum(turn[:-1])])
    return (run_hashes(classes[turn[:-1]], place[words.starts], place[words.ends], OTHER_BASE) % np.uint64(BUCKETS)).astype(np.int64)


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of each feature present, and the labellers' properties.

    The value is the share of a text's words with that shape, less in texts of few words, which say little about their
    quality. Words in repeated windows count under a second bucket too.
    """
    hashes = words.hashes()
    repeated = in_repeated_windows(words, hashes)
    owner = np.repeat(np.arange(len(words.counts)), words.counts)
    again = int(mix(np.array([1], np.uint64))[0] % np.uint64(BUCKETS))
    keys = np.concatenate([owner * BUCKETS + _shapes(words), owner[repeated] * BUCKETS + again])
    keys, counts = np.unique(keys, return_counts=True)
    text, bucket = keys // BUCKETS, keys % BUCKETS
    return text, bucket, counts / (words.counts[text] + FEW_WORDS), _properties(words, hashes, repeated)


def votes_of(properties: np.ndarray) -> np.ndarray:
    good, bad = np.array(list(LABELLERS.values())).T
    return np.where(properties <= good, _GOOD, np.where(properties >= bad, _BAD, _ABSTAIN))


def posterior_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability of being good for each combination of votes (one a row), which ``counts`` texts have.

    Each labeller has its own chances of voting good, bad or nothing on good
    texts and on bad ones, independent of the other labellers. The search
    starts from the belief that a text with any bad vote is bad.
    """
    belief = np.where((votes == _BAD).any(1), 0.05, 0.95)
    for _ in range(rounds):
        logs = []
        for of_class in (belief, 1 - belief):
            weight = of_class * counts
            log = np.full(len(votes), np.log((weight.sum() + 1) / (counts.sum() + 2)))
            for labeller in votes.T:
                chance = np.bincount(labeller, weight, 3) + 1
                log += np.log(chance / chance.sum())[labeller]
            logs.append(log)
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        if np.abs(new - belief).max() < 1e-6:
            break
        belief = new
    return new


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed features and the constant term; a positive sum means good."""

    weights: np.ndarray
    constant: float

    def probability(self, text: np.ndarray, bucket: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(text, self.weights[bucket] * value, n) + self.constant
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def fit_scorer(text: np.ndarray, bucket: np.ndarray, value: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> QualityModel:
    """A logistic scorer for soft labels, by gradient descent with momentum."""
    n = max(len(labels), 1)
    model, speed = QualityModel(np.zeros(BUCKETS), 0.0), np.zeros(BUCKETS + 1)
    for _ in range(steps):
        error = model.probability(text, bucket, value, len(labels)) - labels
        slope = np.append(np.bincount(bucket, error[text] * value, BUCKETS) / n + penalty * model.weights, error.sum() / n)
        speed = 0.9 * speed - 2.0 * slope
        model = QualityModel(model.weights + speed[:-1], model.constant + speed[-1])
    return model


def fit_quality_model(docs: DataFrame, text_col: str = "text", fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Estimate the labellers' accuracy on all documents, and fit the scorer on at most ``fit_documents``.

    Those are the different texts with the smallest hashes, so the choice doesn't depend on order or partitions.
    """
    checkpoint_dir(docs.sparkSession)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                words = Words(texts)
                text, bucket, value, properties = _features(words)
                hashes = run_hashes(words.hashes(), words.first[:-1], words.first[1:], OTHER_BASE)
                code = votes_of(properties) @ 3 ** np.arange(len(LABELLERS))
                offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((bucket, pa.int32()), (value, pa.float32()))]
                out = [pa.array(hashes.view(np.int64)), pa.array(code, pa.int32()), pa.array(words.counts > 0), *lists]
                yield pa.RecordBatch.from_arrays(out, ["hash", "votes", "some", "buckets", "shares"])

    voted = docs.select(text_col).mapInArrow(vote, "hash long, votes int, some boolean, buckets array<int>, shares array<float>")
    voted = voted.where("some").drop("some").checkpoint()
    # At most 3 ** 7 combinations of votes, and the bounded sample.
    patterns = voted.groupBy("votes").count().orderBy("votes").collect()
    if not patterns:
        return QualityModel(np.zeros(BUCKETS), 0.0)
    codes = np.array([r["votes"] for r in patterns])
    votes = codes[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    belief = posterior_labels(votes, np.array([r["count"] for r in patterns]))
    # Hashes are spread evenly, so those below a bound are about twice as many as needed, however large the table.
    texts = voted.agg(F.approx_count_distinct("hash")).first()[0]
    bound = -(2**63) + int(min(1.0, 2 * fit_documents / texts) * (2**64 - 1))
    few = voted.where(F.col("hash") <= min(bound, 2**63 - 1)).dropDuplicates(["hash"])
    sample = few.orderBy("hash").limit(fit_documents).toArrow()
    buckets, shares = sample["buckets"].combine_chunks(), sample["shares"].combine_chunks()
    text = np.repeat(np.arange(len(sample)), buckets.value_lengths().to_numpy(zero_copy_only=False))
    labels = belief[np.searchsorted(codes, sample["votes"].to_numpy())]
    return fit_scorer(text, buckets.flatten().to_numpy(), shares.flatten().to_numpy().astype(float), labels)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "quality") -> DataFrame:
    """``docs`` with the probability that each text is good; all other columns pass through.

    A null text, or one without words, scores 0. An existing column ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    names, text_at = docs.columns, docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(text_at)):
                words = Words(texts)
                scores = model.probability(*_features(words)[:3], len(texts)) * (words.counts > 0)
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns, pa.array(scores)], [*names, score_col])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())]))


def keep_good(docs: DataFrame, text_col: str = "text", least: float = KEEP_FROM) -> DataFrame:
    """The documents that a model fitted on them scores at ``least`` or more, all columns unchanged."""
    score = "_quality_score"
    return score_quality(docs, fit_quality_model(docs, text_col), text_col, score).where(F.col(score) >= least).select(docs.columns)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"])
    scored = score_quality(docs, fit_quality_model(docs))
    return scored.select("doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("kept"))
