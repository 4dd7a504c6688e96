"""Near-duplicate text detection: word shingles, MinHash signatures and LSH banding.

Signatures are ``bands * rows`` minima of seeded 64-bit hashes over a text's
shingle set. They are computed relationally: shingles are exploded to rows,
hashed under every seed in one projection, and reduced with ``min`` per text,
which Spark combines per task before the shuffle. Banding turns signatures
into bucket keys: two texts with Jaccard similarity ``s`` share a bucket with
probability ``1 - (1 - s**rows)**bands`` (0.98 at s = 0.8 and 0.02 at s = 0.3
for 10 x 5). Candidates from a shared bucket are then scored exactly, so every
reported similarity is the true one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import UNICODE_WHITESPACE


def words(text: Column) -> Column:
    """Lower-cased words of ``text`` split on Unicode white space (no empty words).

    Every white space character is first translated to a space, so the split
    is on a plain ``' +'`` pattern.
    """
    spaced = F.translate(F.lower(text), UNICODE_WHITESPACE, " " * len(UNICODE_WHITESPACE))
    return F.array_remove(F.split(spaced, " +"), "")


def shingles_of(ws: Column, k: int = 5) -> Column:
    """Distinct ``k``-word shingles of a word array; fewer than ``k`` words make one shingle.

    Built from ``k`` shifted slices zipped together, so each word array is read
    a fixed number of times whatever its length.
    """
    n = F.size(ws)
    m = n - F.lit(k - 1)
    zipped = F.arrays_zip(*[F.slice(ws, F.lit(i + 1), F.greatest(m, F.lit(1))) for i in range(k)])
    joined = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[str(i)] for i in range(k)]))
    return F.when(n < F.lit(k), F.array(F.array_join(ws, " "))).otherwise(F.array_distinct(joined))


def word_shingles(text: Column, k: int = 5) -> Column:
    """Distinct ``k``-word shingles of lower-cased text split on white space."""
    return shingles_of(words(text), k)


def shingle_hashes(text: Column, k: int = 5) -> Column:
    """``word_shingles`` as 64-bit hashes, which take a fraction of the room of the text they stand for."""
    return F.transform(word_shingles(text, k), lambda s: F.xxhash64(s))


def minhash_signatures(docs: DataFrame, id_col: str, shingles_col: str, num_hashes: int) -> DataFrame:
    """``(id, _m0 .. _m{num_hashes-1})``: per text, the least hash of its shingles under each seed."""
    exploded = docs.select(id_col, F.explode(shingles_col).alias("_sh"))
    hashed = exploded.select(id_col, *[F.xxhash64(F.lit(i), F.col("_sh")).alias(f"_h{i}") for i in range(num_hashes)])
    return hashed.groupBy(id_col).agg(*[F.min(f"_h{i}").alias(f"_m{i}") for i in range(num_hashes)])


def band_buckets(signatures: DataFrame, id_col: str, bands: int, rows: int) -> DataFrame:
    """``(id, _band, _key)``: one bucket key per band of ``rows`` signature values."""
    keys = [
        F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + r}") for r in range(rows)]) for b in range(bands)
    ]
    return signatures.select(id_col, F.posexplode(F.array(*keys)).alias("_band", "_key"))


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(1.0))


def similar_pairs(
    docs: DataFrame,
    id_col: str,
    shingles_col: str,
    threshold: float,
    bands: int = 10,
    rows: int = 5,
) -> DataFrame:
    """Pairs ``(a, b)`` of distinct ids, ``a < b``, whose shingle sets have Jaccard >= ``threshold``.

    Candidates come from shared LSH buckets; each is scored exactly.
    """
    sig = minhash_signatures(docs, id_col, shingles_col, bands * rows)
    buckets = band_buckets(sig, id_col, bands, rows)
    left = buckets.select(F.col(id_col).alias("a"), "_band", "_key")
    right = buckets.select(F.col(id_col).alias("b"), "_band", "_key")
    candidates = left.join(right, ["_band", "_key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    sh = docs.select(id_col, shingles_col)
    scored = (
        candidates.join(sh.select(F.col(id_col).alias("a"), F.col(shingles_col).alias("_sa")), "a")
        .join(sh.select(F.col(id_col).alias("b"), F.col(shingles_col).alias("_sb")), "b")
        .select("a", "b", jaccard(F.col("_sa"), F.col("_sb")).alias("similarity"))
    )
    return scored.where(F.col("similarity") >= F.lit(threshold))
