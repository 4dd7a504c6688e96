"""Exact copies, near duplicates and repeated passages against brute force on small tables."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import exact_dedup, near_dedup, substrings

DOCS = "doc_id long, text string, lang string"


def words(n, seed):
    """Made-up words, enough of them that two texts share none by chance."""
    r = random.Random(seed)
    return [f"w{r.randrange(10**9)}" for _ in range(n)]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Exact copies


def exact(spark, rows, **settings):
    df = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    return exact_dedup.exact_copies(df, **settings).collect()


def test_texts_equal_up_to_white_space_are_one_group(spark):
    rows = [(5, "a  b\n"), (2, "a b "), (9, "a\tb\r\n"), (3, "a b"), (4, "A b "), (7, None), (6, ""), (8, " "), (1, "a b ")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact(spark, rows)}
    assert got == {
        2: (2, 3, True), 5: (2, 3, False), 9: (2, 3, False), 3: (3, 1, True), 4: (4, 1, True),
        6: (6, 2, True), 7: (6, 2, False), 8: (8, 1, True), 1: (1, 1, True),
    }
    digest = {r.doc_id: r.text_sha256 for r in exact(spark, rows)}
    assert digest[9] == hashlib.sha256(b"a b ").hexdigest() and digest[7] == hashlib.sha256(b"").hexdigest()


def test_colliding_hashes_keep_different_texts_apart(spark):
    rows = [(i, f"text {i % 5}") for i in range(50)]
    got = exact(spark, rows, content_hash=lambda text: F.lit("same"))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(i, i % 5, 10) for i in range(50)}


def test_exact_copies_of_odd_rows(spark):
    # A null id is kept and counts; a row that comes twice has one verdict.
    got = exact(spark, [(None, "x"), (3, "x"), (4, "x"), (3, "x"), (None, "alone")])
    assert sorted(((r.doc_id or 0), r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 1, True), (0, 3, 4, True), (3, 3, 4, True), (3, 3, 4, True), (4, 3, 4, False)
    ]
    assert exact(spark, []) == []


def test_dropping_copies_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, "x", "a", 7), (2, "x", "b", 8), (3, None, None, None)], "doc_id long, text string, keep_id string, kept int")
    got = exact_dedup.drop_exact_copies(df)
    assert got.schema == df.schema
    assert sorted(map(tuple, got.collect())) == [(1, "x", "a", 7), (3, None, None, None)]


def test_a_unique_text_stays_where_its_id_also_names_a_copy(spark):
    rows = [(3, "copied", "a"), (5, "copied", "b"), (5, "unique", "c"), (5, "unique", "d"), (None, "copied", "e")]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_sha256 string")
    assert sorted(r.text_sha256 for r in exact_dedup.drop_exact_copies(df).collect()) == ["a", "c", "d", "e"]


# Near duplicates


def test_dart_signatures_agree_as_often_as_the_sets_are_similar():
    r = np.random.default_rng(0)
    elements = r.integers(0, 2**63, 300, dtype=np.uint64)
    owner, members = np.repeat([0, 1], 250), np.concatenate([elements[:250], elements[50:]])
    weights = r.random(500) * 3 + 0.01
    a, b = np.zeros(300), np.zeros(300)
    a[:250], b[50:] = weights[:250], weights[250:]
    for w, expected in ((None, 200 / 300), (weights, np.minimum(a, b).sum() / np.maximum(a, b).sum())):
        one, other = near_dedup.dart_signatures(owner, members, w, 2, 4096)
        assert abs((one == other).mean() - expected) < 0.04


def near(spark, rows, **settings):
    df = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    return {r.doc_id: (r.class_id, r.class_size, r.kept) for r in near_dedup.near_duplicate_groups(df, **settings).collect()}


def shingles(text):
    w = split(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else {()})


def test_near_duplicates_match_all_pairs_with_union_find(spark):
    r, rows = random.Random(4), []
    for family in range(12):
        base = words(r.choice([8, 60, 300]), family)
        for _ in range(12):  # copies with ever more words changed: some are linked only through others
            copy = list(base)
            for _ in range(r.randrange(0, max(2, len(base) // 25))):
                copy[r.randrange(len(copy))] = f"x{r.randrange(10**9)}"
            rows.append((len(rows), " ".join(copy)))
            base = copy if r.random() < 0.5 else base
    r.shuffle(rows)
    parent = {i: i for i, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = {i: shingles(t) for i, t in rows}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    sizes = Counter(find(i) for i in sets)
    assert 12 < len(sizes) < len(rows)
    assert near(spark, rows) == {i: (find(i), sizes[find(i)], i == find(i)) for i in sets}


def test_half_alike_copies_make_few_pairs(spark):
    # 300 copies with 3 % of their words changed are about 0.75 similar to each other, so nearly none are linked.
    r, base, rows = random.Random(8), words(400, 1), []
    for i in range(300):
        rows.append((i, [w if r.random() > 0.03 else f"y{r.randrange(10**9)}" for w in base]))
    members = spark.createDataFrame([(i, i) for i, _ in rows], "item long, component long")
    texts = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "id long, text string")
    pairs = near_dedup._rare_pairs(members, near_dedup.shingle_sets(texts, "id", "text", 5), 0.8).collect()
    sets = {i: shingles(" ".join(w)) for i, w in rows}
    linked = {(i, j) for i in sets for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert linked and {(max(p), min(p)) for p in pairs} >= linked
    assert len(pairs) < 0.4 * 300 * 299 / 2


def test_near_duplicates_of_odd_rows(spark):
    long = " ".join(words(30_000, 1))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one  two"), (6, "one three"), (7, long), (8, long + " more"), (9, long), (9, long)]
    got = near(spark, rows)
    assert [got[i][0] for i in range(1, 10)] == [1, 1, 1, 4, 4, 6, 7, 7, 7]
    assert near(spark, []) == {}
    assert near(spark, [(None, "a b c d e f"), (1, "a b c d e f")]) == {None: (None, 1, True), 1: (1, 1, True)}


def test_dropping_near_duplicates_keeps_other_columns(spark):
    text = " ".join(words(200, 3))
    df = spark.createDataFrame([(1, text, 5), (2, text + " end", 6), (3, "else", None)], "doc_id long, text string, class_id int")
    got = near_dedup.drop_near_duplicates(df)
    assert got.schema == df.schema and sorted(r.doc_id for r in got.collect()) == [1, 3]


def test_a_text_without_near_duplicates_stays_whatever_its_id(spark):
    text, other = " ".join(words(200, 3)), " ".join(words(200, 4))
    rows = [(1, text, "a"), (2, text + " end", "b"), (1, other, "c"), (2, "else", "d"), (None, text, "e")]
    got = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, document string")).collect()
    assert {r.document for r in got} == {"a", "c", "d", "e"}


# Repeated passages


def cut_by_hand(rows, width=20):
    first, kept = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        w, removed = split(text), set()
        for j in range(len(w) - width + 1):
            if first.setdefault(tuple(w[j : j + width]), (i, j)) != (i, j):
                removed.update(range(j, j + width))
        kept[i] = (len(w), len(removed), " ".join(x for j, x in enumerate(w) if j not in removed))
    return kept


@pytest.mark.parametrize("block_bytes", [300, 5_000, 8_000_000])
def test_passages_match_a_dictionary_of_windows(spark, block_bytes):
    r, rows = random.Random(7), []
    shared = [words(n, 100 + n) for n in (19, 20, 21, 33, 70)]
    for i in range(60):
        parts = [words(r.randrange(0, 30), 1000 + i)]
        for _ in range(r.randrange(4)):
            p = r.choice(shared)
            start = r.randrange(0, 5)
            parts += [p[start:], words(r.randrange(0, 9), r.random())]
        rows.append((r.randrange(10**6) * 100 + i, r.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(-5, None), (-4, ""), (-3, "é " * 45), (-2, " ".join("ab" * 50))]
    df = spark.createDataFrame([(i, t, "en") for i, t in rows], DOCS)
    got = substrings.cut_repeated_passages(df, block_bytes=block_bytes).collect()
    assert {x.doc_id: (x.n_words, x.n_removed, x.kept_text) for x in got} == cut_by_hand(rows)


def test_any_two_positions_share_a_place_in_the_cover():
    inside = {(a - b) % substrings.PERIOD for a in substrings.COVER for b in substrings.COVER}
    assert inside == set(range(substrings.PERIOD))


def test_passages_of_odd_rows(spark):
    text = " ".join(words(25, 5))
    df = spark.createDataFrame([(None, text, "a"), (1, text, "a"), (2, text, "b"), (2, text, "b")], DOCS)
    got = defaultdict(list)
    for x in substrings.cut_repeated_passages(df).collect():
        got[x.doc_id].append(x.n_removed)
    assert got == {None: [25], 1: [0], 2: [25, 25]}
    assert substrings.cut_repeated_passages(df.limit(0)).collect() == []


def test_digests_of_a_folder_of_tables(spark, tmp_path):
    passage = " ".join(words(30, 5))
    rows = [(1, f"a {passage} b"), (2, f"c\n{passage}  d"), (3, None), (4, "short"), (5, f"a {passage} b")]
    spark.createDataFrame(rows, DOCS.rpartition(",")[0]).write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    cut = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.document_passages(spark, str(tmp_path)).collect()}
    assert cut == {i: (n, removed, digest(kept)) for i, (n, removed, kept) in cut_by_hand(rows).items()}
    copies = {r.doc_id: (r.keep_id, r.text_sha256) for r in exact_dedup.document_copies(spark, str(tmp_path)).collect()}
    assert copies == {i: (1 if i == 5 else i, digest(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""))) for i, t in rows}


def test_the_text_that_meets_most_others_heads_its_buckets(spark):
    # Item 9 shares a bucket with each of the others, which share none among themselves.
    shared = [(key, item, 2) for key in (1, 2, 3) for item in (key, 9)] + [(4, 5, 2), (4, 6, 2)]
    heads = near_dedup.bucket_heads(spark.createDataFrame(shared, "key long, item long, n long"))
    assert {(r.key, r["head"]) for r in heads.collect()} == {(1, 9), (2, 9), (3, 9), (4, 5)}
