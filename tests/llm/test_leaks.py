"""Benchmark passages in texts against a plain search for every window."""

import hashlib
import random
import re

import pytest

from starloom.llm import benchmark_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, width=10):
    windows = {}
    for item, text in items:
        w = plain_words(text)
        for i in range(max(len(w) - width, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + width]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = plain_words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=str)


def made_up(seed):
    """Texts that hold whole items, parts of them and texts of few different words."""
    r = random.Random(seed)
    word = lambda: r.choice(["Étude", "x1", "THE", "of", "naïve", "b", "c", "42", " ", "日本"]) + str(r.randrange(4))
    items = [(i, " ".join(word() for _ in range(r.choice([1, 2, 4, 6, 9, 10, 11, 25])))) for i in range(40)]
    docs = []
    for i in range(150):
        parts = [[word() for _ in range(r.randrange(12))]]
        for _ in range(r.randrange(4)):
            w = r.choice(items)[1].split(" ")
            a = r.randrange(len(w))
            parts += [w[a:] if r.random() < 0.4 else w, [word() for _ in range(r.randrange(5))]]
        docs.append((i, r.choice([" ", "-", ".\n", "\x7f_"]).join(w for p in parts for w in p)))
    return docs, items


@pytest.fixture()
def few_bits(monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "MOST_BITS", 2**15)


def hits(spark, docs, items, **settings):
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.benchmark_hits(docs, items, **settings).collect()
    return sorted(((x.doc_id, x.n_words, x.n_hit, x["items"]) for x in found), key=str)


def test_hits_match_a_search_for_every_window(spark):
    docs, items = made_up(1)
    want = by_hand(docs, items)
    assert len({x[2] for x in want}) > 20
    assert hits(spark, docs, items) == want


def test_a_full_lookup_table_changes_no_result(spark, few_bits):
    r = random.Random(5)
    items = [(i, " ".join(f"w{r.randrange(300)}" for _ in range(200))) for i in range(300)]
    docs = [(i, " ".join(f"w{r.randrange(300)}" for _ in range(50)) + " " + items[i][1][:90]) for i in range(60)]
    assert hits(spark, docs, items) == by_hand(docs, items)


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = [(1, None), (2, ""), (None, text), (3, text.upper()), (3, text.upper()), (4, "-- !"), (5, text[4:] + "," + "x " * 100_000)]
    items = [(7, text), (7, text), (10, text), (None, text), (8, None), (9, " . ")]
    assert hits(spark, docs, items) == by_hand(docs, [x for x in items if x[0]])
    assert hits(spark, docs, []) == by_hand(docs, [])
    assert hits(spark, [], items) == []


def test_digests_of_a_folder_of_tables(spark, tmp_path):
    docs, items = made_up(2)
    extra = spark.createDataFrame([(i, t, 5, "a") for i, t in docs], "doc_id long, text string, row int, items string")
    extra.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(tuple, benchmark_leaks.document_leaks(spark, str(tmp_path)).collect()), key=str)
    digest = lambda found: hashlib.sha256(",".join(found).encode()).hexdigest()
    assert got == [(i, n, hit, len(found), digest(found), hit > 0) for i, n, hit, found in by_hand(docs, items)]
