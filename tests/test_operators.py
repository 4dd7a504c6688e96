"""Operators against brute-force Python on small built inputs, odd rows included."""

import itertools
import random

from pyspark.sql import functions as F

from starloom.operators.dedup import first_per_key
from starloom.operators.documents import fold_updates
from starloom.operators.graph import connected_components
from starloom.operators.similarity import similar_pairs, word_shingles
from starloom.plans.models import with_learnable_types

STORE_SCHEMA = "_id string, a string, b array<string>, c struct<x:string,y:string>, timestamp timestamp_ntz"
UPD_SCHEMA = "_id string, a string, b array<string>, c struct<x:string,y:string>, fetched_at timestamp_ntz, rid bigint, pos int"


def test_fold_updates_field_by_field(spark):
    import datetime as dt

    t0, t1, t2 = (dt.datetime(2026, 1, d) for d in (1, 2, 3))
    store = spark.createDataFrame(
        [("k1", "old", ["x"], ("p", "q"), t0), ("k2", None, None, None, t0), ("k3", "keep", None, None, t0)], STORE_SCHEMA
    )
    updates = spark.createDataFrame(
        [
            ("k1", None, ["y"], ("p2", None), t1, 1, 0),  # omits a: old value stays; c replaced whole
            ("k1", "new", None, None, t2, 2, 0),
            ("k4", "ins", None, None, t1, 1, 1),  # unseen key inserts
            ("k4", None, ["z"], None, t1, 1, 2),  # same response, later position
            (None, "skip", None, None, t2, 3, 0),  # null key skipped
        ],
        UPD_SCHEMA,
    )
    out = fold_updates(store, updates, "_id", ["a", "b", "c"], ["fetched_at", "rid", "pos"], "fetched_at")
    got = {r["_id"]: (r.a, r.b, r.c and tuple(r.c), r.timestamp) for r in out.collect()}
    assert got == {
        "k1": ("new", ["y"], ("p2", None), t2),
        "k2": (None, None, None, t0),
        "k3": ("keep", None, None, t0),
        "k4": ("ins", ["z"], None, t1),
    }


def test_fold_updates_matches_sequential_python(spark):
    import datetime as dt

    rnd = random.Random(7)
    store = [(f"k{i}", rnd.choice([None, "s"]), None, None, dt.datetime(2026, 1, 1)) for i in range(5)]
    updates = []
    for rid in range(30):
        for pos in range(rnd.randint(0, 3)):
            updates.append((f"k{rnd.randint(0, 7)}", rnd.choice([None, f"v{rid}"]), None, None, dt.datetime(2026, 1, 1 + rid % 5), rid, pos))
    state = {k: {"a": a, "timestamp": ts} for k, a, _b, _c, ts in store}
    for key, a, _b, _c, at, _rid, _pos in sorted(updates, key=lambda u: (u[4], u[5], u[6])):
        doc = state.setdefault(key, {"a": None, "timestamp": at})
        if a is not None:
            doc["a"] = a
        doc["timestamp"] = at
    out = fold_updates(
        spark.createDataFrame(store, STORE_SCHEMA),
        spark.createDataFrame(updates, UPD_SCHEMA),
        "_id", ["a", "b", "c"], ["fetched_at", "rid", "pos"], "fetched_at",
    )
    assert {r["_id"]: {"a": r.a, "timestamp": r.timestamp} for r in out.collect()} == state


def test_first_per_key_takes_first_by_order_with_null_key_group(spark):
    rows = [("a", "f2", 1, "x"), ("a", "f1", 9, "y"), ("b", "f1", 1, "z"), (None, "f1", 2, "n1"), (None, "f1", 1, "n2")]
    df = spark.createDataFrame(rows, "k string, f string, l int, v string")
    got = {r.k: r.v for r in first_per_key(df, "k", ["f", "l"]).collect()}
    assert got == {"a": "y", "b": "z", None: "n2"}


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comp.values() for n in members}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain and a hub with many spokes, the shapes that need many rounds or skew.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("h000", f"s{i:03d}") for i in range(80)]
    all_nodes = sorted(set(nodes) | {x for e in edges for x in e})
    want = _union_find(all_nodes, edges)
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    assert {r.node: r.component for r in got.collect()} == want


def _shingles(text):
    w = text.lower().split()
    return {" ".join(w)} if len(w) < 5 else {" ".join(w[i : i + 5]) for i in range(len(w) - 4)}


def test_similar_pairs_finds_near_copies_and_scores_exactly(spark):
    rnd = random.Random(11)
    vocab = [f"w{i}" for i in range(400)]
    base = [" ".join(rnd.choice(vocab) for _ in range(120)) for _ in range(6)]
    texts = {}
    for i, b in enumerate(base):
        texts[f"d{i}"] = b
        words = b.split()
        words[rnd.randrange(len(words))] = "changed"  # a near copy
        texts[f"e{i}"] = " ".join(words)
    texts["short"] = "only three words"
    texts["short2"] = "Only Three  words"
    df = spark.createDataFrame(list(texts.items()), "id string, text string")
    docs = df.select("id", word_shingles(F.col("text")).alias("sh"))
    got = {(r.a, r.b): r.similarity for r in similar_pairs(docs, "id", "sh", 0.8).collect()}
    sets = {k: _shingles(v) for k, v in texts.items()}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert set(want) <= set(got)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert all(v >= 0.8 for v in got.values())


def test_types_with_enough_examples_are_learned_from_large_tables_too(spark):
    def learned(rare, common):
        label = F.when(F.col("id") < rare, "Seasonal").otherwise("Full-time").alias("label_text")
        return {r.label_text: r.n for r in with_learnable_types(spark.range(rare + common).select(label)).groupBy("label_text").agg(F.count("*").alias("n")).collect()}

    assert learned(12, 50_000) == {"Seasonal": 12, "Full-time": 50_000}
    assert learned(1, 200) == {"Seasonal": 1, "Full-time": 200}
    assert learned(2, 50_000) == {"Full-time": 50_000}
