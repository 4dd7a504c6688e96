"""Repeating stretches of words against a search by definition."""

import random
import re

import numpy as np
import pytest

from starloom.llm import repeat_runs


def by_definition(words):
    """Every (start, length, period) of a stretch that no neighbour extends, with its smallest period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up(seed, n=300):
    """Texts with loops inside loops, loops side by side, and few different words."""
    r, texts = random.Random(seed), []
    for _ in range(n):
        words = []
        for _ in range(r.randrange(5)):
            loop = [r.choice("abcde") for _ in range(r.choice([1, 1, 2, 3, 5, 13, 14, 40]))]
            loop = loop * r.choice([1, 4]) + loop[: r.randrange(3)]
            words += (loop * r.choice([1, 2, 3, 4, 6]))[: r.randrange(1, 400)] + [r.choice("abxyz") for _ in range(r.randrange(4))]
        texts.append(words)
    return texts


def test_runs_match_the_definition():
    texts = made_up(1)
    counts = np.array([len(t) for t in texts])
    values = np.array([ord(w) for t in texts for w in t])
    runs, first = repeat_runs.find_runs(values, counts), np.cumsum(counts) - counts
    want = [(first[i] + s, n, q) for i, t in enumerate(texts) for s, n, q in by_definition(t)]
    assert len(want) > 500
    assert list(zip(*(x.tolist() for x in runs))) == want


def test_extensions_match_a_plain_comparison():
    r = np.random.default_rng(3)
    values = np.concatenate([np.tile(r.integers(0, 2, 7), 30), r.integers(0, 2, 100), [2]])
    a, b = np.array([(i, j) for i in range(len(values)) for j in range(0, len(values), 3) if i != j]).T
    plain = [next(n for n in range(len(values)) if max(i, j) + n == len(values) or values[i + n] != values[j + n]) for i, j in zip(a, b)]
    assert repeat_runs.Extensions(values)(a, b).tolist() == plain


@pytest.mark.parametrize("places", [50, 2_000_000])
def test_texts_and_what_is_left_of_them(spark, monkeypatch, places):
    monkeypatch.setattr(repeat_runs, "PLACES", places)
    r = random.Random(4)
    rows = [(i, re.sub(" ", lambda m: r.choice([" ", "\n\t", "\r "]), " ".join(t)), i, "x") for i, t in enumerate(made_up(2, 100))]
    rows += [(-1, None, 1, None), (-2, "", 1, None), (-3, " \n", 1, None), (None, "é " * 9, 1, None), (5, "a b c", 2, None), (5, "a b c", 2, None)]
    rows += [(-4, "loop " * 100_000 + "end", 1, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string")
    got = repeat_runs.collapse_runs(df).collect()
    assert len(got) == len(rows)
    for x in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", x.text or "")
        runs = [(0, 100_000, 1)] if x.doc_id == -4 else by_definition(words)
        assert [tuple(r) for r in x.runs] == runs and x.collapsed_text == collapsed(words, runs)
    assert repeat_runs.collapse_runs(df.limit(0)).collect() == []
