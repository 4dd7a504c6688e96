"""Quality rules against counts by hand, the classifier against labels it has not seen, and the source mix."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import mixing, quality_model, quality_rules
from starloom.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, source string"


def prose(r, n):
    """Made-up sentences of n words."""
    w = ["".join(r.choices("abcdefghijklmnoprstuvw", k=r.randrange(2, 10))) for _ in range(n)]
    return " ".join(x + ("." if i % 9 == 8 else "") for i, x in enumerate(w))


def counts_by_hand(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_counts_match_those_by_hand(spark):
    r = random.Random(2)
    texts = [None, "", "\n", "a", "a\na\n a\na", "x\n\nx\n", "a b c a b c", "é| ü é| ü é| ü", "&" * 9]
    texts += ["".join(r.choices(["a", "b", " ", "\n", "\t", "é", "#", "\r\n"], k=r.randrange(60))) for _ in range(300)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {x.doc_id: tuple(x[c] for c in quality_rules.COUNTS) for x in quality_rules.text_counts(df, "text").collect()}
    assert got == {i: counts_by_hand(t) for i, t in enumerate(texts)}


def test_limits_follow_the_source(spark):
    r = random.Random(3)
    rows = [(i, prose(r, 120), "en", "prose") for i in range(150)]
    # In a source of formulas, symbols are ordinary.
    rows += [(1000 + i, re.sub(" ", " $ ", prose(r, 60)), "en", "formulas") for i in range(150)]
    rows += [(2000, re.sub(" ", " $ ", prose(r, 60)), "en", "prose"), (2001, "too short", "en", "prose"), (2002, "again and " * 100, "en", "prose")]
    rows += [(2003, prose(r, 120), None, None), (2004, None, "en", "prose"), (2004, None, "en", "prose")]
    got = {x.doc_id: x for x in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    dropped = {i for i, x in got.items() if not x.kept}
    assert dropped == {2000, 2001, 2002, 2004}
    # Words of one symbol make the mean word short as well.
    assert got[2000].failed_rules == ["symbol_share", "word_length"] and not got[2000].base_failed
    assert got[2001].base_failed and got[2002].base_failed and got[2004].n_words == 0
    assert quality_rules.judge_quality(spark.createDataFrame([], DOCS)).collect() == []


def test_repeated_lines_are_a_share_of_all_lines(spark):
    r = random.Random(4)
    lines = [prose(r, 40) for _ in range(12)]
    rows = [(i, prose(r, 120), "en", "prose") for i in range(150)]
    rows.append((1000, "\n".join([*lines, *lines[:2]]), "en", "prose"))
    # Five of eleven lines repeat, but a long one among them holds most of the words.
    short = [prose(r, 11) for _ in range(5)]
    rows.append((1001, "\n".join([*short, *short, prose(r, 200)]), "en", "prose"))
    got = {x.doc_id: x for x in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1000].kept
    assert not got[1001].base_failed and got[1001].failed_rules == ["dup_line_share"]


def test_classifier_agrees_with_labels_it_never_saw(spark, sf001):
    docs = read_table(spark, sf001, "documents", ["doc_id", "text"])
    labels = {r.doc_id: r.quality for r in read_table(spark, sf001, "labels").collect()}
    scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs)).collect()
    right = [(r.quality >= quality_model.KEEP_FROM) == bool(labels[r.doc_id]) for r in scored if labels.get(r.doc_id) is not None]
    assert len(right) > 300 and np.mean(right) > 0.97


def test_posterior_finds_the_reliable_labellers():
    r = np.random.default_rng(5)
    good = r.random(20_000) < 0.8
    chances = np.array([0.95, 0.9, 0.6])  # how often each labeller votes rightly
    right = r.random((len(good), 3)) < chances
    votes = np.where(right == good[:, None], 1, 2)
    patterns, of, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    belief = quality_model.posterior_labels(patterns, counts)[of.ravel()]
    assert ((belief > 0.5) == good).mean() > 0.94


def test_scores_of_odd_rows(spark):
    r = random.Random(6)
    rows = [(i, prose(r, 80), "en", "a") for i in range(40)] + [(50 + i, "### %%% " * 60, "en", "a") for i in range(10)]
    rows += [(100, None, None, None), (101, "", "en", "a"), (102, prose(r, 60_000), "en", "a")]
    df = spark.createDataFrame(rows, DOCS)
    kept = quality_model.keep_good(df)
    assert kept.schema == df.schema
    assert {x.doc_id for x in kept.collect()} == {*range(40), 102}
    assert quality_model.keep_good(df.limit(0)).collect() == []


# The mix of sources


def targets_by_hand(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        each = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if each * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: each * weight[s] for s in open_}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(target[s] for s in over)
        open_ -= over
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    r, rows = random.Random(8), []
    for source, n in (("b", 300), ("a", 40), (None, 60), ("é", 5), ("c", 0)):
        rows += [(len(rows) + i, prose(r, int(r.paretovariate(1.2) * 20)), "en", source) for i in range(n)]
    rows += [(5000, None, "en", "c"), (5001, "", "en", "b"), (5002, "word " * 3_000, "en", "b")]
    df = spark.createDataFrame(rows, DOCS).repartition(7)
    return df, rows, mixing.mix_documents(df).collect()


def test_mix_meets_its_targets(mixed):
    _, rows, got = mixed
    source = {i: s for i, _, _, s in rows}
    sizes, taken, target = Counter(), Counter(), {}
    for x in got:
        sizes[source[x.doc_id]] += x.size
        taken[source[x.doc_id]] += x.taken
        target[source[x.doc_id]] = x.target
        assert x.taken == x.copies * x.size and 0 <= x.copies <= 3
    assert {x.doc_id: x.size for x in got} == {i: len((t or "").split()) for i, t, _, _ in rows}
    assert target == pytest.approx(targets_by_hand(sizes))
    # Whole copies of a few documents can't meet a target to the word: one short document is allowed for.
    short = {s: min((x.size for x in got if source[x.doc_id] == s and x.size), default=0) for s in sizes}
    assert {s: (taken[s], target[s]) for s in sizes if abs(taken[s] - target[s]) > 0.01 * target[s] + short[s]} == {}


def test_mix_is_the_same_in_another_order(mixed):
    df, _, got = mixed
    again = mixing.mix_documents(df.orderBy("text").coalesce(2)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_taking_the_mix_repeats_rows(spark, mixed):
    df, rows, got = mixed
    taken = mixing.take_mix(df)
    assert taken.schema == df.schema
    times = defaultdict(int, Counter(r.doc_id for r in taken.collect()))
    assert all(times[x.doc_id] == x.copies for x in got)
    assert mixing.take_mix(df.limit(0)).collect() == []


def test_equal_rows_share_their_copies(spark):
    # Source b is wanted twice as much as a, so all of its rows are taken more than once.
    rows = [(7, "one two three", "en", "b")] * 4 + [(i, "w " * 12, "en", "a") for i in range(20, 30)] + [(7, "w " * 12, "en", "a"), (None, "w w", "en", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, _id string, source string")
    wanted, taken = Counter(), Counter()
    for x in mixing.mix_documents(df).collect():
        wanted[x.doc_id, x.size] += x.copies
    for x in mixing.take_mix(df).collect():
        taken[x.doc_id, len(x.text.split())] += 1
    assert wanted[7, 3] == 12 and taken == wanted


def test_word_length_limits_follow_the_spread_of_their_source(spark):
    r, rows = random.Random(9), []
    for i in range(400):
        letters = r.choice((3, 12)) if i % 2 else 5
        rows.append((i, " ".join("".join(r.choices("abcdefgh", k=letters)) for _ in range(60)), "en", ("even", "mixed")[i % 2]))
    rows += [(1000, "abcdefgh " * 2 + " ".join("".join(r.choices("abcdefgh", k=12)) for _ in range(60)), "en", "even")]
    got = {x.doc_id for x in quality_rules.judge_quality(spark.createDataFrame(rows, DOCS)).collect() if not x.kept}
    assert got == {1000}
