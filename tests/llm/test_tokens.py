"""Byte-level BPE against the tiktoken library, and exact round trips."""

import base64
import hashlib

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=table, special_tokens={})


def encode_here(vocabulary, texts):
    stretches, stretch, counts = bpe._split(pa.array(texts, pa.string()), regex.compile(bpe.SPLIT))
    ids, ends = bpe._stretch_tokens(vocabulary, stretches)
    at, out = 0, []
    for n in counts:
        out.append([int(i) for s in stretch[at : at + n] for i in ids[ends[s] : ends[s + 1]]])
        at += n
    return out


PIECES = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "　", "1", "22", "'s", "'", "!", "é", "漢", "😀", "aaaa", "\r\n", "²", "<|endoftext|>"]


def test_ids_are_those_of_the_library(ranks, library):
    vocabulary = bpe.Vocabulary(ranks)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), st.text(max_size=20)), max_size=8))
    def check(texts):
        assert encode_here(vocabulary, texts) == [library.encode_ordinary(t) for t in texts]

    check()


def test_encoding_and_decoding_of_odd_rows(spark, ranks, library):
    texts = [None, "", " ", "  two  spaces ", "plain text", "plain text", "word " * 50_000, "a" * 20_000, "\U0001f600́"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    encoded = bpe.encode(df, "text", ranks)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].token_ids for i in range(len(texts))] == [library.encode_ordinary(t or "") for t in texts]
    assert rows[4].decoded == "kept"
    decoded = {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, "token_ids", ranks).collect()}
    assert [decoded[i] for i in range(len(texts))] == [(t or "").encode() for t in texts]
    assert bpe.encode(df.limit(0), "text", ranks).collect() == []
    checked = bpe.encode(df, "text", ranks, lossless_col="decoded").collect()
    assert {r.doc_id: r.token_ids for r in checked} == {i: r.token_ids for i, r in rows.items()} and all(r.decoded for r in checked)


def test_null_ids_decode_to_null(spark, ranks):
    df = spark.createDataFrame([(1, None), (2, []), (3, [0])], "doc_id long, ids array<int>")
    got = {r.doc_id: r.decoded for r in bpe.decode(df, "ids", ranks).collect()}
    assert got[1] is None and got[2] == b"" and len(got[3]) == 1


def test_digests_of_a_folder_of_tables(spark, library, tmp_path):
    texts = ["The cat's  hat\n\n", "漢字 😀 12345", "", None, "a" * 5_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda data: hashlib.sha256(data).hexdigest()
    expected = {}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        expected[i] = (len(ids), digest(",".join(map(str, ids)).encode()), digest((text or "").encode()))
    got = bpe.document_tokens(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got} == expected
