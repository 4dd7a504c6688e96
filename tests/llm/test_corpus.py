"""The corpus pipeline from documents to tokens on a small made-up folder of tables."""

import random

import corpus_pipeline


def prose(r, n):
    """Made-up sentences of n words."""
    w = ["".join(r.choices("abcdefghijklmnoprstuvw", k=r.randrange(2, 10))) for _ in range(n)]
    return " ".join(x + ("." if i % 9 == 8 else "") for i, x in enumerate(w))


def test_good_texts_are_encoded_once_and_whole(spark, tmp_path):
    r = random.Random(6)
    good = [prose(r, 80) for _ in range(40)]
    rows = [(i, text, "en", "a") for i, text in enumerate(good)] + [(50 + i, "### %%% " * 60, "en", "a") for i in range(10)]
    rows += [(60, good[0].replace(" ", "  "), "en", "a"), (61, good[1] + " more", "en", "a"), (62, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(x.doc_id for x in got) == list(range(40))
    assert all(x.lossless and x.n_tokens == len(x.token_ids) > 80 for x in got)
