"""Every stage of the corpus pipeline on small documents with odd rows.  All credentials are made up."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline
from invented import words

COLUMNS = "doc_id long, text string, n_chars long, lang string"


@pytest.fixture()
def table(spark):
    return lambda *rows: spark.createDataFrame([(i, t, len(t or ""), "en") for i, t in rows], COLUMNS)


def texts(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_poor_documents_go(spark, table, tmp_path):
    good, poor = [(i, words(i, 60)) for i in range(30)], [(100 + i, "buy # now | " * 30) for i in range(30)]
    spark.createDataFrame([(i, int(i < 100)) for i, _ in good + poor], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    left = pipeline.keep_good_quality(spark, table(*good, good[0], *poor, (200, None), (201, ""), (202, "too short")), str(tmp_path))
    assert left.columns == ["doc_id", "text", "n_chars", "lang"] and texts(left) == sorted([*good, good[0]], key=str)


def test_one_document_of_a_group_stays(spark, table):
    base = words(1, 80)
    left = pipeline.keep_one_of_each_group(spark, table((5, base), (3, base + " end"), (9, words(2, 50)), (7, None), (8, ""), (None, base)), "")
    assert texts(left) == sorted([(3, base + " end"), (9, words(2, 50)), (7, None), (8, ""), (None, base)], key=str)


def test_repeated_passages_and_credentials_go(spark, table):
    shared, a, b = words(1, 60), words(2, 9), words(3, 9)
    left = pipeline.cut_repeated_passages(spark, table((1, a + shared), (2, b + shared), (3, None), (4, "")), "")
    assert texts(left) == [(1, a), (2, b), (3, None), (4, "")] and {r["doc_id"]: r["n_chars"] for r in left.collect()} == {1: len(a), 2: len(b), 3: None, 4: 0}
    masked = pipeline.mask_credentials(spark, table((1, "é token=abcdef123 ok"), (2, "clean"), (3, None)), "")
    assert texts(masked) == [(1, "é [assign] ok"), (2, "clean"), (3, None)] and masked.columns == ["doc_id", "text", "n_chars", "lang"]


def test_all_tokens_are_packed(spark, table, tokenizers):
    packed = pipeline.pack_sequences(spark, table((1, words(1, 900)), (2, None), (2, "a b")), "").collect()
    assert sum(r["length"] for r in packed if r["doc_id"] == 1) == next(r["doc_tokens"] for r in packed if r["doc_id"] == 1)
    assert sorted(r["length"] for r in packed if r["doc_id"] == 2) == [1, 3]
    assert all(len(np.frombuffer(r["ids"], "<u4")) == r["length"] for r in packed)


def test_stages_follow_each_other(spark, tmp_path, tokenizers):
    docs = [(i, words(i % 40, 60), 0, "en") for i in range(50)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(50)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()} == set(range(40))
