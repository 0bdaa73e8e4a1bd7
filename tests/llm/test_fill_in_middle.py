from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from invented import words
from keyflow.llm.fill_in_middle import RankIndex, boundaries, fill_in_middle, restored

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = ["", " ", "a", "a ", " a b\n\n", "é😀 x漢\t" * 50, "x" * 3000 + " " + "y " * 2000, words(1, 900), "   x"]


@pytest.mark.parametrize("bound", [127, 1])
def test_index_finds_the_end_of_every_token(bound):
    for text in TEXTS:
        ends = [m.end() for m in TOKEN.finditer(text)]
        assert boundaries(text).tolist() == ends
        index = RankIndex(np.array(ends, np.int64), bound)
        assert [index[i] for i in range(len(ends))] == ends
    assert len(RankIndex(boundaries(words(1, 900))).segments) < 5


def test_texts_are_rearranged_and_restored(docs_of):
    texts = [*TEXTS, *(words(i, 1 + i) for i in range(120)), "has <S> inside", "ends with <", "<P <S", None]
    got = fill_in_middle(docs_of(*texts), percent=100).withColumn("back", restored(F.col("output"), F.col("form"))).orderBy("doc_id").collect()
    assert [r["back"] for r in got] == [t or "" for t in texts]
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for text, r in zip(texts, got):
        if r["form"] == "plain":
            assert not text or "<S>" in text
            assert (r["output"], r["prefix_chars"], r["middle_chars"]) == (text or "", None, None)
            continue
        a, b = r["prefix_chars"], r["prefix_chars"] + r["middle_chars"]
        ends = [0, *(m.end() for m in TOKEN.finditer(text))]
        assert a in ends and b in ends and r["n_tokens"] == len(ends) - 1
        assert r["output"] == (f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}" if r["form"] == "psm" else f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}")


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame([(None, "one two", "x"), (None, "one two", "x"), (3, None, None)], "doc_id long, text string, form string")
    got = fill_in_middle(docs)
    assert got.columns == ["doc_id", "text", "n_tokens", "form", "prefix_chars", "middle_chars", "output"]
    rows = got.orderBy("doc_id").collect()
    assert rows[0] == rows[1] and rows[2]["output"] == "" and rows[2]["text"] is None
    assert fill_in_middle(docs.limit(0)).collect() == []
