from __future__ import annotations

import random
from collections import Counter

import pytest

from keyflow.llm import repeated_passages
from keyflow.llm.repeated_passages import without_repeats

from invented import words


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        runs = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.fixture()
def passages() -> list[str | None]:
    own = random.Random(4)
    shared = [words(i, 60) for i in range(4)]
    texts = []
    for i in range(40):
        part = own.choice(shared)
        start = own.randint(0, 120)
        texts.append(words(100 + i, own.randint(5, 60)) + part[start:start + own.randint(190, 330)] + words(200 + i, own.randint(1, 60)))
    return [*texts, None, "", "short", shared[0], shared[0], "a" * 700, "-" * 199, "ab" * 300, "é" * 150, "xé" + "é" * 149,
            words(9, 80) + words(9, 80), texts[0][:200]]


@pytest.mark.parametrize("group", [2_000, 3])
def test_removes_what_comparing_all_windows_removes(docs_of, passages, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)  # small groups force further passes
    got = without_repeats(docs_of(*passages)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in got] == brute_force(passages, 200)
    assert [r["text"] for r in got] == [None if t is None else bytes(r["kept_bytes"]).decode("utf-8", "ignore") for t, r in zip(passages, got)]


def test_long_texts_are_searched_in_parts(docs_of, passages, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART", 512)
    texts = ["".join(p or "" for p in passages[:12]), "".join(p or "" for p in passages[5:30])]
    got = without_repeats(docs_of(*texts)).orderBy("doc_id").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept_bytes"])) for r in got] == brute_force(texts, 200)


def test_odd_rows_and_columns(spark):
    text = words(1, 50)
    docs = spark.createDataFrame([(None, text, "a", "q"), (None, text, "a", "q"), (5, None, None, None)], "doc_id long, text string, spans string, n_bytes string")
    got = without_repeats(docs)
    assert got.columns == ["doc_id", "text", "spans", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    assert sorted((r["spans"] or "", r["n_bytes"], r["n_removed"]) for r in got.collect()) == [("", 0, 0)] + 2 * [("a", len(text), len(text))]
    assert without_repeats(docs.limit(0)).collect() == []
