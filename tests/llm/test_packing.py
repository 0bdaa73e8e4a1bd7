from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from invented import words
from keyflow.llm.packing import Piece, Windows, pack_documents


@pytest.fixture()
def path(tokenizers) -> str:
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_pieces_hold_each_token_once_in_full_sequences(docs_of, path):
    texts = [words(i, 3 + 37 * i % 900) for i in range(60)]
    texts += [None, "", " ", "a  b\n\n c\t", "<|endoftext|> x", "\x1c \x1d", "漢字 é😀  x", "\n  y", "it's  we'll\r\n", words(5, 6000)]
    own = Tokenizer.from_file(path)
    got = pack_documents(docs_of(*texts).repartition(3), path, length=256).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        of_doc[r["doc_id"]].append(r)
        of_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(of_doc[i], key=lambda r: r["start"])
        assert [x for r in pieces for x in np.frombuffer(r["ids"], "<u4").tolist()] == ids
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert all(r["doc_tokens"] == len(ids) for r in pieces)
    filled = []
    for pieces in of_sequence.values():
        pieces.sort(key=lambda r: r["offset"])
        ends = np.cumsum([0, *(r["length"] for r in pieces)])
        assert [r["offset"] for r in pieces] == ends[:-1].tolist()
        filled.append(ends[-1])
    assert max(filled) == 256 and sum(f < 256 for f in filled) <= 3


def test_odd_rows(spark, path):
    docs = spark.createDataFrame([(None, "x y", 1), (None, "x y", 1), (4, None, None)], "doc_id long, text string, length long")
    got = pack_documents(docs, path, keep_ids=False).collect()
    assert sorted((str(r["doc_id"]), r["length"], r["ids"]) for r in got) == [("4", 1, None), ("None", 3, None), ("None", 3, None)]
    assert pack_documents(docs.limit(0), path).collect() == []


def test_windows_prefer_the_closest_fit_and_fill_the_fullest():
    def piece(doc, n):
        return Piece(doc, 0, b"\0" * 4 * n, n)

    windows = Windows(10, 2)
    assert list(windows.add(piece(1, 6))) == [] and list(windows.add(piece(2, 7))) == []
    assert [[(p.doc_id, len(p.ids) // 4) for p in w] for w in windows.add(piece(3, 3))] == [[(2, 7), (3, 3)]]
    assert list(windows.add(piece(4, 9))) == []  # a second window opens
    assert [[(p.doc_id, p.start, len(p.ids) // 4) for p in w] for w in windows.add(piece(5, 8))] == [[(4, 0, 9), (5, 0, 1)]]
    assert [[(p.doc_id, p.start, len(p.ids) // 4) for p in w] for w in windows.rest()] == [[(5, 1, 7), (1, 0, 3)], [(1, 3, 3)]]
