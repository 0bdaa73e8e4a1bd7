from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from invented import words
from keyflow.llm.pieces import PieceCodec, encode_documents

ODD = ["", "a", " ", "  ", "   x", "<s> </s> <unk> <0x41>", "a" * 500, "\0x", "é", "漢字かな交じり文", "x" + " " * 40 + "y", "▁a", "\r\n\t", "😀" * 9,
       "it cost 1234567.89 on 2026-03-01"]


@pytest.fixture(scope="module")
def path(tokenizers) -> str:
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def codec(path) -> PieceCodec:
    return PieceCodec(path)


def test_ids_and_texts_equal_those_of_the_library(codec, model):
    own, letters = random.Random(2), "aabcdehtion  \n\t▁éßж漢字😀.,!?012<>/s"
    texts = ODD + ["".join(own.choice(letters) for _ in range(own.randint(1, 60))) for _ in range(4000)]
    texts += [" " * n + "ab" for n in range(50)] + [words(i, 40) for i in range(50)]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == model.encode(text, add_eos=True), text
        assert codec.decode(ids) == model.decode(ids), text


def test_neighbours_are_judged_as_merging_them_afresh_does(codec):
    own = random.Random(3)
    pieces = [p for p in codec.score if "▁▁" not in p and p in codec.matches]
    for _ in range(20_000):
        pair = own.choice(pieces), own.choice(pieces)
        if "▁▁" not in "".join(pair):
            assert codec._fit(pair) == (codec.merged("".join(pair)) == list(pair)), pair


def test_rows(spark, path, model):
    docs = spark.createDataFrame([(1, "Some text.", 0), (1, "Some text.", 0), (None, None, None)], "doc_id long, text string, ids long")
    got = encode_documents(docs, path).collect()
    ids = model.encode("Some text.", add_eos=True)
    assert sorted((str(r["doc_id"]), r["ids"], r["decoded"]) for r in got) == [("1", ids, "Some text.")] * 2 + [("None", [2], "")]
    assert encode_documents(docs.limit(0), path).collect() == []
