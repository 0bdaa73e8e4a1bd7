from __future__ import annotations

import random

import numpy as np
import pytest

from keyflow.operators.components import components
from keyflow.llm.near_duplicates import drop_near_duplicates, links_between, near_duplicates
from keyflow.llm.sketches import Sketcher, band_keys, shingles

from invented import brute_force_groups, changed, words


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_those_of_all_pairs(docs_of, width):
    base, chain = words(1, 120), [words(2, 100)]
    for i in range(6):  # each is near the one before it, the ends are far apart
        chain.append(changed(chain[-1], i, 3))
    texts = [base, base.upper(), *(changed(base, i, 1 + i % 6) for i in range(25)), *chain, words(3, 80), words(4, 60),
             None, "", "  \n\t", "one", "ONE", "one two", "one\ttwo\n", "one two three", base + " " + words(5, 10)]
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    got = near_duplicates(docs_of(*rows), width=width).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows, width, 80)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_similarity_of_exactly_the_threshold_links(docs_of):
    # 9 pairs of words each, 8 in common: 8 of 10; then 7 of 11
    a = "a b c d e f g h i j"
    got = near_duplicates(docs_of(a, "a b c d e f g h i z", "q b c d e f g h i z"), width=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {0: 0, 1: 0, 2: 0}


def test_odd_rows_and_columns(spark):
    docs = spark.createDataFrame([(None, "same text here", "x"), (7, "same text here", None), (7, "same text here", "y"),
                                  (3, "same text here", "z"), (None, None, None)], "doc_id long, text string, component_id string")
    got = near_duplicates(docs).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"]), r["kept"]) for r in got) == [
        ("3", "3", True), ("7", "3", False), ("7", "3", False), ("None", "None", True), ("None", "None", True)]
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in left.collect()) == ["3", "None", "None"]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_all_texts_of_an_id_are_one_document(docs_of):
    a, b = words(1, 30), words(2, 30)
    docs = docs_of((7, a), (7, b), (3, a), (9, b), (8, words(3, 30)))
    assert sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect()) == [(3, 3), (7, 3), (7, 3), (8, 8), (9, 3)]
    assert sorted(r["doc_id"] for r in drop_near_duplicates(docs).collect()) == [3, 8]


def test_sketch_estimates_similarity_and_fills_every_place():
    sketch, rng = Sketcher(600), np.random.default_rng(3)
    a = rng.integers(0, 2 ** 63, 900, np.uint64)
    for shared in (0, 300, 800):
        b = np.r_[a[:shared], rng.integers(0, 2 ** 63, 900 - shared, np.uint64)]
        real = shared / (1800 - shared)
        assert abs((sketch(a) == sketch(b)).mean() - real) < 0.1
    for n in (1, 2, 5):
        assert (sketch(a[:n]) < np.uint64(2 ** 64 - 1)).all()
    assert len(set(band_keys(sketch(a[:1]), 6).tolist())) == 100
    assert len(shingles("A b a B a b")) == 2  # "a b" and "b a"


def test_one_link_between_two_groups_is_reported():
    sets = [np.sort(np.array(s, np.uint64)).tobytes() for s in ([1, 2, 3, 4, 5], [1, 2, 3, 4], [1, 2, 3, 4, 5, 6], [8, 9])]
    rows = [(1, 1, sets[1]), (2, 1, sets[2]), (3, 3, sets[3])]
    found = links_between([(0, 0, sets[0])], rows, 80)
    assert len(found) == 1 and found[0][0] == 0 and found[0][1] in (1, 2)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (201, 200), (200, 201)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in got} == want
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
