from __future__ import annotations

import random

import numpy as np

from invented import brute_force_groups, changed, words
from keyflow.llm.ngram_join import CountTree, MeetingPoints, count_vectors, join_similar, links_by_tree


def test_groups_equal_those_of_all_pairs(docs_of):
    base, chain = words(1, 150), [words(2, 130)]
    for i in range(6):  # each is near the one before it, the ends are far apart
        chain.append(changed(chain[-1], i, 2))
    short = words(6, 14).split()
    texts = [base, base.upper(), *(changed(base, i, 1 + i % 5) for i in range(25)), *chain, words(3, 80), words(4, 60),
             *(" ".join(short[:n]) for n in range(4, 14)), *(" ".join(short[n:]) for n in range(1, 8)),
             None, "", "  \n\t", "one", "ONE", "one two", "one\ttwo\n", "one two three", base + " " + words(5, 10)]
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    got = join_similar(docs_of(*rows), width=5).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_force_groups(rows, 5, 80)


def similar_sets(own: np.random.Generator, smaller: int, larger: int) -> tuple[np.ndarray, np.ndarray]:
    """Two sets of these sizes with as little in common as linked sets may have."""
    common = -(-80 * (smaller + larger) // 180)
    elements = np.unique(own.integers(0, 2 ** 63, 3 * larger, np.uint64) * np.uint64(2))
    own.shuffle(elements)
    a, b = elements[:smaller], np.r_[elements[:common], elements[smaller:smaller + larger - common]]
    return np.sort(a), np.sort(b)


def test_sets_at_the_threshold_meet_and_others_hardly_do():
    own, keys = np.random.default_rng(5), MeetingPoints(80)
    for size in (4, 5, 7, 8, 12, 23, 60, 200, 900, 5000):
        for larger in {size + 1, size * 9 // 8, size * 5 // 4} - {size}:
            if larger > size * 5 // 4:
                continue
            for _ in range(40):
                a, b = similar_sets(own, size, larger)
                assert np.intersect1d(keys(a), keys(b)).size
    a, b = (np.sort(own.integers(0, 2 ** 63, 400, np.uint64)) for _ in range(2))
    assert not np.intersect1d(keys(a), keys(b)).size
    assert len(keys(a)) <= 100


def test_tree_rules_out_only_what_cannot_be_linked():
    own = np.random.default_rng(8)
    base = own.integers(0, 2 ** 63, 300, np.uint64) * np.uint64(2)
    sets = [np.unique(np.r_[base[:own.integers(5, 300)], own.integers(0, 2 ** 63, own.integers(0, 200), np.uint64)]) for _ in range(400)]
    points = count_vectors(sets)
    tree, left = CountTree(points), 0
    assert sorted(tree.order.tolist()) == list(range(400))
    for i in range(0, 400, 7):
        found = set(tree.search(points[i], 80).tolist())
        linked = {j for j in range(400) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
        assert linked <= found
        left += len(found)
    assert left < 58 * 400 / 3
    members = [(i, i, s.tobytes()) for i, s in enumerate(sets)]
    links = links_by_tree(members[:200], members[200:], 80)
    want = {(i, j) for i in range(200) for j in range(200, 400) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert set(links) == want


def test_odd_rows(spark):
    a, b = words(1, 30), words(2, 30)
    docs = spark.createDataFrame([(None, a, 1), (7, a, 2), (7, b, 3), (3, a, 4), (5, b, 5), (None, None, 6)], "doc_id long, text string, component_id int")
    got = join_similar(docs)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in got.collect() if r["doc_id"]) == [("3", 3), ("5", 3), ("7", 3), ("7", 3)]
    assert join_similar(docs.limit(0)).collect() == []
