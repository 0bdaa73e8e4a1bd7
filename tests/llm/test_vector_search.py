from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keyflow.llm import vector_search
from keyflow.llm.vector_search import nearest_vectors

ROWS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize(("tile", "block"), [(8_000_000, 2048), (128, 2048), (800, 7)])
def test_best_rows_equal_those_of_all_products(spark, monkeypatch, tile, block):
    monkeypatch.setattr(vector_search, "TILE", tile)
    # the blocks are cut in the workers, which have a module of their own
    best = partial(vector_search.best_matches, block=block)
    monkeypatch.setattr(vector_search, "best_matches", best)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 8)).round(1).astype(np.float32)
    x[100:260] = x[100]  # many equal rows
    got = nearest_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], ROWS).repartition(3), F.col("vec_id") % 10 == 0).collect()
    whole = np.floor(x.astype(float) * 256).astype(int)
    want = [(q, k + 1, i, -s) for q in range(0, 400, 10) for k, (s, i) in enumerate(sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5])]
    assert sorted(map(tuple, got)) == want


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.5, 0.0], None), (2, [math.nan, 1.0], 1), (3, [1.0, None], 1), (4, None, 1), (None, [9.0, 9.0], 1),
            (5, [math.inf, 1.0], 1), (6, [1.0], 1), (7, [], 1), (8, [-0.001, 3.0], 1), (10, [1e9, 1.0], 1), (20, [1.0], 1)]
    got = nearest_vectors(spark.createDataFrame(rows, ROWS), F.col("vec_id") % 10 == 0)
    e9 = 256 * 10 ** 9
    assert sorted(map(tuple, got.collect())) == [(0, 1, 10, 256 * e9), (0, 2, 1, 256 * 128), (0, 3, 8, -256), (10, 1, 0, 256 * e9), (10, 2, 0, 256 * e9),
                                                 (10, 3, 1, 128 * e9), (10, 4, 8, -e9 + 256 * 768), (20, 1, 6, 65536)]
    assert nearest_vectors(spark.createDataFrame([], ROWS), F.col("vec_id") == 0).collect() == []


def test_scores_beyond_64_bits_are_an_error():
    def tile(*vectors):
        return pa.table({"vec_id": list(range(len(vectors))), "embedding": pa.array(vectors, pa.list_(pa.float64()))})

    vectors = tile([9.0, 9.0], [2.0 ** 40, 0.0], [2.0 ** 21, 3.0])
    found = vector_search.best_matches(tile([2.0 ** 40, 2.0 ** 40]), vectors.slice(2), 1, 1)
    assert found["score"].to_pylist() == [2 ** 61 + 3 * 2 ** 40]
    with pytest.raises(OverflowError):
        vector_search.best_matches(tile([2.0 ** 40, 2.0 ** 40]), vectors, 1, 1)
