"""Folds in log order and aggregates of current rows, against plain replays."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.folds import GuardedBalance, fold_in_order
from keyflow.operators.lifetimes import reduce_current_rows
from keyflow.operators.scan import SeqBuckets, seq_buckets

AMOUNTS = st.lists(st.integers(-9, 9), max_size=30)


@given(AMOUNTS, st.integers(-5, 5), st.integers(0, 40))
def test_a_summed_up_range_does_what_its_amounts_do(amounts, limit, above):
    fold = GuardedBalance(limit)
    state = min(limit, 0) + above
    assert fold.apply(fold.summary(amounts), state) == [state, *fold.replay(amounts, state)][-1]


def test_amounts_that_divide_the_starts_too_often_are_kept_as_they_are():
    fold, amounts = GuardedBalance(), [-(2 ** i) for i in reversed(range(12))]
    assert len(fold.summary(amounts)) == 8 * (len(amounts) + 1)
    assert [fold.apply(fold.summary(amounts), s) for s in range(300)] == [fold.replay(amounts, s)[-1] for s in range(300)]


@pytest.mark.parametrize("busy", [None, (), ("hot",), ("hot", "é")])
@pytest.mark.parametrize("width", [1, 7, 5000])
def test_fold_equals_a_replay_also_where_one_key_has_most_rows(spark, width, busy):
    own = random.Random(1)
    rows = [(i, own.choice(["hot"] * 8 + ["a", "é", None]), own.choice([None, *range(-60, 61)])) for i in range(1500)]
    df = spark.createDataFrame(own.sample(rows, len(rows)) + rows[:99], "seq long, key string, value int")
    got = fold_in_order(df, GuardedBalance(3), SeqBuckets(0, width, -(-1500 // width), busy=busy), distinct_rows=True)
    state, want = {}, []
    for seq, key, value in rows:
        if key is not None and value is not None:
            before = state.get(key, 0)
            state[key] = before + value if value >= 0 or before + value >= 3 else before
            want.append((seq, key, value, before, state[key]))
    assert sorted(map(tuple, got.collect())) == want


def test_only_busy_keys_are_cut_into_ranges(spark):
    df = spark.createDataFrame([(i, [None, "hot", "hot", "a"][i % 4] if i < 40 else "b", 1) for i in range(50)], "seq long, key string, value int")
    found = {}
    for n in (3, 1):
        buckets = seq_buckets(df, buckets=n).for_busy_keys(df, "key")
        plan = fold_in_order(df, GuardedBalance(), buckets)._jdf.queryExecution().optimizedPlan().toString()
        found[n] = (buckets.busy, plan.count("MapInArrow"))
    assert found == {3: (("hot",), 4), 1: ((), 1)}


@pytest.mark.parametrize("n, width, apart", [(1, 1, 1), (60, 50, 1), (60, 7, 9)])
def test_reducing_current_rows_equals_a_replay(spark, n, width, apart):
    own = random.Random(n + width)
    log = [(100 + apart * i, own.choice(["a", "b", "c", "d", None]), own.choice([None, "x1", "x3", "x9", "y2", "y5", "-0"])) for i in range(n)]
    got = reduce_current_rows(spark.createDataFrame(log, "seq long, key string, value string"), lambda v: F.when(v != "-0", F.substring(v, 1, 1)),
                              F.substring("value", 2, 1).cast("int"), F.max, SeqBuckets(100, width, -(-apart * n // width)))
    table, want = {}, []
    for seq, key, value in log:
        if key is None:
            continue
        groups = {v[0] for v in (table.get(key), value) if v and v != "-0"}
        table[key] = value
        want += [(seq, g, max((int(v[1]) for v in table.values() if v and v[0] == g), default=None)) for g in sorted(groups)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want
