"""Single operators on small keyed logs built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import sort_rows, spark_rows
from keyflow.operators import records, scan
from keyflow.operators.folds import GuardedBalance, fold_in_order
from keyflow.operators.scan import Running, SeqBuckets, busy_apart, previous_value, running_aggregate, seq_buckets

SCHEMA = "seq long, key string, value string"
NUM_SCHEMA = "seq long, key string, value int"


def log(spark, rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema)


def kv(df):
    return [(r.key, r.value) for r in df.orderBy("seq").collect()]


def test_map_values_upper_case(spark):
    df = records.map_values(log(spark, [(4, "left", "mixed Case"), (5, None, None)]), F.upper("value"))
    assert kv(df) == [("left", "MIXED CASE"), (None, None)]


def test_filter_and_filter_not_split_the_log(spark):
    df = log(spark, [(3, "n", 0), (5, "m", 8), (6, "m", None), (9, "n", -1)], NUM_SCHEMA)
    pred = F.col("value") > 0
    assert kv(records.filter_records(df, pred)) == [("m", 8)]
    assert kv(records.filter_not(df, pred)) == [("n", 0), ("m", None), ("n", -1)]


def test_flat_map_values_on_white_space(spark):
    from keyflow.functions.text import split_on_whitespace
    df = records.flat_map_values(log(spark, [(7, "q", "two\twords  apart")]),
                                 split_on_whitespace(F.col("value")))
    assert [(r.key, r.value) for r in df.orderBy("pos").collect()] == [
        ("q", "two"), ("q", "words"), ("q", "apart")]


def test_flat_map_new_keys(spark):
    df = log(spark, [(0, "a", "x y")])
    out = records.flat_map(df, F.transform(F.split("value", " "),
                                            lambda w: F.struct(w.alias("key"), F.col("key").alias("value"))))
    assert [(r.key, r.value) for r in out.orderBy("pos").collect()] == [("x", "a"), ("y", "a")]


def test_select_key_first_letter(spark):
    from keyflow.functions.text import first_char
    df = records.select_key(log(spark, [(2, "émile", "tea"), (3, "", "mug")]), first_char(F.col("key")))
    assert kv(df) == [("é", "tea"), ("", "mug")]


def test_branch_first_match_wins(spark):
    df = log(spark, [(i, "k", v) for i, v in enumerate([101, 100, 10, 0])], NUM_SCHEMA)
    routed = records.branch(df, [("a", F.col("value") > 100), ("b", F.col("value") > 10),
                                 ("c", F.col("value") > 0)])
    assert [(r.value, r.branch) for r in routed.orderBy("seq").collect()] == [
        (101, "a"), (100, "b"), (10, "c")]


def test_map_records_sees_old_row(spark):
    df = records.map_records(log(spark, [(0, "k", "v")]), F.col("value"), F.col("key"))
    assert kv(df) == [("v", "k")]


def test_peek_observes_without_changing_rows(spark):
    df = log(spark, [(0, "a", 1), (1, "b", 5)], NUM_SCHEMA)
    seen, obs = records.peek(df, "peek_stats", F.count(F.lit(1)).alias("n"), F.sum("value").alias("s"))
    # One action: the rows and the statistics come from the same pass.
    assert sorted((r.key, r.value) for r in seen.collect()) == [("a", 1), ("b", 5)]
    assert obs.get == {"n": 2, "s": 6}


def test_table_map_values_keeps_deletes(spark):
    df = log(spark, [(0, "a", "xx"), (1, "a", None)])
    assert kv(records.table_map_values(df, F.length("value"))) == [("a", 2), ("a", None)]


BUCKETS = [SeqBuckets(lo=0, width=w, count=-(-10 // w)) for w in (1, 2, 3, 100)]


@pytest.mark.parametrize("buckets", BUCKETS, ids=lambda b: f"width{b.width}")
def test_running_aggregate_matches_a_plain_window(spark, buckets):
    rows = [(i, "hot" if i % 3 else "cold", i % 4 - 1) for i in range(10)]
    df = log(spark, rows, NUM_SCHEMA)
    run = running_aggregate(df, ["key"], ["seq"], [Running("s", "sum", F.col("value").cast("long")),
                                                   Running("m", "min", F.col("value"), inclusive=False)],
                            buckets)
    got = {r.seq: (r.s, r.m) for r in run.collect()}
    for seq, key, _ in rows:
        earlier = [v for s, k, v in rows if k == key and s < seq]
        upto = earlier + [v for s, k, v in rows if k == key and s == seq]
        assert got[seq] == (sum(upto), min(earlier) if earlier else None)


@pytest.mark.parametrize("busy", [(), ("hot",), ("hot", "cold")])
def test_running_aggregates_of_busy_and_other_keys(spark, busy):
    rows = [(i, "hot" if i % 3 else "cold", None if i < 3 else i % 4 - 1) for i in range(10)]
    measures = [Running("s", "sum", F.col("value").cast("long")), Running("m", "min", F.col("value"), inclusive=False),
                Running("next", "max", F.col("value"), ahead=True)]
    df, buckets = log(spark, rows, NUM_SCHEMA), SeqBuckets(0, 2, 5, busy=busy)
    want = running_aggregate(df, ["key"], ["seq"], measures, buckets)
    got = busy_apart(df.union(log(spark, [(99, None, 1)], NUM_SCHEMA)), "key", buckets, lambda some, b: running_aggregate(some, ["key"], ["seq"], measures, b))
    assert got.columns == want.columns and sort_rows(spark_rows(got)) == sort_rows(spark_rows(want))


def test_large_logs_are_dealt_out_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(scan, "TASK_ROWS", 10)
    df = log(spark, [(i, "hot", 1) for i in range(195)] * 2, NUM_SCHEMA)
    buckets = seq_buckets(df)
    assert (buckets.tasks, buckets.count) == (39, 156)
    run = running_aggregate(df, ["key"], ["seq"], [Running("s", "sum", F.col("value").cast("long"))], buckets, distinct_rows=True)
    fold = fold_in_order(df, GuardedBalance(), buckets, after="s", distinct_rows=True)
    for found in (run, fold):
        assert found.rdd.getNumPartitions() == 39
        assert sorted((r.seq, r.s) for r in found.collect()) == [(i, i + 1) for i in range(195)]


def test_previous_value_sees_deletes(spark):
    df = log(spark, [(0, "a", "x"), (1, "a", None), (2, "a", "y")])
    prev = previous_value(df, ["key"], F.col("value"), "p", BUCKETS[0])
    got = {r.seq: (r.p.value if r.p else "none") for r in prev.collect()}
    assert got == {0: "none", 1: "x", 2: None}


def test_dedupe_redeliveries_keeps_first(spark):
    from keyflow.operators.dedupe import dedupe_redeliveries
    df = spark.createDataFrame([(5, 1, "a", "x"), (2, 1, "a", "x"), (3, 2, "a", "x")],
                               "seq long, msg_id long, key string, value string")
    assert sorted((r.msg_id, r.seq) for r in dedupe_redeliveries(df).collect()) == [(1, 2), (2, 3)]


def test_through_saves_and_repartitions(spark, tmp_path):
    from keyflow.sinks.files import through
    df = log(spark, [(i, f"k{i % 3}", str(i)) for i in range(12)])
    saved = through(df, str(tmp_path / "mid"), partitions=3, key="key")
    assert sort_rows(spark_rows(saved)) == sort_rows(spark_rows(df))
    assert saved.inputFiles()
