"""Jobs without a SQL statement of their result, checked against brute force, round trips and
the laws their results must obey."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import data_root
from keyflow.plans import balances, users, wire, words


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="module")
def exact_counts(spark, sf):
    return {r.word: r["count"] for r in words.word_count(spark, sf).collect()}


def test_distinct_words_estimate_within_five_percent(spark, sf, exact_counts):
    est = words.distinct_words_approx(spark, sf).first().estimate
    assert abs(est - len(exact_counts)) <= 0.05 * len(exact_counts)


def test_top_words_bounds(spark, sf, exact_counts):
    k = 100
    got = {r.word: r["count"] for r in words.top_words_approx(spark, sf, k).collect()}
    n = sum(exact_counts.values())
    ck = sorted(exact_counts.values(), reverse=True)[k - 1]
    assert len(got) <= k
    for w, c in got.items():
        assert abs(c - exact_counts[w]) <= 0.001 * n
        assert exact_counts[w] >= ck - 0.002 * n
    for w, c in exact_counts.items():
        if c >= ck + 0.002 * n:
            assert w in got


def test_balance_quantiles_rank_bounds(spark, sf):
    bal = sorted(r.balance for r in balances.bank_balance(spark, sf).collect())
    n = len(bal)
    for r in balances.balance_quantiles_approx(spark, sf).collect():
        target = math.ceil(r.q * n)
        ranks = [i + 1 for i, b in enumerate(bal) if b == r.balance]
        assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n


def test_encoded_balances_round_trip(spark, sf):
    bal = {r.key: r.value for r in balances.bank_balance(spark, sf).collect()}
    enc = balances.encode_balances(spark, sf)
    dec = {r.k: r.v for r in enc.select(F.decode("key", "UTF-8").alias("k"),
                                         F.decode("value", "UTF-8").alias("v")).collect()}
    assert dec == bal


def test_decode_and_rejects_cover_every_record_once(spark, sf):
    ok = {r.seq for r in balances.bank_transactions_decode(spark, sf).select("seq").collect()}
    bad = [r.seq for r in balances.bank_transactions_rejects(spark, sf).select("seq").collect()]
    all_seq = {r.seq for r in spark.read.parquet(os.path.join(sf, "bank_transactions.parquet")).select("seq").collect()}
    assert len(bad) == len(set(bad)) and not (ok & set(bad)) and ok | set(bad) == all_seq


def test_wire_decode_and_rejects_cover_every_record_once(spark, sf):
    ok = [r.seq for r in wire.wire_records_decode(spark, sf).select("seq").collect()]
    bad = [r.seq for r in wire.wire_records_rejects(spark, sf).select("seq").collect()]
    total = spark.read.parquet(os.path.join(sf, "wire_records.parquet")).count()
    assert len(set(ok) | set(bad)) == len(ok) + len(bad) == total


def test_first_letters_add_up_to_tokens(spark, sf, exact_counts):
    total = sum(r["count"] for r in words.word_first_letter_count(spark, sf).collect())
    assert total == sum(exact_counts.values())


def test_compaction_keeps_the_snapshot(spark, sf, tmp_path):
    compacted = users.user_table_compaction(spark, sf)
    folder = tmp_path / "c"
    folder.mkdir()
    compacted.toPandas().to_parquet(folder / "user_profiles.parquet")
    after = {(r.key, r.value) for r in users.user_table_snapshot(spark, str(folder)).collect()}
    before = {(r.key, r.value) for r in users.user_table_snapshot(spark, sf).collect()}
    assert after == before
