"""Small logs worked through by hand.  All users, payments and profiles are invented."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from helpers import sort_rows, spark_rows
from keyflow.plans import balances, purchases, users, wire, words
from keyflow.plans.incremental import IncrementalTable
from keyflow.sinks.files import create_file
from tables import T0, topic_rows, write_topic


def rows(df) -> list[tuple]:
    return sort_rows(spark_rows(df))


def payment(amount, time="2026-03-02T10:00:00Z", name="x") -> str:
    return f'{{"name":"{name}","amount":{amount},"time":"{time}"}}'


# --- words -----------------------------------------------------------------

def test_word_history_and_totals(spark, tmp_tables):
    records = [(3, None, "sea Sky  sea "), (8, "k", "SKY"), (9, None, None), (11, None, "  "), (12, None, ""), (15, None, "tab\tin sky\n")]
    write_topic(tmp_tables, "text_lines", None, rows=topic_rows(records) + topic_rows(records[:1]))
    history = words.word_count_updates(spark, tmp_tables)
    assert rows(history) == sort_rows([(3, 0, "sea", 1), (3, 1, "sky", 1), (3, 2, "", 1), (3, 3, "sea", 2), (8, 0, "sky", 2), (12, 0, "", 2),
                                       (15, 0, "tab\tin", 1), (15, 1, "sky\n", 1)])
    out = f"{tmp_tables}/out"
    assert rows(words.word_count(spark, tmp_tables, out)) == sort_rows([("sea", 2), ("sky", 2), ("", 2), ("tab\tin", 1), ("sky\n", 1)])
    assert rows(spark.read.parquet(f"{out}/quarantine")) == [(9, "null_value")]


def test_case_mapping_beyond_ascii(spark, tmp_tables):
    write_topic(tmp_tables, "text_lines", [(0, None, "ÇA İ ΣΑΣ groß")])
    assert {r.word for r in words.word_count(spark, tmp_tables).collect()} == {"ça", "i̇", "σας", "groß"}
    assert words.upper_case_lines(spark, tmp_tables).first().value == "ÇA İ ΣΑΣ GROSS"


def test_stored_totals_follow_a_growing_log(spark, tmp_tables):
    lines, out = [(i, None, "up down up") for i in range(12)], f"{tmp_tables}/out"
    write_topic(tmp_tables, "text_lines", lines[:8])
    words.word_count_incremental_merge(spark, tmp_tables, out_dir=out)
    write_topic(tmp_tables, "text_lines", lines)
    for boundaries in (None, None, [3, 11], [20]):
        merged = words.word_count_incremental_merge(spark, tmp_tables, boundaries, out)
        assert rows(merged) == rows(words.word_count(spark, tmp_tables)) == [("down", 12), ("up", 24)]


def test_of_two_merges_at_once_one_fails(spark, tmp_tables):
    write_topic(tmp_tables, "text_lines", [(0, None, "a")])
    log = spark.read.parquet(f"{tmp_tables}/text_lines.parquet")
    table = IncrementalTable(spark, f"{tmp_tables}/totals", "word", "count")

    def counted_while_another_commits(part):
        create_file(spark, f"{tmp_tables}/totals/ledger/00000001.json", '{"version": 1, "up_to": 0, "folder": "elsewhere"}')
        return words.count_words(words.accepted_lines(part))

    with pytest.raises(Exception, match="exist"):
        table.merge(log, 0, counted_while_another_commits)


# --- accounts ----------------------------------------------------------------

ACCOUNTS = [(1, "lena", payment(40)), (4, "lena", payment(-55, "2026-03-02T09:00:00.5Z", "Lena")), (5, "emil", payment('"7"', "2026-03-01T23:59:59.9999Z")),
            (7, "lena", payment(20.9, "2026-03-03T00:00:00Z", "LENA")), (9, None, payment(500)), (10, "emil", payment(-2, "1969-12-30T00:00:00Z")), (12, "lena", "{}")]


def test_balances_and_what_surrounds_them(spark, tmp_tables):
    write_topic(tmp_tables, "bank_transactions", ACCOUNTS)
    got = {r.key: (r.balance, r.last_updated) for r in balances.bank_balance(spark, tmp_tables).collect()}
    assert got == {"lena": (5, "2026-03-03T00:00:00Z"), "emil": (5, "2026-03-01T23:59:59.999Z")}
    history = balances.bank_balance_updates(spark, tmp_tables).select("seq", "balance")
    assert rows(history) == sort_rows([(1, 40), (4, -15), (5, 7), (7, 5), (10, 5)])
    assert rows(balances.late_transactions(spark, tmp_tables).select("seq", "lag_ms"))[1] == (4, 3_599_500)
    assert rows(balances.overdrawn_accounts(spark, tmp_tables)) == [("lena", 4, -15, 5)]
    assert rows(balances.largest_transaction_per_account(spark, tmp_tables)) == [("emil", 7, 5), ("lena", 40, 1)]
    assert rows(balances.transactions_by_name(spark, tmp_tables)) == [("lena", 2, -35), ("x", 4, 545)]
    assert rows(balances.transaction_amount_bands(spark, tmp_tables).select("seq", "band")) == sort_rows([(1, "medium"), (5, "small"), (7, "medium"), (9, "large")])
    out = f"{tmp_tables}/out"
    balances.transaction_stats_peek(spark, tmp_tables, out)
    assert rows(balances.observed_transactions(spark, out).read("stats")) == [(6, 510, -55, 500)]


def test_a_redelivered_payment_counts_once(spark, tmp_tables):
    again = topic_rows([(2, "lena", payment(30)), (3, "lena", payment(30)), (6, "lena", payment(30))])
    again[2]["msg_id"] = again[0]["msg_id"]
    write_topic(tmp_tables, "bank_transactions", None, rows=again)
    assert [r.balance for r in balances.bank_balance(spark, tmp_tables).collect()] == [90]
    assert [r.balance for r in balances.bank_balance_deduped(spark, tmp_tables).collect()] == [60]


def test_only_a_lone_json_object_with_whole_fields_is_valid(spark, tmp_tables):
    good = payment(4)
    cases = {good: None, f" {good}\n": None, f"{good} and more": "bad_json", good + good: "bad_json", f"{good}]": "bad_json", f"{good},5": "bad_json",
             f"[{good}]": "bad_json", good[:-1]: "bad_json", "": "bad_json", "{}": "bad_amount", payment('"4\\n"'): "bad_amount", payment("4e"): "bad_json",
             payment("true"): "bad_amount", payment(2 ** 31): "bad_amount", payment('"+7"'): None, payment(4, "2026-03-02T10:00:00Z\\n"): "bad_time",
             payment(4, "2026-03-02 10:00:00Z"): "bad_time", payment(4, "2026-02-30T10:00:00Z"): "bad_time", None: "null_value"}
    write_topic(tmp_tables, "bank_transactions", [(i, "k", v) for i, v in enumerate(cases)])
    wrong = {r.seq: r.reason for r in balances.bank_transactions_rejects(spark, tmp_tables).collect()}
    assert wrong == {i: reason for i, reason in enumerate(cases.values()) if reason}
    assert balances.bank_transactions_decode(spark, tmp_tables).count() == len(cases) - len(wrong)


# --- colours -----------------------------------------------------------------

VOTES = [(2, None, "Nora,GREEN"), (3, "web", "paul,green,again"), (5, None, "nora,green"), (6, None, "nora,pink"), (7, None, "paul,blue"), (8, None, "no vote"), (9, None, "PAUL,green")]


# --- users and purchases -------------------------------------------------------

def test_email_domains_follow_their_users(spark, tmp_tables):
    write_topic(tmp_tables, "user_profiles", [(1, "ada", "Email=a@One.example"), (2, "ben", "First=Ben,Email=b@one.example"), (4, "ada", "First=A,Email=a@two.example"),
                                              (5, "cleo", "Email=c@three.example"), (6, "cleo", None), (7, "dan", "First=Dan")])
    assert rows(users.users_per_email_domain(spark, tmp_tables)) == [("one.example", 1), ("three.example", 0), ("two.example", 1)]
    assert rows(users.profile_length_by_domain(spark, tmp_tables)) == [("one.example", 29), ("three.example", 0), ("two.example", 27)]
    assert rows(users.profile_fields_by_domain(spark, tmp_tables)) == [("one.example", 2), ("three.example", 0), ("two.example", 2)]


def test_purchases_see_the_profile_of_their_time(spark, tmp_tables):
    write_topic(tmp_tables, "user_profiles", [(10, "rita", "City=Oslo"), (14, "rita", None), (17, "rita", ""), (18, "tom", "City=Rome")])
    write_topic(tmp_tables, "purchases", [(9, "rita", "Saw (1)"), (12, "rita", "Nails (9)"), (15, "rita", "Glue (1)"), (16, "tom", None), (19, "rita", "Tape (2)"),
                                          (20, None, "Rug (1)"), (21, "uma", "Pot (1)")])
    left = {9: "Purchase=Saw (1),UserInfo=null", 12: "Purchase=Nails (9),UserInfo=[City=Oslo]", 15: "Purchase=Glue (1),UserInfo=null",
            16: "Purchase=null,UserInfo=null", 19: "Purchase=Tape (2),UserInfo=[]", 20: "Purchase=Rug (1),UserInfo=null", 21: "Purchase=Pot (1),UserInfo=null"}
    assert {r.seq: r.value for r in purchases.purchase_enrichment_left(spark, tmp_tables).collect()} == left
    assert {r.seq for r in purchases.purchase_enrichment_inner(spark, tmp_tables).collect()} == {12, 19}
    assert dict(rows(purchases.enrichment_miss_reasons(spark, tmp_tables))) == {"hit": 2, "not_yet": 2, "deleted": 1, "no_key": 1, "never": 1}


def test_unpaid_purchases(spark, tmp_tables):
    def at(seconds):
        return T0 + dt.timedelta(seconds=seconds)

    write_topic(tmp_tables, "purchases", [(1, "rita", "Saw (1)", at(0)), (2, "rita", "Glue (1)", at(2000)), (3, "tom", "Pot (1)", at(0)), (4, None, "Rug (1)", at(0))])
    write_topic(tmp_tables, "bank_transactions", [(1, "rita", payment(1), at(600)), (2, "rita", payment(1), at(1399)), (3, "tom", "broken", at(0))])
    assert [r.seq for r in purchases.unpaid_purchases(spark, tmp_tables).orderBy("seq").collect()] == [2, 3]


# --- broker records --------------------------------------------------------------

def test_compacted_topics_keep_the_last_record_of_a_key(spark, tmp_tables):
    day = dt.timedelta(days=1)
    records = [("users", 0, 0, T0, b"a", b"1"), ("users", 0, 1, T0, b"b", b"2"), ("users", 0, 2, T0 + day, b"a", b"3"), ("users", 0, 3, T0, b"b", None),
               ("users", 1, 0, T0 + 3 * day, b"c", None), ("lines", 0, 0, T0, b"a", b"x"), ("lines", 0, 1, T0, b"a", b"y")]
    names = ("topic", "partition_id", "log_offset", "ts", "key", "value")
    table = [dict(zip(("seq", *names), (i, *r))) for i, r in enumerate(records)]
    kinds = pa.schema([("seq", pa.int64()), ("topic", pa.string()), ("partition_id", pa.int32()), ("log_offset", pa.int64()),
                       ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])
    pq.write_table(pa.Table.from_pylist(table, schema=kinds), f"{tmp_tables}/wire_records.parquet")
    formats = [{"topic": t, "key_format": "string", "value_format": "string", "cleanup_policy": p, "delete_retention_ms": 86_400_000, "partitions": 2}
               for t, p in (("users", "compact"), ("lines", "delete"))]
    pq.write_table(pa.Table.from_pylist(formats, schema=pa.schema([(k, pa.string()) for k in list(formats[0])[:4]] + [("delete_retention_ms", pa.int64()), ("partitions", pa.int32())])),
                   f"{tmp_tables}/topic_formats.parquet")
    assert sorted(r.seq for r in wire.wire_log_compaction(spark, tmp_tables).collect()) == [2, 4, 5, 6]
    assert [(r.topic, bytes(r.key), bytes(r.value)) for r in wire.wire_table_snapshot(spark, tmp_tables).collect()] == [("users", b"a", b"3")]
