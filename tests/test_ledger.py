"""Tables that change together: commits are all or nothing, are made once, and stay cheap to read."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyflow.plans import balances, purchases
from keyflow.sinks import files, ledger
from keyflow.sinks.ledger import Kept, Ledger
from keyflow.streaming import archive
from tables import write_topic


def sums(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"))


@pytest.fixture()
def tables(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "t"), {"totals": Kept("k string, n long", sums), "log": Kept("i long, text string")})


def rows(spark, i):
    return {"totals": spark.createDataFrame([("a", 1), (f"b{i % 2}", i)], "k string, n long"), "log": spark.createDataFrame([(i, "x")], "i long, text string")}


def test_folders_stay_few_and_rows_whole(spark, tables, monkeypatch):
    monkeypatch.setattr(ledger, "FAN", 3)
    n = 3 * 3 + 2
    assert tables.last().number == 0 and tables.read("log").collect() == []
    for i in range(1, n + 1):
        assert tables.commit(i, rows(spark, i), at=i)
    last = tables.last()
    assert last.number == n and last.notes == {"at": n}
    assert [tier for tier, _ in last.folders["log"]] == [2, 0, 0]
    assert sorted(r.i for r in tables.read("log").collect()) == list(range(1, n + 1))
    assert {r.k: r.n for r in sums(tables.read("totals")).collect()} == {"a": n, "b0": sum(range(2, n + 1, 2)), "b1": sum(range(1, n + 1, 2))}
    assert tables.read("log", tables.at(5)).count() == 5  # earlier versions stay readable


def test_a_commit_shows_all_or_nothing_and_is_made_once(spark, tables, monkeypatch):
    tables.commit(1, rows(spark, 1))

    def lost(*_):
        raise ConnectionError("lost before the ledger was written")

    monkeypatch.setattr(ledger, "create_file", lost)
    with pytest.raises(ConnectionError):
        tables.commit(2, rows(spark, 2))
    monkeypatch.undo()
    assert tables.last().number == 1 and tables.read("log").count() == 1 and tables.read("totals").count() == 2
    assert tables.commit(2, rows(spark, 2)) and not tables.commit(2, rows(spark, 2))
    assert tables.read("log").count() == 2
    tables.commit(3, rows(spark, 3), replaced=["log"])
    assert [r.i for r in tables.read("log").collect()] == [3]
    with pytest.raises(ValueError, match="does not follow"):
        tables.commit(9, rows(spark, 9))


def test_small_files_are_created_once_and_whole(spark, tmp_path):
    path = str(tmp_path / "new" / "a.json")
    assert files.read_file(spark, path) is None
    files.create_file(spark, path, "é 1")
    with pytest.raises(Exception, match="exists"):
        files.create_file(spark, path, "2")
    assert files.read_file(spark, path) == "é 1"
    assert [f for f in os.listdir(tmp_path / "new") if f[0] not in "._"] == ["a.json"]


def test_jobs_with_several_outputs_can_be_started_again(spark, tmp_path, monkeypatch):
    (tmp_path / "src").mkdir()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_topic(src, "user_profiles", [(0, "ines", "First=Ines"), (9, "omar", None)])
    write_topic(src, "purchases", [(2, "ines", "Kettle (1)"), (3, "omar", "Rope (2)")])
    write_topic(src, "bank_transactions", [(1, "ines", '{"amount":5,"time":"2026-03-01T00:00:00Z"}')])
    jobs = (purchases.purchase_enrichment_outputs, balances.transaction_stats_peek, archive.purchases_archive_erasure)
    real = ledger.create_file

    def lost(*_):
        raise ConnectionError("lost before the ledger was written")

    for job, n in zip(jobs, (3, 1, 1)):
        own = f"{out}/{job.__name__}"
        monkeypatch.setattr(ledger, "create_file", lost)
        with pytest.raises(ConnectionError):
            job(spark, src, out_dir=own)
        monkeypatch.setattr(ledger, "create_file", real)
        first = job(spark, src, out_dir=own).collect()
        assert len(first) == n and sorted(job(spark, src, out_dir=own).collect()) == sorted(first)
