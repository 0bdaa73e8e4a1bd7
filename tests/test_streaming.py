"""Streaming jobs give the batch answer whatever the batching and restarts."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.parquet as pq
import pytest

from helpers import assert_same_rows, data_root, sort_rows, spark_rows
from keyflow.operators.dedupe import BLOCK
from keyflow.plans import purchases, words
from keyflow.streaming import archive
from keyflow.streaming import colours as sc
from keyflow.streaming import words as sw
from keyflow.streaming.runtime import run_to_end
from tables import T0, write_topic


def split_table(src_dir: str, name: str, dest: str, parts: int) -> list[str]:
    """Write ``name`` as ``parts`` files cut by seq ranges; return the paths in order.

    A stream reads files by modification time, so these are a second apart.
    """
    t = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("seq")
    n = t.num_rows
    first = time.time() - parts
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(dest, f"{name}-part{i:03d}.parquet"))
        pq.write_table(piece, paths[-1])
        os.utime(paths[-1], (first + i, first + i))
    return paths


@pytest.fixture(scope="module")
def sf():
    return os.path.join(data_root(), "sf0.01")


def staged(tmp_path, sf, names, parts):
    src = tmp_path / "src"
    src.mkdir()
    files = {n: split_table(sf, n, str(src), parts) for n in names}
    return str(src), files


def hold_back(files: list[str]) -> list[str]:
    """Move later files out of the source folder; return their new names."""
    held = []
    for p in files:
        h = p + ".held"
        os.rename(p, h)
        held.append(h)
    return held


def release(held: list[str]) -> None:
    for h in held:
        os.rename(h, h[: -len(".held")])


def test_word_count_stream_many_batches_and_restart(spark, sf, tmp_path):
    src, files = staged(tmp_path, sf, ["text_lines"], 4)
    held = hold_back(files["text_lines"][2:])
    out = str(tmp_path / "out")
    run_to_end(*sw.word_count_queries(spark, src, out, max_files_per_trigger=1))
    release(held)
    run_to_end(*sw.word_count_queries(spark, src, out, max_files_per_trigger=1))
    expected = words.word_count(spark, sf).toPandas()
    assert_same_rows(sw.published_counts(spark, out), expected)


def test_archive_survives_restart(spark, sf, tmp_path):
    src, files = staged(tmp_path, sf, ["purchases"], 3)
    held = hold_back(files["purchases"][1:])
    out = str(tmp_path / "out")
    run_to_end(archive.archive_query(spark, src, out, max_files_per_trigger=1))
    release(held)
    run_to_end(archive.archive_query(spark, src, out, max_files_per_trigger=1))
    got = archive.read_archive(spark, out)
    assert got.count() == spark.read.parquet(os.path.join(sf, "purchases.parquet")).count()
    assert got.select("seq").distinct().count() == got.count()


def payment(amount: int) -> str:
    return f'{{"amount":{amount},"time":"2026-03-01T00:00:00Z"}}'


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def test_user_table_stream_follows_deletes_across_batches(spark, sf, tmp_path):
    from keyflow.plans import users
    from keyflow.streaming import tables as st
    src, files = staged(tmp_path, sf, ["user_profiles"], 4)
    held = hold_back(files["user_profiles"][2:])
    out = str(tmp_path / "out")
    run_to_end(st.table_query(spark, src, "user_profiles", out, max_files_per_trigger=1))
    release(held)
    run_to_end(st.table_query(spark, src, "user_profiles", out, max_files_per_trigger=1))
    expected = users.user_table_snapshot(spark, sf).toPandas()
    assert_same_rows(st.published_table(spark, out), expected)


def test_copies_are_known_by_a_bit_per_record_however_late_they_come(spark, tmp_path):
    (tmp_path / "src").mkdir()
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    write_topic(src, "text_lines-0", [(i, None, "so so") for i in range(40)] + [(7, None, "so so"), (BLOCK, None, "la")])
    run_to_end(*sw.word_count_queries(spark, src, out))
    write_topic(src, "text_lines-1", [(7, None, "so so"), (BLOCK, None, "la"), (BLOCK + 1, None, "la")])
    run_to_end(*sw.word_count_queries(spark, src, out))
    assert sort_rows(spark_rows(sw.published_counts(spark, out))) == [("la", 2), ("so", 80)]
    metadata = spark.read.format("state-metadata").load(f"{out}/checkpoints/counts").where("operatorName like '%PandasWithState'").first()
    state = spark.read.format("statestore").option("operatorId", metadata["operatorId"]).load(f"{out}/checkpoints/counts")
    assert state.count() == 2  # blocks, not records


def test_users_move_once_whatever_is_replayed(spark):
    votes = spark.createDataFrame([(5, "ann", "red"), (7, "ann", "blue"), (2, "bob", "red"), (6, "eve", "green")], "seq long, key string, value string")
    users = spark.createDataFrame([(4, "ann", "green", None), (3, "bob", "blue", None), (1, "kim", "red", None)], "seq long, key string, value string, was string")
    moved = sc.moved_users(votes, users)
    assert sorted(map(tuple, moved.collect())) == [(3, "bob", "blue", "blue"), (6, "eve", "green", None), (7, "ann", "blue", "green")]
    counts = spark.createDataFrame([("green", 1), ("blue", 1), ("red", 1)], "colour string, count long")
    changed = sc.changed_counts(votes, moved, counts)
    assert sorted(map(tuple, changed.collect())) == [("blue", 2), ("green", 1), ("red", 1)]
    assert "Python" not in changed._jdf.queryExecution().executedPlan().toString()
