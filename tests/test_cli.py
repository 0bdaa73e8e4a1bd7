"""The command line and the session helpers behind the jobs."""

from __future__ import annotations

import pytest

from keyflow import session
from keyflow.streaming.runtime import UpdatedTable


def test_the_package_is_shipped_whatever_the_checkpoint_address(spark, monkeypatch):
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: "s3a://bucket/elsewhere")
    session.ship_package(spark)
    assert spark.sparkContext.applicationId in session._SHIPPED


def test_read_errors_other_than_a_missing_folder_are_raised(spark, tmp_path):
    table = UpdatedTable(spark, str(tmp_path), ["k"], "k string, v long")
    assert table.read().collect() == []
    table.publish(spark.createDataFrame([("a", 1)], "k string, v long"), 0)
    part = next((tmp_path / "updates").glob("*/part-*.parquet"))
    part.write_text("not a table")
    with pytest.raises(Exception):
        table.read().collect()
