"""Stored snapshots give the table at any position of its log and save replaying it."""

from __future__ import annotations

import pytest

from keyflow.operators.snapshots import Snapshots

LOG = "seq long, key string, value string"


def changes(first: int, last: int) -> list[tuple]:
    """Records of a few keys, one in five a delete, some without a key."""
    return [(i, None if i % 11 == 0 else f"k{i * i % 7}", None if i % 5 == 0 else f"v{i}") for i in range(first, last)]


def same(df, other) -> bool:
    return sorted(map(tuple, df.select("seq", "key", "value").collect())) == sorted(map(tuple, other.select("seq", "key", "value").collect()))


@pytest.fixture()
def snapshots(spark, tmp_path):
    return Snapshots(spark, str(tmp_path / "s"))


def test_empty_log(spark, snapshots):
    log = spark.createDataFrame([], LOG)
    assert snapshots.extend(log, 10) == 0 and snapshots.as_of(log, 5).collect() == []
    with pytest.raises(ValueError, match="interval"):
        snapshots.extend(log, 0)
