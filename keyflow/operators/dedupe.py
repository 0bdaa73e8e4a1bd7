"""Removing copies: landed duplicates and producer redeliveries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.session import ship_package

#: Log positions that one state row of a stream stands for, a bit each.
BLOCK = 1 << 15


def one_record_per_seq(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Collapse rows sharing a log position into one record.

    Rows with the same ``seq`` are identical copies of one landed record, so
    removing whole-row duplicates of any deterministic projection that
    keeps ``seq`` is the same as keeping one row per ``seq``.  That is a
    plain hash aggregate on the row (no sort, copies in one task are
    dropped before the shuffle), and it needs no exchange of its own when
    the rows are already partitioned by any subset of their columns.
    Project to the needed columns first: the shuffle carries only those.

    On a stream see :func:`first_of_each_seq`.
    """
    if seq not in df.columns:
        raise ValueError(f"{seq} must be kept to tell records apart")
    return first_of_each_seq(df, seq) if df.isStreaming else df.distinct()


def first_of_each_seq(stream: DataFrame, seq: str = "seq") -> DataFrame:
    """The rows of a stream whose log position has not come before, however late a copy is.

    The state is one bitmap per :data:`BLOCK` positions, so a record costs a bit
    for ever and not a row.  Rows are dealt out by block, which also splits busy
    keys.  Columns other than ``seq`` that hold nulls must not be numbers, which
    would turn into floating point on the way.
    """
    names = stream.columns

    def unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bits = np.frombuffer(bytes(state.get[0]), np.uint8) if state.exists else np.zeros(BLOCK // 8, np.uint8)
        seen = np.unpackbits(bits).astype(bool)
        for rows in batches:
            at = rows[seq].to_numpy() - key[0] * BLOCK
            new = ~seen[at] & ~pd.Series(at).duplicated().to_numpy()
            seen[at] = True
            if new.any():
                yield rows.loc[new, names]
        state.update((np.packbits(seen).tobytes(),))

    ship_package(stream.sparkSession)
    blocks = stream.withColumn("__block", F.floor(F.col(seq) / BLOCK))
    return blocks.groupBy("__block").applyInPandasWithState(unseen, stream.schema, "bits binary", "append", GroupStateTimeout.NoTimeout)


def dedupe_redeliveries(df: DataFrame, ids: Sequence[str] = ("msg_id",),
                        order: str = "seq") -> DataFrame:
    """Keep one record per producer message: the earliest by ``order``.

    Equal payloads under different ids are distinct messages and all stay.
    The earliest copy wins through ``min_by`` inside a hash aggregate, so a
    message sent many times is reduced map-side before the shuffle.
    """
    others = [c for c in df.columns if c not in ids]
    kept = df.groupBy(*ids).agg(F.min_by(F.struct(*others), F.col(order)).alias("__r"))
    return kept.select(*[F.col(f"__r.{c}").alias(c) if c in others else F.col(c)
                         for c in df.columns])
