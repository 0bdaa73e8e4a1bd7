"""Folds whose result depends on the order of the records, such as a balance that refuses withdrawals.

A plain fold takes a key's records one after the other, so a busy key keeps one
task busy.  Here the log is cut into ranges.  Each range of a key is first
summed up as a function: what its records make of any state they may start
from.  These functions are applied one after the other, which gives the state
at the start of every range, and then all ranges are replayed side by side.
Where the busy keys are known, only they take this way; the others are folded plainly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.scan import SeqBuckets
from keyflow.session import ship_package


class RangeFold(Protocol):
    """A fold of whole numbers into a whole-number state that starts at ``start``."""

    start: int

    def summary(self, values: list[int]) -> bytes:
        """What ``values``, in this order, do to a state."""

    def apply(self, summary: bytes, state: int) -> int:
        """The state after the values that were summed up."""

    def replay(self, values: list[int], state: int) -> list[int]:
        """The state after each value."""


class GuardedBalance:
    """Adds amounts to a balance, but refuses a withdrawal that would take it below ``limit``.

    How far a range moves the balance depends on where that starts: the possible
    starts fall into stretches with one shift each.  A withdrawal divides a
    stretch where its acceptance begins.  If that gives more stretches than there
    are amounts, the amounts themselves are the shorter summary.
    """

    start = 0

    def __init__(self, limit: int = 0):
        self.limit = limit

    def summary(self, values: list[int]) -> bytes:
        lows, shifts = [min(self.limit, self.start)], [0]  # no balance is ever below that
        for amount in values:
            if amount >= 0:
                shifts = [s + amount for s in shifts]
                continue
            new_lows: list[int] = []
            new_shifts: list[int] = []
            for i, (low, shift) in enumerate(zip(lows, shifts)):
                accepted = self.limit - amount - shift  # the least start from which this goes through
                if accepted > low:
                    new_lows.append(low)
                    new_shifts.append(shift)
                if i + 1 == len(lows) or accepted < lows[i + 1]:
                    new_lows.append(max(low, accepted))
                    new_shifts.append(shift + amount)
            lows, shifts = new_lows, new_shifts
            if len(lows) > len(values) + 1:
                return np.array([0, *values], np.int64).tobytes()
        return np.array([1, *lows, *shifts], np.int64).tobytes()

    def apply(self, summary: bytes, state: int) -> int:
        kind, *numbers = np.frombuffer(summary, np.int64).tolist()
        if not kind:
            return self.replay(numbers, state)[-1]
        lows, shifts = numbers[:len(numbers) // 2], numbers[len(numbers) // 2:]
        return state + shifts[int(np.searchsorted(lows, state, "right")) - 1]

    def replay(self, values: list[int], state: int) -> list[int]:
        out = []
        for amount in values:
            if amount >= 0 or state + amount >= self.limit:
                state += amount
            out.append(state)
        return out


def _runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that rows alike in their first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(k)[batch.num_rows - 1] for k in range(keys)]
        other = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            other |= pc.not_equal(batch.column(k), last[k]).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(other).max(initial=-1)) + 1
        if held and (cut or any(held[-1].column(k)[held[-1].num_rows - 1] != last[k] for k in range(keys))):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _starts(table: pa.Table, keys: int) -> list[int]:
    """The first row of every run of rows alike in their first ``keys`` columns."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for k in range(keys):
        own = table.column(k)
        new[1:] |= pc.not_equal(own.slice(1), own.slice(0, len(own) - 1)).to_numpy()
    return np.flatnonzero(new).tolist()


def fold_in_order(df: DataFrame, fold: RangeFold, buckets: SeqBuckets, key: str = "key", value: str = "value", seq: str = "seq",
                  before: str = "before", after: str = "after", distinct_rows: bool = False) -> DataFrame:
    """``seq, key, value`` of every row with the key's state just ``before`` and just ``after`` it, in ``seq`` order.

    ``value`` must be a whole number.  Rows with a null key or value are left out.
    A task holds one range of one key at a time; ranges are those of ``buckets``.
    If these know the busy keys, all others are replayed from start to end at once.
    ``distinct_rows`` drops identical rows (landed copies) without a shuffle of its own.
    """
    kind = df.schema[key].dataType.simpleString()
    ship_package(df.sparkSession)
    rows = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(F.col(key).alias("key"), buckets.bucket(F.col(seq)).alias("range"), F.col(seq).alias("seq"), F.col(value).cast("long").alias("value")))

    def dealt(some: DataFrame, *by: str) -> DataFrame:
        out = buckets.deal(some, *by)
        return out.distinct() if distinct_rows else out

    def per_run(of: Callable[[pa.Table, list[int], list[list[int]]], dict], column: str, keys: int) -> Callable:
        """Calls ``of`` with some whole runs, their first rows and, by run, the values of ``column``."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _runs(batches, keys):
                starts, values = _starts(table, keys), table[column].to_pylist()
                yield from pa.table(of(table, starts, [values[a:b] for a, b in zip(starts, [*starts[1:], len(table)])])).to_batches()
        return run

    def summed(table: pa.Table, starts: list[int], runs: list) -> dict:
        first = table.select(["key", "range"]).take(starts)
        return {"key": first["key"], "range": first["range"], "summary": pa.array(map(fold.summary, runs), pa.binary())}

    def chained(table: pa.Table, starts: list[int], runs: list) -> dict:
        states = []
        for summaries in runs:
            state = fold.start
            for summary in summaries:
                states.append(state)
                state = fold.apply(summary, state)
        return {"key": table["key"], "range": table["range"], "state": pa.array(states, pa.int64())}

    def replayed(table: pa.Table, starts: list[int], runs: list) -> dict:
        first = table["state"].take(starts).to_pylist() if "state" in table.column_names else [fold.start] * len(starts)
        earlier, states = [], []
        for values, state in zip(runs, first):
            own = fold.replay(values, state)
            earlier += [state, *own[:-1]]
            states += own
        return {"key": table["key"], "seq": table["seq"], "value": table["value"], "before": pa.array(earlier, pa.int64()), "after": pa.array(states, pa.int64())}

    def split(rows: DataFrame) -> DataFrame:
        """The replay of keys that are cut into ranges."""
        ranges = dealt(rows, "key", "range")
        functions = ranges.sortWithinPartitions("key", "range", "seq").mapInArrow(per_run(summed, "value", 2), f"key {kind}, range long, summary binary")
        starts = functions.repartition("key").sortWithinPartitions("key", "range").mapInArrow(per_run(chained, "summary", 1), f"key {kind}, range long, state long")
        # There are as many starts as ranges, which grow with the log: too many to broadcast.  Every range
        # has one; the left join leaves the rows as they are, so that their shuffle is used again.
        found = ranges.join(starts.hint("merge"), ["key", "range"], "left").select("key", "range", "seq", "value", "state")
        return found.sortWithinPartitions("key", "range", "seq").mapInArrow(per_run(replayed, "value", 2), done)

    done = f"key {kind}, seq long, value long, before long, after long"
    if buckets.busy is None:
        out = split(rows)
    else:
        busy = F.col("key").isin(*buckets.busy)
        out = dealt(rows.where(~busy).select("key", "seq", "value"), "key").sortWithinPartitions("key", "seq").mapInArrow(per_run(replayed, "value", 1), done)
        if buckets.busy:
            out = out.unionByName(split(rows.where(busy)))
    return out.select(F.col("seq").alias(seq), F.col("key").alias(key), F.col("value").alias(value), F.col("before").alias(before), F.col("after").alias(after))
