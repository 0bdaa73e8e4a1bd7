"""Aggregates of a table's current rows after every change, for reducers that nothing can undo.

A sum can take back what a row had added; the largest value of a group can't be
had from the former one once its row is gone.  So the question is put the other
way round: every version of a row is current for a stretch of the log, and a
group's aggregate at a position is that of all versions whose stretch covers it.

The log is divided into blocks of :data:`RADIX` positions, these into blocks of
as many blocks, and so on.  A stretch is made up of few such blocks, and a
position lies in one block of each size.  Versions are reduced per block, and a
position takes the results of its own blocks: no version meets a position, and
a group that holds much of the table is spread over its blocks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.aggregates import ValueFn
from keyflow.operators.scan import SeqBuckets, next_value, previous_value

RADIX = 4


def _sizes(positions: int) -> int:
    """How many block sizes it takes until one block covers all ``positions``."""
    n = 1
    while RADIX ** n < positions:
        n += 1
    return n + 1


def _covering(first: str, end: str, sizes: int) -> Column:
    """The blocks ``struct(size, block)`` that make up the positions from ``first`` to ``end`` (exclusive)."""
    def blocks(k: str, low: str, high: str) -> str:
        return f"if({low} < {high}, transform(sequence({low}, {high} - 1), b -> struct({k} as size, b as block)), array())"

    def edge(column: str, k: str, up: bool) -> str:
        width = f"shiftleft(1L, cast({(RADIX - 1).bit_length()} * ({k}) as int))"
        return f"(({column} + {width} - 1) div {width})" if up else f"({column} div {width})"

    low, high, low_next, high_next = (edge(c, k, up) for k in ("k", "k + 1") for c, up in ((first, True), (end, False)))
    # Blocks of the next size take the middle, if there is one; what juts out is left to this size.
    split = f"concat({blocks('k', low, f'least({high}, {low_next} * {RADIX})')}, {blocks('k', f'greatest({low}, {high_next} * {RADIX})', high)})"
    return F.expr(f"flatten(transform(sequence(0, {sizes - 1}), k -> if({low_next} < {high_next}, {split}, {blocks('k', low, high)})))"
                  if sizes > 1 else blocks("0", first, end))


def _containing(position: str, sizes: int) -> Column:
    return F.expr(f"transform(sequence(0, {sizes - 1}), k -> struct(k as size, {position} div shiftleft(1L, cast({(RADIX - 1).bit_length()} * k as int)) as block))")


def reduce_current_rows(changelog: DataFrame, group_of: ValueFn, measure: Column, reduce: Callable[[Column], Column], buckets: SeqBuckets,
                        group: str = "group", out: str = "value", key: str = "key", value: str = "value", seq: str = "seq") -> DataFrame:
    """``seq, group, out``: a group's aggregate right after every record that concerns it.

    A record concerns the groups that its key's row was in just before and is in
    just after it.  ``group_of`` derives a row's group from its value, null for
    none; ``measure`` is an expression over the changelog's columns; ``reduce``
    makes an aggregate of a column that may be formed in parts, such as
    ``F.max``.  The aggregate of an emptied group is null.  ``buckets`` must cover
    the changelog; records with a null key are ignored.
    """
    rows = changelog.where(F.col(key).isNotNull()).select(F.col(seq).alias("seq"), F.col(key).alias("key"), group_of(F.col(value)).alias("group"), measure.alias("measure"))
    last = buckets.lo + buckets.width * buckets.count
    sizes = _sizes(last - buckets.lo + 1)
    versions = next_value(rows, ["key"], F.lit(True), "next", buckets).where("group is not null").select(
        "group", "measure", (F.col("seq") - buckets.lo).alias("first"), (F.coalesce("next.seq", F.lit(last)) - buckets.lo).alias("end"))
    reduced = versions.select("group", "measure", F.explode(_covering("first", "end", sizes)).alias("b")).groupBy(
        "group", F.col("b.size").alias("size"), F.col("b.block").alias("block")).agg(reduce(F.col("measure")).alias("part"))
    before = previous_value(rows, ["key"], F.col("group"), "was", buckets)
    touched = before.select("seq", F.explode(F.array_distinct(F.array("was.value", "group"))).alias("group")).where("group is not null")
    asked = touched.select("seq", "group", F.explode(_containing(f"(seq - {buckets.lo})", sizes)).alias("b")).select("seq", "group", "b.size", "b.block")
    found = asked.join(reduced, ["group", "size", "block"], "left").groupBy("seq", "group").agg(reduce(F.col("part")).alias("value"))
    return found.select(F.col("seq").alias(seq), F.col("group").alias(group), F.col("value").alias(out))
