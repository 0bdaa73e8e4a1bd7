"""Running aggregates in log order that stay balanced under hot keys.

A running aggregate (a count after every occurrence, a balance after every
transaction, the previous value of a key) is naturally a window over the key
ordered by ``seq``.  A plain window sends each key to one task, so a key
holding a third of the log becomes a third of the job in one task.

Here the log is cut into ``seq`` buckets.  The window runs per
``(key, bucket)``; a small table of per-bucket totals gives, by a window over
buckets, what every earlier bucket of the key contributed; combining the two
gives the exact running value.  This works for any associative combine with
an identity: sums, counts, minimums and maximums -- and the last value before
a record, which is the maximum of ``struct(seq, value)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}
COMBINE = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "max": F.greatest,
    "min": F.least,
}


@dataclass(frozen=True)
class Running:
    """One running measure.

    ``op`` is ``sum``, ``max`` or ``min``; ``expr`` the per-row input;
    ``inclusive`` whether the current row counts (``False`` gives the value
    just before the row).  With ``ahead`` the measure
    runs over the rows that follow instead of those before.
    """

    name: str
    op: str
    expr: Column
    inclusive: bool = True
    ahead: bool = False


#: Rows that one task of a scan gets at most, as far as hashing deals them out evenly.
TASK_ROWS = 250_000


@dataclass(frozen=True)
class SeqBuckets:
    """``count`` equal-width buckets over a ``seq`` range starting at ``lo``.

    ``tasks`` is how many tasks the rows are dealt out to; without it that is
    left to the session, which goes by their compressed size.  ``rows`` is the
    number of rows in the log.  ``busy`` has the keys worth splitting, if they
    are known (see :meth:`for_busy_keys`).  With ``whole`` no key is split.
    """

    lo: int
    width: int
    count: int
    tasks: int | None = None
    rows: int = 0
    busy: tuple | None = None
    whole: bool = False

    def bucket(self, seq: Column) -> Column:
        return F.floor((seq - F.lit(self.lo)) / F.lit(self.width)).cast("long")

    def deal(self, df: DataFrame, *by: str) -> DataFrame:
        """``df`` shuffled by the columns ``by``."""
        return df.repartition(self.tasks, *by) if self.tasks else df.repartition(*by)

    def for_busy_keys(self, df: DataFrame, key: str) -> SeqBuckets:
        """The same buckets, but only for keys that have more rows in ``df`` than an even bucket.

        All other keys stay whole, which saves what their buckets would have to
        tell each other, and no task gets a larger group than before.  Call it on
        the raw table: only ``key`` is scanned and counted, map-side first.  There
        are fewer busy keys than buckets.
        """
        busy = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > self.rows // self.count)
        return replace(self, busy=tuple(row[0] for row in busy.collect()))


def default_bucket_count(spark: SparkSession) -> int:
    """Four buckets per shuffle partition: enough to split a hot key across
    every task while keeping the per-bucket table small."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def seq_buckets(df: DataFrame, seq: str = "seq", buckets: int | None = None) -> SeqBuckets:
    """Bucket layout from the ``seq`` range of ``df``.

    Call it on the raw table: only the ``seq`` column is scanned and the
    minimum and maximum are reduced map-side to one row.  A table of more than
    :data:`TASK_ROWS` rows per core gets tasks, and buckets, by its row count.
    """
    row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"), F.count(F.lit(1)).alias("rows")).first()
    tasks = -(-row["rows"] // TASK_ROWS)
    if tasks <= df.sparkSession.sparkContext.defaultParallelism:
        tasks = None
    n = buckets or max(default_bucket_count(df.sparkSession), 4 * (tasks or 0))
    lo = row["lo"] if row["lo"] is not None else 0
    hi = row["hi"] if row["hi"] is not None else 0
    width = max(1, -(-(hi - lo + 1) // n))
    return SeqBuckets(lo=lo, width=width, count=n, tasks=tasks, rows=row["rows"])


def _along(by: Sequence[str], order: Sequence[str], m: Running, last: int) -> WindowSpec:
    """The rows that ``m`` runs over, from the first one up to ``last``."""
    ordered = Window.partitionBy(*by).orderBy(*[F.desc(c) if m.ahead else F.asc(c) for c in order])
    return ordered.rowsBetween(Window.unboundedPreceding, last)


def busy_apart(df: DataFrame, key: str, buckets: SeqBuckets, run: Callable[[DataFrame, SeqBuckets], DataFrame]) -> DataFrame:
    """``run`` over the busy keys of ``df``, which it can split at ``buckets``, and over all other keys, which stay whole.

    ``buckets`` must know the busy keys.  Rows with a null key are left out.
    """
    busy = F.col(key).isin(*buckets.busy)
    others = run(df.where(F.col(key).isNotNull() & ~busy), replace(buckets, whole=True))
    return others.unionByName(run(df.where(busy), buckets)) if buckets.busy else others


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      measures: Sequence[Running], buckets: SeqBuckets,
                      seq: str = "seq", distinct_rows: bool = False) -> DataFrame:
    """Add one column per measure holding its running value in ``order``.

    ``order`` must start with ``seq``; further columns break ties inside a
    record.  Drop rows with null keys first: they would form one group.

    The rows are shuffled once, by ``(key, bucket)``; the window and the
    per-bucket totals both read that one shuffle.  ``distinct_rows`` drops
    identical rows (landed copies) inside it, without a shuffle of its own.
    Decode and project the rows first: both readers would repeat that work.

    If ``buckets`` keep keys whole, the rows are shuffled by key, which several
    such aggregates in a row and a grouping by key share.
    """
    b = "__bucket"
    part = [*keys, b]
    if buckets.whole:
        d = buckets.deal(df, *keys)
        d = d.distinct() if distinct_rows else d
        running = [_AGG[m.op](m.expr).over(_along(keys, order, m, Window.currentRow if m.inclusive else -1)) for m in measures]
        return d.select(*d.columns, *[(F.coalesce(r, F.lit(0)) if m.op == "sum" else r).alias(m.name) for m, r in zip(measures, running)])
    bucketed = df.withColumn(b, buckets.bucket(F.col(seq)))
    d = buckets.deal(bucketed, *part)
    if distinct_rows:
        d = d.distinct()
    base_cols = [c for c in d.columns if c != b]

    def with_inputs(x: DataFrame) -> DataFrame:
        for m in measures:
            x = x.withColumn(f"__x_{m.name}", m.expr)
        return x

    within = d = with_inputs(d)
    for m in measures:
        frame = _along(part, order, m, Window.currentRow if m.inclusive else -1)
        within = within.withColumn(f"__w_{m.name}", _AGG[m.op](f"__x_{m.name}").over(frame))
    # Per-bucket totals.  After a dedupe they must come from the shuffled
    # rows (the same exchange, reused at run time); otherwise they are
    # aggregated map-side from the input, so only one small row per
    # (key, bucket) and task is shuffled for them.
    source = d if distinct_rows else with_inputs(bucketed)
    totals = source.groupBy(*part).agg(
        *[_AGG[m.op](f"__x_{m.name}").alias(f"__t_{m.name}") for m in measures])
    prefix = totals.select(
        *part, *[_AGG[m.op](f"__t_{m.name}").over(_along(keys, [b], m, -1)).alias(f"__p_{m.name}") for m in measures])
    # The totals grow with the log, so they are merged and never broadcast,
    # however small the optimizer takes them to be.
    joined = within.join(prefix.hint("merge"), on=part, how="left")
    out = joined.select(
        *base_cols,
        *[COMBINE[m.op](F.col(f"__p_{m.name}"), F.col(f"__w_{m.name}")).alias(m.name)
          for m in measures])
    return out


def previous_value(df: DataFrame, keys: Sequence[str], value: Column, name: str,
                   buckets: SeqBuckets, seq: str = "seq", order: Sequence[str] | None = None,
                   present: Column | None = None) -> DataFrame:
    """Add ``name``: the ``value`` of the key's latest earlier row (by ``seq``).

    ``present`` limits which rows count as holders of a value (for example
    table records among stream records); null values of those rows are kept,
    so a delete is seen as a delete.  The result is ``struct(seq, value)`` of
    that row, or null when there is none.
    """
    holder = F.struct(F.col(seq).alias("seq"), value.alias("value"))
    if present is not None:
        holder = F.when(present, holder)
    return running_aggregate(df, keys, order or [seq], [Running(name, "max", holder, False)],
                             buckets, seq=seq)


def next_value(df: DataFrame, keys: Sequence[str], value: Column, name: str,
               buckets: SeqBuckets, seq: str = "seq") -> DataFrame:
    """Add ``name``: ``struct(seq, value)`` of the key's next row by ``seq``, or null."""
    holder = F.struct(F.col(seq).alias("seq"), value.alias("value"))
    return running_aggregate(df, keys, [seq], [Running(name, "min", holder, False, ahead=True)], buckets, seq=seq)
