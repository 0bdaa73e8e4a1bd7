"""Stateless record operators: map, filter, flat-map, re-key, route, peek."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ColumnFn = Column | Callable[[DataFrame], Column]


def _resolve(df: DataFrame, expr: ColumnFn) -> Column:
    return expr(df) if callable(expr) else expr


def map_values(df: DataFrame, expr: ColumnFn, value: str = "value") -> DataFrame:
    """One record to one: replace the value, keep the key."""
    return df.withColumn(value, _resolve(df, expr))


def table_map_values(df: DataFrame, expr: ColumnFn, value: str = "value") -> DataFrame:
    """Map a table's values; deletes (null values) pass through as deletes."""
    return df.withColumn(value, F.when(F.col(value).isNotNull(), _resolve(df, expr)))


def map_records(df: DataFrame, key: ColumnFn, value: ColumnFn) -> DataFrame:
    """One record to one with a new key and value, both computed from the old row."""
    k, v = _resolve(df, key), _resolve(df, value)
    rest = [c for c in df.columns if c not in ("key", "value")]
    return df.select(*rest, k.alias("key"), v.alias("value"))


def select_key(df: DataFrame, expr: ColumnFn) -> DataFrame:
    """Re-key each record, keeping its value."""
    return df.withColumn("key", _resolve(df, expr))


def filter_records(df: DataFrame, pred: ColumnFn) -> DataFrame:
    """Keep the records whose predicate is true (null counts as false)."""
    return df.where(_resolve(df, pred))


def filter_not(df: DataFrame, pred: ColumnFn) -> DataFrame:
    """Keep exactly the records :func:`filter_records` drops, unknowns included."""
    return df.where(~F.coalesce(_resolve(df, pred), F.lit(False)))


def table_filter(df: DataFrame, pred: ColumnFn, value: str = "value") -> DataFrame:
    """Filter a table's changelog: a row that stops matching becomes a delete.

    Dropping the record instead would leave the key's previous row standing
    downstream.
    """
    keep = F.coalesce(_resolve(df, pred), F.lit(False))
    return df.withColumn(value, F.when(keep, F.col(value)))


def flat_map_values(df: DataFrame, expr: ColumnFn, out: str = "value",
                    pos: str = "pos") -> DataFrame:
    """One record to zero or more, keeping the key.

    ``expr`` yields an array; each element becomes a record and ``pos`` its
    0-based position, so ``(seq, pos)`` orders the output.
    """
    arr = _resolve(df, expr)
    rest = [c for c in df.columns if c != out]
    return df.select(*rest, F.posexplode(arr).alias(pos, out))


def flat_map(df: DataFrame, expr: ColumnFn, pos: str = "pos") -> DataFrame:
    """One record to zero or more with new keys: ``expr`` yields an array of
    ``struct(key, value)``."""
    arr = _resolve(df, expr)
    rest = [c for c in df.columns if c not in ("key", "value")]
    exploded = df.select(*rest, F.posexplode(arr).alias(pos, "__kv"))
    return exploded.select(*rest, pos, "__kv.key", "__kv.value")


def branch_label(preds: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first predicate that holds, else null (the record is dropped)."""
    label = F.lit(None).cast("string")
    for name, pred in reversed(list(preds)):
        label = F.when(F.coalesce(pred, F.lit(False)), F.lit(name)).otherwise(label)
    return label


def branch(df: DataFrame, preds: Sequence[tuple[str, Column]], col: str = "branch") -> DataFrame:
    """Route every record to the first matching predicate; drop unmatched ones.

    The result carries the branch name, so one write partitioned by it lands
    each branch in its own output in a single job.
    """
    return df.withColumn(col, branch_label(preds)).where(F.col(col).isNotNull())


def peek(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Pass records through unchanged while collecting run statistics.

    The statistics are gathered by the same pass that produces the rows
    (``DataFrame.observe``); read them from the returned Observation once an
    action has run.  A retried task may report them again; rows never repeat.
    """
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
