"""Bounded samples of labelled rows for fitting models on Spark's driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 30


def bounded_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of ``df``, all of them where there are no more.

    Rows are chosen by a hash of ``key``, so the choice is the same in every
    run and does not depend on how the rows are stored.
    """
    share = most / max(df.count(), most)
    return df.where(F.pmod(F.xxhash64(key), F.lit(SLOTS)) < int(share * SLOTS)) if share < 1 else df


def even_share(sizes: list[int], most: int) -> float:
    """How many rows each group may have for ``most`` in all; what small groups leave goes to the others."""
    left = float(most)
    for i, n in enumerate(sorted(sizes)):
        if n * (len(sizes) - i) > left:
            return left / (len(sizes) - i)
        left -= n
    return float(max(sizes, default=0))


def text_sample(docs: DataFrame, most: int, group: str | None = None) -> DataFrame:
    """About ``most`` distinct rows of ``docs``, or ``docs`` itself if it has no more rows than that.

    ``doc_id`` may be null, so the text takes part in the choice.  Copies are
    chosen together and count once; else they would crowd out the others.
    With ``group``, a column of few distinct values and no nulls, each value
    gets the same number of rows, or all it has, so rare ones are not missed.
    """
    place = F.xxhash64("doc_id", "text")
    by = F.lit("") if group is None else F.col(group)
    sizes = docs.groupBy(by.alias("by")).agg(F.count("*").alias("rows"), F.approx_count_distinct(place, 0.02).alias("contents")).collect()
    if sum(r["rows"] for r in sizes) <= most:
        return docs
    each = even_share([r["contents"] for r in sizes], most)
    below = {r["by"]: int(each / max(r["contents"], each) * SLOTS) for r in sizes}
    limits = F.create_map(*[F.lit(x) for item in below.items() for x in item])
    return docs.where(F.pmod(place, F.lit(SLOTS)) < limits[by]).distinct()
