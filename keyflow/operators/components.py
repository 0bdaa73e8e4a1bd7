"""Connected components of links, in rounds of contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_folder
from keyflow.sinks.files import stored


def _saved(df: DataFrame, job: str) -> DataFrame:
    return stored(df, f"{run_folder(df.sparkSession, job)}/rows")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` holds pairs ``a, b`` of any type that can be ordered, in any
    direction, repeated or not.  Every
    round points each node at its smallest neighbour and on to that one's, and
    joins the links of nodes that now point at the same one, until no link is
    left.  Each round reads what the one before it wrote.
    """
    links = _saved(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    found = None
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        near = _saved(ends.groupBy(F.col("e.a").alias("node")).agg(F.least(F.min("e.b"), F.col("node")).alias("next")), "near")
        on = near.select(F.col("node").alias("next"), F.col("next").alias("component"))
        to = _saved(near.join(on, "next").select("node", "component"), "components")
        if found is None:
            found = to
        else:
            moved = to.select(F.col("node").alias("component"), F.col("component").alias("further"))
            found = found.join(moved, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        left, right = (to.select(F.col("node").alias(c), F.col("component").alias(f"to_{c}")) for c in "ab")
        links = _saved(links.join(left, "a").join(right, "b").where("to_a != to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return _saved(found, "components")
