"""Groups of documents linked by similar sets of word shingles.

Documents with equal sets stand for each other.  Every other set gets a few
keys, chosen so that two similar sets share one of them almost surely, and sets
that share a key become candidates.  Candidates are confirmed on the full sets,
in two passes: first each key's members against one of them, which joins most
of a group at a cost that grows with its size; then whatever is still apart, in
tiles, so that no link is lost and no task holds an unbounded group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import column, map_texts, saved
from keyflow.llm.sketches import shingles
from keyflow.operators.components import components

#: Sets on either side that one task compares at a time.
TILE = 1024
SET = "node long, elements binary"

#: Node, group so far, and the elements of a set as sorted 64-bit integers.
Member = tuple[int, int, bytes]
#: Finds links between two lists of members.  Groups that are one already are
#: left out, and of all links between two groups one is enough.
Linker = Callable[[list[Member], list[Member]], list[tuple[int, int]]]


class Overlaps:
    """How many elements other sets have in common with each of ``sets``."""

    def __init__(self, sets: list[np.ndarray]):
        owner, elements = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        self.elements, self.owner, self.size = elements[order], owner[order], len(sets)

    def counts(self, own: np.ndarray) -> np.ndarray:
        first, last = np.searchsorted(self.elements, own), np.searchsorted(self.elements, own, "right")
        counts = last - first
        at = np.repeat(first - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.bincount(self.owner[at], minlength=self.size)


def _confirmed(visits: DataFrame, rows: DataFrame, sets: DataFrame, linker: Linker) -> DataFrame:
    """Links ``a, b`` between visitors and rows (``place, node, own``) that share a place.

    A place's visitors meet its rows tile by tile.
    """
    def tiles(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("place").agg((F.floor(F.count("*") / TILE) + 1).cast("int").alias(name))

    keys = ("place", "v_tile", "r_tile")
    counts = saved(tiles(visits, "v_tiles").join(tiles(rows, "r_tiles"), "place"), "tiles")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}_tiles") - 1))
        return (df.join(counts, "place").withColumn(f"{own}_tile", F.pmod(F.xxhash64("node"), F.col(f"{own}_tiles")).cast("int"))
                .withColumn(f"{other}_tile", every).join(sets, "node")
                .select(*keys, "node", "own", "elements").toDF(*(f"{own}_{c}" for c in (*keys, "node", "own", "elements"))))

    def listed(table: pa.Table) -> list[tuple[int, int, bytes]]:
        return list(zip(*(c.to_pylist() for c in table.columns[len(keys):])))

    def compare(visitors: pa.Table, rows: pa.Table) -> pa.Table:
        found = linker(listed(visitors), listed(rows)) if len(visitors) and len(rows) else []
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    return (dealt(visits, "v", "r").groupBy(*(f"v_{k}" for k in keys))
            .cogroup(dealt(rows, "r", "v").groupBy(*(f"r_{k}" for k in keys)))
            .applyInArrow(compare, "a long, b long"))


def linked_documents(docs: DataFrame, width: int, keys: Callable[[np.ndarray], np.ndarray], linker: Linker) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``docs``: the smallest id that links lead to.

    ``keys`` gives a set's 64-bit keys and ``linker`` decides which candidates are
    links.  A text without words has no shingles and is linked with nothing.  Rows
    that share a ``doc_id`` count as one document with the links of all its texts;
    a row without an id is linked with nothing.
    """

    def described(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingles(t, width) for t in column(batch, "text").to_pylist()]
        bands = [keys(s) if len(s) else [] for s in sets]
        return pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "print", "bands"])

    def as_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array([shingles(t, width).tobytes() for t in column(batch, "text").to_pylist()], pa.binary())],
                                          names=["node", "elements"])

    texts = docs.select("doc_id", "text")
    every = saved(map_texts(texts, described, "doc_id long, n_shingles long, print binary, bands array<long>"), "sketches")
    alike = every.where("doc_id is not null and n_shingles > 0").groupBy("print").agg(F.min(F.struct("doc_id", "bands")).alias("least"))
    alike = saved(alike.select("print", F.col("least.doc_id").alias("node"), F.explode_outer("least.bands").alias("band")), "bands")

    pivots = alike.where("band is not null").groupBy("band").agg(F.min_by("node", F.xxhash64("node")).alias("place"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = saved(alike.join(pivots, "band").select("band", "place", "node"), "candidates")
    nodes = saved(met.select("node").distinct(), "nodes")
    sets = saved(map_texts(texts.join(nodes.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi"), as_sets, SET), "sets")

    members = met.where("node != place").select("place", "node", F.col("node").alias("own")).distinct()
    centres = members.select("place").distinct().select("place", F.col("place").alias("node"), F.col("place").alias("own"))
    links = saved(_confirmed(centres, members, sets, linker), "links")
    group = components(links).withColumnRenamed("component", "own")

    # Members of a band that are still apart meet at the place of their first member's group.
    owned = met.select("band", "place", "node").join(group, "node", "left").withColumn("own", F.coalesce("own", "node"))
    split = owned.groupBy("band").agg(F.min("own").alias("least"), F.max("own").alias("most"), F.max(F.when(F.col("node") == F.col("place"), F.col("own"))).alias("place")).where("least != most")
    apart = saved(owned.drop("place").join(split.select("band", "place"), "band").select("place", "node", "own").distinct(), "apart")
    more = _confirmed(apart.where("own != place"), apart, sets, linker)
    several = every.where("doc_id is not null").groupBy("doc_id").agg(F.min("print").alias("least"), F.max("print").alias("most")).where("least != most")
    one = every.join(several.select("doc_id"), "doc_id").join(alike.select("print", "node").distinct(), "print").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    to = components(links.unionByName(more).unionByName(one))

    found = alike.select("print", "node").distinct().join(to, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return (every.join(found, "print", "left")
            .select("doc_id", "n_shingles", F.expr("if(doc_id is null, null, coalesce(component, doc_id))").alias("component_id")))
