"""Near-duplicate documents, found by fast similarity sketches of their word shingles.

Sets that agree in a whole band of their sketches become candidates, which are
confirmed on the full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.linked_sets import Member, Overlaps, linked_documents
from keyflow.llm.sketches import Sketcher, band_keys

#: Bands of a sketch and places in a band.  Two sets with a similarity of 0.8
#: fail to meet in any band once in about four million cases.
BANDS, PLACES = 50, 6


def links_between(visitors: list[Member], rows: list[Member], percent: int) -> list[tuple[int, int]]:
    """Pairs of visitor and row whose sets overlap in ``percent`` of their union or more."""
    sets = [np.frombuffer(v[2], np.uint64) for v in visitors]
    sizes, groups, overlaps = np.array([len(s) for s in sets]), np.array([v[1] for v in visitors]), Overlaps(sets)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    for node, group, data in rows:
        own = np.frombuffer(data, np.uint64)
        both = overlaps.counts(own)
        for i in np.flatnonzero((100 * both >= percent * (sizes + len(own) - both)) & (groups != group)).tolist():
            found.setdefault((int(groups[i]), group), (visitors[i][0], node))
    return list(found.values())


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Find the group of near-duplicates that each document belongs to.

    ``docs`` holds ``doc_id`` and ``text``.  Two documents are linked when their
    sets of ``width``-word shingles overlap in ``percent`` of their union or
    more.  Returns per row ``doc_id, n_shingles, component_id, kept``: the
    smallest ``doc_id`` that links lead to, and whether it is the row's own.
    A text without words has no shingles and is linked with nothing.  Rows that
    share a ``doc_id`` count as one document; a row without one is linked with
    nothing and kept.  Other columns are ignored.
    """
    sketch = Sketcher(BANDS * PLACES)
    found = linked_documents(docs, width, lambda elements: band_keys(sketch(elements), PLACES), lambda v, r: links_between(v, r, percent))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that share a ``doc_id`` stay or go together; rows without one stay.
    """
    kept = near_duplicates(docs, width, percent).where("kept").select(F.col("doc_id").alias("id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["id"]), "left_semi")
