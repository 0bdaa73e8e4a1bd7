"""A similarity join of texts on their n-grams, by a tree over count vectors.

The n-grams of a text are hashed into groups, and how many fall into each group
makes the text a point.  Two texts have at most as many n-grams in common as the
sum of their points' coordinate minima.

Texts are first dealt out by parts of their points: the groups form so many
stretches that the n-grams in which two linked texts differ can't reach all of
them, so the texts agree in a stretch.  Texts that agree in one meet in a task.
There an R-tree holds their points, and the bound, taken with the largest
coordinates of a box, rules out whole branches.  Pairs that survive are verified
on the full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from keyflow.llm.linked_sets import Member, Overlaps, linked_documents

#: Groups of a point, and entries of a tree's node.
GROUPS, FANOUT = 64, 16
#: Stretches in which texts of one size may meet.  Two linked texts agree in
#: about a third of them or more, so they miss each other once in 20 million cases.
STRETCHES = 50

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_ROUNDS = np.random.default_rng(17).integers(0, 2 ** 63, STRETCHES, np.uint64) * np.uint64(2) + np.uint64(1)


class MeetingPoints:
    """Keys of a set, at least one of which every similar set shares almost surely.

    Sizes are divided into classes so that linked sets are in the same class or in
    adjacent ones.  A set has keys for its own class and for the one below.
    """

    def __init__(self, percent: int):
        self.percent, self.classes = percent, [1]
        while self.classes[-1] < 2 ** 40:
            self.classes.append(self.classes[-1] * 100 // percent + 1)

    def stretches(self, size_class: int) -> int:
        """How many stretches the groups form: about 4 to 5 for every 5 elements that linked sets may differ in.

        None if linked sets are equal.
        """
        differences = (self.classes[size_class + 1] - 1) * (100 - self.percent) // self.percent
        return 1 + -(-4 * differences // 5) if differences else 0

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        own = int(np.searchsorted(self.classes, len(elements), "right")) - 1
        keys = [self._keys(elements, k) for k in (own - 1, own) if k >= 0]
        return np.concatenate(keys).view(np.int64)

    def _keys(self, elements: np.ndarray, size_class: int) -> np.ndarray:
        n = self.stretches(size_class)
        if not n:
            return np.empty(0, np.uint64)
        # Few stretches are dealt out anew, round by round, until there are enough.
        rounds = -(-STRETCHES // n)
        dealt = elements * _ROUNDS[:rounds, None]
        dealt = (dealt ^ (dealt >> np.uint64(29))) * _MIX
        place = (((dealt >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64) + np.arange(rounds)[:, None] * n
        used = place < STRETCHES
        place, value = place[used], (dealt * _MIX)[used]
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]]) if len(place) else place
        sums = np.add.reduceat(value[order], first) if len(place) else value
        keys = (sums ^ (place[first].astype(np.uint64) + np.uint64(1 + STRETCHES * size_class))) * _MIX
        return keys ^ (keys >> np.uint64(31))


def count_vectors(sets: list[np.ndarray]) -> np.ndarray:
    """One point per set: how many of its elements are in each group."""
    return np.array([np.bincount((s >> np.uint64(58)).astype(np.intp), minlength=GROUPS) for s in sets]).reshape(-1, GROUPS)


class CountTree:
    """An R-tree of count vectors; a box is known by its largest coordinates and its smallest set."""

    def __init__(self, points: np.ndarray):
        self.order = np.concatenate([np.empty(0, np.intp), *self._packed(points, np.arange(len(points)))])
        points, self.levels = points[self.order], []
        most, least = points, points.sum(1)
        while True:
            self.levels.append((most, least))
            if len(most) <= FANOUT:
                break
            starts = np.arange(0, len(most), FANOUT)
            most, least = np.maximum.reduceat(most, starts), np.minimum.reduceat(least, starts)

    def _packed(self, points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
        """The rows in an order that keeps near points together: halved along the widest coordinate."""
        if len(rows) <= FANOUT:
            return [rows]
        own = points[rows]
        rows = rows[np.argsort(own[:, own.var(0).argmax()], kind="stable")]
        half = len(rows) // 2 // FANOUT * FANOUT or FANOUT
        return self._packed(points, rows[:half]) + self._packed(points, rows[half:])

    def search(self, point: np.ndarray, percent: int) -> np.ndarray:
        """The points whose sets may overlap with that of ``point`` in ``percent`` of their union."""
        size, entries = point.sum(), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[depth]
            if depth < len(self.levels) - 1:
                entries = (entries[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                entries = entries[entries < len(most)]
            shared = np.minimum(most[entries], point).sum(1)
            entries = entries[(100 + percent) * shared >= percent * (size + least[entries])]
        return self.order[entries]


def links_by_tree(visitors: list[Member], rows: list[Member], percent: int) -> list[tuple[int, int]]:
    """Pairs of visitor and row whose sets overlap in ``percent`` of their union or more."""
    sets, others = ([np.frombuffer(m[2], np.uint64) for m in side] for side in (visitors, rows))
    tree, overlaps = CountTree(count_vectors(sets)), Overlaps(sets)
    groups, found = np.array([v[1] for v in visitors]), {}
    for (node, group, _), own, point in zip(rows, others, count_vectors(others)):
        near = tree.search(point, percent)
        near = near[groups[near] != group]
        if not len(near):
            continue
        both = overlaps.counts(own)
        for i in near.tolist():
            if 100 * both[i] >= percent * (len(sets[i]) + len(own) - both[i]):
                found.setdefault((int(groups[i]), group), (visitors[i][0], node))
    return list(found.values())


def join_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams overlap in ``percent`` of their union or more.

    ``docs`` holds ``doc_id`` and ``text``.  Returns per row ``doc_id, n_shingles,
    component_id``: the number of distinct n-grams, and the smallest ``doc_id`` that
    links lead to.  A text with fewer words has its whole sequence as its only
    n-gram; one without words, or null, has none and is linked with nothing.  Rows
    that share a ``doc_id`` count as one document; a row without one is linked with
    nothing.  Other columns are ignored.
    """
    return linked_documents(docs, width, MeetingPoints(percent), lambda v, r: links_by_tree(v, r, percent))
