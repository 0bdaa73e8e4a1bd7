"""Invented text for the tests, and the groups of similar texts by comparing them all."""

from __future__ import annotations

import random
from itertools import combinations


def words(seed: int, n: int) -> str:
    """``n`` invented words, the same for a seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choice("aeioulmnrst") for _ in range(own.randint(2, 8))) for _ in range(n))


def brute_force_groups(rows, width, percent):
    """Component of each id by comparing all pairs of shingle sets."""
    def shingle_set(text):
        own = [w for w in (text or "").lower().split()]
        return {tuple(own[i:i + width]) for i in range(max(len(own) - width + 1, 1))} if own else set()

    sets = [(i, shingle_set(t)) for i, t in rows]
    label = {i: i for i, _ in rows}
    for _ in rows:
        for (a, x), (b, y) in combinations(sets, 2):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets}


def changed(text: str, seed: int, n: int) -> str:
    own, rng = text.split(), random.Random(seed)
    for at in rng.sample(range(len(own)), n):
        own[at] = f"x{seed}y{at}"
    return " ".join(own)
