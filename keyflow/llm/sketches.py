"""Word shingles of a text, and sketches that estimate how similar two sets are."""

from __future__ import annotations

import numpy as np

from keyflow.llm.text_statistics import word_hashes

MOST = np.uint64(2 ** 64 - 1)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def _odd(n: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2 ** 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, width: int = 2) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, in rising order.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words has its whole sequence as the only shingle, one without words none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    n = max(len(words) - width + 1, 1)
    mixed = np.full(n, len(words) if len(words) < width else width, np.uint64)
    for k in range(min(width, len(words))):
        mixed = (mixed ^ hashes[k:k + n]) * _MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


class Sketcher:
    """Fast similarity sketching.

    In each round every element falls into one place of the sketch with a
    random value, and a place keeps its first round's smallest value.  After
    ``size`` rounds with random places, one more round per place throws all
    elements at that place, so each is certain to be filled.  Two sets agree
    in a place with the probability of their Jaccard similarity, and the
    share of places that agree is as sharply concentrated as for independent
    hash functions, at a fraction of their cost.
    """

    def __init__(self, size: int, seed: int = 11):
        self.size, self.factors = size, _odd(2 * size, seed)

    def _throw(self, elements: np.ndarray, first: int, last: int) -> np.ndarray:
        mixed = elements[None, :] * self.factors[first:last, None]
        mixed ^= mixed >> np.uint64(32)
        return mixed * _MIX

    def __call__(self, elements: np.ndarray) -> np.ndarray:
        """One value per place; equal sets have equal sketches.  ``elements`` must not be empty."""
        out = np.full(self.size, MOST)
        step = max(8 * self.size // len(elements), 1)
        for first in range(0, self.size, step):
            last = min(first + step, self.size)
            mixed = self._throw(elements, first, last)
            place = (mixed >> np.uint64(32)) * np.uint64(self.size) >> np.uint64(32)
            rounds = np.arange(first, last, dtype=np.uint64)[:, None] << np.uint64(48)
            value = rounds | (mixed * _MIX >> np.uint64(16))
            np.minimum.at(out, place.ravel().astype(np.intp), value.ravel())
            if (out < MOST).all():
                return out
        for place in np.flatnonzero(out == MOST):
            value = self._throw(elements, self.size + place, self.size + place + 1).min()
            out[place] = np.uint64(self.size + place) << np.uint64(48) | value >> np.uint64(16)
        return out


def band_keys(sketch: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per run of ``rows`` places; keys of different bands differ."""
    bands = sketch.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64) * _MIX
    for k in range(rows):
        keys = (keys ^ bands[:, k]) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)
