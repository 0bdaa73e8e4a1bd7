"""Counts that describe a text, taken over the whole of it."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

from keyflow.llm.batches import Memo

SPACES = b" \t\n\v\f\r"
WINDOW = 8

#: Characters counted per class, by class name.
CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_bars": b"|",
    "n_marks": b"!?",
    "n_digits": b"0123456789",
    "n_upper": bytes(range(65, 91)),
    "n_lower": bytes(range(97, 123)),
}
FIELDS = ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_lines", *CLASSES)
STATISTICS = ", ".join(f"{f}: long" for f in FIELDS)


def _class_counts() -> np.ndarray:
    table = np.zeros((256, 1 + len(CLASSES)), np.int64)
    table[:, 0] = 1
    table[0x80:0xC0, 0] = 0  # bytes that continue a character
    table[list(SPACES), 0] = 0
    for i, members in enumerate(CLASSES.values(), 1):
        table[list(members), i] = 1
    return table


_COUNTS = _class_counts()
_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


@lru_cache(maxsize=1)
def word_hashes() -> Memo:
    """64-bit hashes of words, kept while a worker lives."""
    return Memo(xxhash.xxh3_64_intdigest, most=150_000)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in windows of 8 words that the text holds twice or more."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows += hashes[k:k + n] * _POWERS[k]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change[:n] += again
    change[WINDOW:WINDOW + n] -= again
    return int((np.cumsum(change) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of :data:`FIELDS`.

    Words are split at ASCII white space.  ``n_dup_lines`` counts lines with
    a word that equal an earlier line.  A null text has nothing to count.
    """
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _COUNTS
    return (len(words), int(counts[0]), len(lines) - len(set(lines)), repeated_words(words), len(lines),
            *counts[1:].tolist())


def statistics_columns(texts: list[str | None]) -> pa.StructArray:
    """The statistics of many texts as one struct column."""
    values = np.array([statistics(t) for t in texts], np.int64).reshape(-1, len(FIELDS))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(v)) for v in values.T], list(FIELDS))
