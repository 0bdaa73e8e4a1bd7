"""Rearranging texts so that a model learns to fill in what is missing in the middle.

A text is cut at two of its token boundaries into prefix, middle and suffix,
and the middle moves to the end behind markers.  The cuts are drawn as ranks
among the boundaries; a learned index turns a rank into a place in the text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import boxed, column, map_texts, texts

#: What stands before the three parts in a rearranged text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"


def boundaries(text: str) -> np.ndarray:
    """Where the tokens of ``text`` end, counted in characters.

    A token is a run of other characters with the white space before it; white
    space at the end is a token of its own.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(codes)) if len(codes) else ends


class RankIndex:
    """Rising offsets by rank: straight lines that miss by a bounded error, and what they miss.

    A line runs through the first and the last offset of its segment; a segment
    that its line misses by more than ``bound`` is halved.  An offset is then
    predicted from its rank and corrected by its stored residual of one byte.
    """

    def __init__(self, offsets: np.ndarray, bound: int = 127):
        self.residuals = np.zeros(len(offsets), np.int8)
        self.segments: list[tuple[int, int, int, int]] = []  # first rank, first offset, rise, run
        left = [(0, len(offsets))] if len(offsets) else []
        while left:
            first, end = left.pop()
            base, run = int(offsets[first]), max(end - first - 1, 1)
            rise = int(offsets[end - 1]) - base
            missed = offsets[first:end] - (base + np.arange(end - first) * rise // run)
            if np.abs(missed).max() <= bound:
                self.residuals[first:end] = missed
                self.segments.append((first, base, rise, run))
            else:
                left += [((first + end) // 2, end), (first, (first + end) // 2)]
        self.firsts = np.array([s[0] for s in self.segments], np.int64)

    def __getitem__(self, rank: int) -> int:
        first, base, rise, run = self.segments[int(np.searchsorted(self.firsts, rank, "right")) - 1]
        return base + (rank - first) * rise // run + int(self.residuals[rank])


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the document's id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, numbers: list[int], percent: int, spm_percent: int) -> tuple[int, str, int | None, int | None, str]:
    """Number of tokens, form, lengths of prefix and middle, and the new text."""
    ends = boundaries(text)
    one, two, moved, suffix_first = numbers
    if not text or moved % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return len(ends), PLAIN, None, None, text
    index = RankIndex(ends)
    a, b = (index[rank - 1] if rank else 0 for rank in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if suffix_first % 100 < spm_percent:
        return len(ends), SPM, a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return len(ends), PSM, a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


ADDED = ("n_tokens", "form", "prefix_chars", "middle_chars", "output")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """``docs`` with a rearranged form of every text in ``output``.

    About ``percent`` of the texts are rearranged, ``spm_percent`` of these with
    the suffix first (``form`` is spm), the others with the prefix first (psm).
    The choice depends on ``seed`` and ``doc_id`` alone, so rows that share an id
    or have none are treated alike.  Empty and null texts, and those that hold a
    marker, stay as they are (plain; a null text becomes an empty ``output``).
    Also adds the number of tokens and the lengths of prefix and middle in
    characters, null if plain.  Other columns and repeated rows stay; of columns
    named like those that this adds, the new ones stay.
    """
    rows, unboxed = boxed(docs, ADDED)

    def arrange(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = column(batch, "row").field("doc_id").to_pylist()
        found = [rearranged(t, draws(seed, i), percent, spm_percent) for i, t in zip(ids, texts(batch))]
        values = list(zip(*found)) or [[]] * len(ADDED)
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([column(batch, "row"), column(batch, "text"), *(pa.array(v, k) for v, k in zip(values, kinds))],
                                          names=["row", "text", *ADDED])

    kind = rows.schema["row"].dataType.simpleString()
    done = map_texts(rows, arrange, f"row {kind}, text string, n_tokens long, form string, prefix_chars long, middle_chars long, output string")
    return unboxed(done, *ADDED)


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    def after(text: Column, mark: str) -> Column:
        return F.substring(text, F.length(F.substring_index(text, mark, 1)) + len(mark) + 1, F.length(text))

    def between(first: str, last: str) -> Column:
        return F.substring_index(after(output, first), last, 1)

    middle = after(output, MIDDLE)
    return (F.when(form == PSM, F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == SPM, F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))
