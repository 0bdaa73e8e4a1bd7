"""Removing passages that occur more than once, to the byte.

Every position of a text starts a suffix, and a window of ``length`` bytes is
repeated when another suffix starts with the same bytes.  The suffixes are
radix-sorted from their most significant digit on, and only as deep as a
window goes: equal groups at that depth are the repeated windows, and a
suffix that is alone in its group leaves early.

The first digit is chosen so that neighbouring suffixes share it: the
smallest-hashed run of 64 bytes inside a window.  Windows with the same
content have it in the same place, so one row stands for all neighbouring
windows around it.  Groups whose rows agree in all their bytes are finished
at once.  The others go on to further digits: those that fit into a task are
ordered there, digit by digit down to the depth of a window, and larger ones are
split between tasks, each pass halving the range of windows that a row stands for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import boxed, column, map_texts, saved
from keyflow.session import ship_package

DIGIT = 64
#: Bytes of the digits by which a task orders the windows of a group.
STEP = 50
#: Largest group whose passes take place in one task.
GROUP = 20_000
#: A digit with more than this part of all rows is frequent.
SPREAD = 1_000
#: Longer texts are searched in overlapping parts of this many bytes.
PART = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTES = np.random.default_rng(5).integers(0, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


def _mark(a: int | np.ndarray, b: int | np.ndarray) -> np.ndarray:
    """Two small numbers as a pattern that sets equal hashes apart."""
    return np.atleast_1d(a * 1000 + b).astype(np.uint64) * _MIX


class ByteRuns:
    """Hashes of any runs of bytes of one buffer."""

    up, down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self.up) < n:  # shared by all buffers of a worker
            ByteRuns.up, ByteRuns.down = (_powers(b, max(n, 1 << 16)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[np.frombuffer(data, np.uint8)] * self.up[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[start]) * self.down[start] * _MIX
        return (mixed ^ (mixed >> np.uint64(29))) * _MIX


def first_digits(data: bytes, length: int) -> list[np.ndarray]:
    """All windows of ``data``, neighbours with the same first digit in one row.

    Returns the digit's hash, a hash of everything the row's windows cover, the
    first and the last window's start, and the digit's own position.
    """
    if len(data) < length:
        return [np.empty(0, np.int64)] * 5
    runs, n = ByteRuns(data), len(data) - DIGIT + 1
    at = np.arange(n, dtype=np.intp)
    low = np.uint64(2 * PART - 1)
    least, span, wide = runs.of(at, at + DIGIT) & ~low | at.astype(np.uint64), length - DIGIT + 1, 1
    while wide < span:  # the smallest of ever wider stretches; of equal ones the leftmost
        step = min(wide, span - wide)
        least = np.minimum(least[:-step], least[step:])
        wide += step
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:], len(least)] - 1
    digit = (least[first] & low).astype(np.intp)
    whole = runs.of(first, last + length) ^ _mark(digit - first, last - first)
    return [runs.of(digit, digit + DIGIT).view(np.int64), whole.view(np.int64), first, last, digit]


def _parts(data: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    for start in range(0, max(len(data) - length + 1, 1), PART - length + 1):
        yield start, data[start:start + PART]


#: What stands for a text: its hash and size, equal for equal texts.
KEY = ("text_key", "text_size")
ROW = "text_key long, text_size long, digit long, whole long, start long, end long, at long"


def _once_each(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per digit and content of a text, and the stretches covered by those that the text repeats.

    ``rows`` are lines of digit, whole, start, end and place.  A text that repeats
    a short pattern has a row per byte, of which a few are left.
    """
    order = np.lexsort((rows[2], rows[1], rows[0]))
    same = (rows[0, order[1:]] == rows[0, order[:-1]]) & (rows[1, order[1:]] == rows[1, order[:-1]])
    again = np.sort(order[np.r_[False, same] | np.r_[same, False]]) if len(order) else order
    start, end = rows[2, again], np.maximum.accumulate(rows[3, again]) if len(again) else rows[3, again]
    new = np.r_[True, start[1:] > end[:-1]] if len(again) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(again)] - 1 if len(again) else first
    return rows[:, np.sort(order[np.r_[True, ~same]])] if len(order) else rows, np.stack([start[first], end[last]])


def _digits(texts: DataFrame, length: int) -> DataFrame:
    """The rows of all texts; those without a digit are stretches repeated within their own text."""
    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, owners, settled = [np.empty((5, 0), np.int64)], [np.empty(0, np.int64)], [np.empty(0, bool)]
        for owner, text in enumerate(column(batch, "text").to_pylist()):
            for start, part in _parts(text.encode(), length):
                digit, whole, first, last, at = first_digits(part, length)
                own, repeated = _once_each(np.stack([digit, whole, first + start, last + start + length, at + start]))
                found += [own, np.pad(repeated, ((2, 1), (0, 0)))]
                settled += [np.zeros(own.shape[1], bool), np.ones(repeated.shape[1], bool)]
                owners.append(np.full(own.shape[1] + repeated.shape[1], owner))
        owner, values, done = pa.array(np.concatenate(owners)), np.concatenate(found, axis=1), np.concatenate(settled)
        return pa.RecordBatch.from_arrays([*(column(batch, k).take(owner) for k in KEY), pa.array(values[0], mask=done), *map(pa.array, values[1:])],
                                          names=[*KEY, "digit", "whole", "start", "end", "at"])

    return saved(map_texts(texts.select(*KEY, "text"), rows, ROW), "suffixes")


def _sorted(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One pass: what it settles as repeated, and what the next one has to order.

    A row that is alone with its digit is dropped.  Rows that agree in all
    their bytes with another are repeated.  Of a group whose rows differ, one
    row per distinct content goes on, with their number ``n``, to be compared
    in the parts that may still be shared.
    """
    rows = rows.where("digit is not null")
    groups = saved(rows.groupBy("digit").agg(F.count("*").alias("n"), F.min("whole").alias("least"), F.max("whole").alias("most"))
                   .where("n > 1").select("digit", "n", (F.col("least") == F.col("most")).alias("same")), "groups")
    # Rows of a frequent digit stay where they are.  No more than SPREAD digits can be that frequent.
    frequent = F.col("n") > rows.count() // SPREAD
    often, seldom = F.broadcast(groups.where(frequent).drop("n")), groups.where(~frequent).drop("n")
    shared = saved(rows.join(often, "digit").unionByName(rows.join(often, "digit", "left_anti").join(seldom, "digit")), "shared")
    rest = [c for c in rows.columns if c not in ("digit", "whole")]
    distinct = saved(shared.where("not same").groupBy("digit", "whole")
                     .agg(F.count("*").alias("copies"), F.min(F.struct(*rest)).alias("row")), "distinct")
    copied = shared.join(distinct.where("copies > 1").select("digit", "whole"), ["digit", "whole"], "left_semi")
    settled = shared.where("same").unionByName(copied).select(*KEY, "start", "end")
    sizes = distinct.groupBy("digit").agg(F.count("*").alias("n"))
    return settled, saved(distinct.select("digit", "whole", "row.*").join(sizes, "digit"), "open")


def _window_digits(contents: list[bytes], length: int) -> np.ndarray:
    """The digits of all windows, the most significant first, one content after the other."""
    sizes = np.array([len(c) for c in contents], np.int64)
    inside = np.arange(sizes.sum()) < np.repeat(np.cumsum(sizes) - length + 1, sizes)
    place, runs = np.flatnonzero(inside), ByteRuns(b"".join(contents))
    return np.stack([runs.of(place + k, place + min(k + STEP, length)) for k in range(0, length, STEP)])


def equal_windows(digits: np.ndarray) -> np.ndarray:
    """Which windows are equal to another one, by passes over their ``digits``.

    Each pass orders what is left by group and digit.  A window that is alone with
    its digit leaves; the groups left after the last pass are equal windows.
    """
    left, group = np.arange(digits.shape[1]), np.zeros(digits.shape[1], np.uint64)
    for digit in digits:
        key = (digit[left] ^ group) * _MIX
        order = np.argsort(key, kind="stable")
        same = key[order[1:]] == key[order[:-1]]
        shared = np.r_[False, same] | np.r_[same, False] if len(left) else np.empty(0, bool)
        group = np.cumsum(np.r_[True, ~same]).astype(np.uint64)[shared] * _MIX if len(left) else group
        left = left[order][shared]
    again = np.zeros(digits.shape[1], bool)
    again[left] = True
    return again


def repeated_runs(contents: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Per content, the maximal stretches covered by windows that occur twice or more in all."""
    found = [_window_digits(contents[i:i + 1000], length) for i in range(0, len(contents), 1000)]
    again = equal_windows(np.concatenate(found, axis=1)) if found else np.empty(0, bool)
    counts = np.array([max(len(c) - length + 1, 0) for c in contents], np.int64)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    out: list[list[tuple[int, int]]] = [[] for _ in contents]
    owner = np.repeat(np.arange(len(contents)), counts)[again]
    start = start[again]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] - start[:-1] > length)] if len(start) else np.empty(0, bool)
    heads = np.flatnonzero(new)
    for head, tail in zip(heads, np.r_[heads[1:], len(start)] - 1):
        out[owner[head]].append((int(start[head]), int(start[tail]) + length))
    return out


SPAN = "text_key long, text_size long, start long, end long"
CONTENT = "text_key long, text_size long, digit long, whole long, start long, end long, at long, low long, high long, content binary"


def _finish(rows: DataFrame, length: int) -> DataFrame:
    """The repeated stretches of small groups, each group whole within one task."""

    def done(table: pa.Table) -> pa.RecordBatch:
        found = [(i, a, b) for i, own in enumerate(repeated_runs(table["content"].to_pylist(), length)) for a, b in own]
        owner, start, end = np.array(found, np.int64).reshape(-1, 3).T
        base = table["start"].to_numpy()[owner]
        return pa.RecordBatch.from_arrays([*(pa.array(table[k].to_numpy()[owner]) for k in KEY), pa.array(base + start), pa.array(base + end)],
                                          names=[*KEY, "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            digits = column(batch, "digit").to_numpy()
            new = np.flatnonzero(digits[1:] != digits[:-1])
            if held and (len(new) or column(held[-1], "digit")[-1].as_py() != digits[0]):
                # what came before the last group that begins in this batch is complete
                cut = int(new[-1]) + 1 if len(new) else 0
                yield done(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield done(pa.Table.from_batches(held))

    return rows.select(*KEY, "digit", "start", "content").repartition("digit").sortWithinPartitions("digit").mapInArrow(run, SPAN)


def _split(rows: DataFrame, length: int) -> DataFrame:
    """Every row as two, each for half of its windows, with the bytes common to that half as digit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = column(batch, "content").to_pylist()
            runs, size = ByteRuns(b"".join(contents)), np.array([len(c) for c in contents])
            offset = np.cumsum(size) - size
            base, at, lowest, highest = (column(batch, c).to_numpy() for c in ("start", "at", "low", "high"))
            middle, digit = (lowest + highest) // 2, at - base
            for low, high in ((lowest, middle), (middle + 1, highest)):
                # windows that start between high and low bytes before the first digit
                start, end = np.maximum(digit - high, 0), np.minimum(digit - low + length, size)
                own = np.flatnonzero((low <= high) & (end - start >= length))
                common = runs.of((offset + digit - low)[own], (offset + digit - high + length)[own]) ^ _mark(low[own], high[own])
                whole = runs.of((offset + start)[own], (offset + end)[own]) ^ _mark((digit - start)[own], (end - start)[own])
                yield pa.RecordBatch.from_arrays(
                    [*(column(batch, k).take(pa.array(own)) for k in KEY),
                     *(pa.array(v) for v in (common.view(np.int64), whole.view(np.int64), (base + start)[own], (base + end)[own], at[own], low[own], high[own])),
                     pa.array([contents[i][start[i]:end[i]] for i in own], pa.binary())],
                    names=[f.split()[0] for f in CONTENT.split(", ")])

    return saved(rows.select(*KEY, "start", "at", "low", "high", "content").mapInArrow(run, CONTENT), "suffixes")


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """The sorted byte ranges ``spans`` of each text that are repeated elsewhere.

    ``texts`` holds ``text`` and the columns of :data:`KEY`, which also identify
    the texts of the result.
    """
    ship_package(texts.sparkSession)
    long_enough = texts.where(F.octet_length("text") >= length)
    digits = _digits(long_enough, length)
    spans, rows = _sorted(digits)
    spans = spans.unionByName(digits.where("digit is null").select(*KEY, "start", "end"))
    wanted = rows.groupBy(*KEY).agg(F.collect_list(F.struct("digit", "whole", "start", "end", "at", "n")).alias("rows"))
    # the bytes that the windows of a row cover
    rows = (long_enough.join(wanted, list(KEY)).select(*KEY, F.encode("text", "utf-8").alias("data"), F.explode("rows").alias("r"))
            .selectExpr(*KEY, "r.*", "0L as low", f"{length - DIGIT}L as high",
                        "substring(data, cast(r.start as int) + 1, cast(r.end - r.start as int)) as content").dropDuplicates(["digit", "whole"]))
    rows = saved(rows, "contents")
    while True:
        spans = spans.unionByName(_finish(rows.where(F.col("n") <= GROUP), length))
        large = rows.where(F.col("n") > GROUP)
        if large.isEmpty():
            break
        settled, rows = _sorted(_split(large, length))
        spans = spans.unionByName(settled)
    return saved(spans.groupBy(*KEY).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "spans")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every byte removed from ``text`` that a repeated window covers.

    A window is any ``length`` bytes of a text's UTF-8 form that also start
    anywhere else, in the same text or another; all are judged on the input.
    Adds ``n_bytes`` and ``n_removed``, ``n_spans`` (maximal removed stretches)
    and ``kept_bytes``, what is left; ``text`` is the same with characters that
    lost a part of their bytes left out.  A null text stays null and has no
    bytes.  Other columns and repeated rows stay; of columns named like those
    that this adds, the new ones stay.
    """
    added = ("n_bytes", "n_removed", "n_spans", "kept_bytes")
    rows, unboxed = boxed(docs, added)
    keyed = rows.withColumns({"text_key": F.xxhash64("text"), "text_size": F.octet_length("text").cast("long")})
    spans = repeated_spans(keyed.select(*KEY, "text"), length)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text, own in zip(column(batch, "text").to_pylist(), column(batch, "spans").to_pylist()):
            data, kept, at, removed = (text or "").encode(), [], 0, 0
            start = None
            for s in own or []:
                if start is None or s["start"] > at:  # a stretch begins; touching ones are one
                    kept.append(data[at:s["start"]])
                    removed, start = removed + 1, s["start"]
                at = max(at, s["end"])
            kept.append(data[at:])
            left = b"".join(kept)
            out.append((text if not own else left.decode("utf-8", "ignore"), len(data), len(data) - len(left), removed, left))
        columns = list(zip(*out)) or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([column(batch, "row"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                          names=["row", "text", *added])

    joined = keyed.join(spans, list(KEY), "left").select("row", "text", "spans")
    kind = joined.schema["row"].dataType.simpleString()
    done = map_texts(joined, cut, f"row {kind}, text string, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    return unboxed(done, *added)
