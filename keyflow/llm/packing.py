"""Packing tokenized documents into fixed-length training sequences.

Bounded-space online packing: each task keeps a fixed number of open windows,
places every document's remainder where it leaves the least room, and emits
the fullest window when nothing fits.  What is still open when the input ends
is merged, first within the task and then across tasks.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import column, saved, text_batches, texts
from keyflow.session import ship_package

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, ids binary, open boolean")

#: Leftover windows that one task merges.  A task leaves one at most, so even
#: a very large input makes few of these groups.
MERGE_GROUP = 2_000


#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest run without white space, or of it, that is left to the merge table.
LONGEST = 10_000


def merge_ranks(path: str) -> dict[bytes, int] | None:
    """The bytes of every token of a byte-level ``tokenizers`` file with its id.

    None if merging by these ids would not be the same: when the file does
    anything besides, or its merges are in another order than its ids.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or before.get("use_regex") is False:
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    # Bytes that can't be printed are written as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(of.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special} if merged == sorted(merged) else None


class Tokenizer:
    """Token ids of texts as a ``tokenizers`` file defines them.

    Texts go through the file's merge table where it has a plain one, which is
    several times faster and gives the same ids.  Texts holding a special token's
    string, a very long run of one kind, or control characters on which definitions
    of white space differ, are left to the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        import tiktoken
        import tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = tokenizers.Tokenizer.from_file(path)
        special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.apart = [*"\x1c\x1d\x1e\x1f\x85", *special]
        self.long = re.compile(r"\S{%d}|\s{%d}" % (LONGEST, LONGEST))
        ranks = merge_ranks(path)
        self.merges = ranks and tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        if not self.merges or any(x in text for x in self.apart) or (len(text) >= LONGEST and self.long.search(text)):
            return self.model.encode(text, add_special_tokens=False).ids
        return self.merges.encode_ordinary(text)

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [np.array(self._ids(text), "<u4").tobytes() for text in batch]


@lru_cache(maxsize=1)
def tokenizer_at(path: str) -> Tokenizer:
    """The tokenizer of ``path``, kept while a worker lives."""
    return Tokenizer(path)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * at]),
                self._replace(start=self.start + at, ids=self.ids[4 * at:]))


class Windows:
    """The open windows of one task."""

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.open: list[tuple[int, list[Piece]]] = []  # (tokens held, pieces)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place ``piece``; yields the windows that this completes."""
        while len(piece.ids) // 4 >= self.length:
            whole, piece = piece.cut(self.length)
            yield [whole]
        size = len(piece.ids) // 4
        while size:
            held, at = max(((h, i) for i, (h, _) in enumerate(self.open)
                            if h + size <= self.length), default=(0, -1))
            if at < 0 and len(self.open) < self.most:
                self.open.append((size, [piece]))
                return
            if at < 0:  # nothing fits: the fullest takes what it can and goes out
                held, at = max((h, i) for i, (h, _) in enumerate(self.open))
                head, piece = piece.cut(self.length - held)
                yield self.open.pop(at)[1] + [head]
                size = len(piece.ids) // 4
                continue
            pieces = self.open[at][1] + [piece]
            self.open[at] = (held + size, pieces)
            if held + size == self.length:
                yield self.open.pop(at)[1]
            return

    def rest(self) -> Iterator[list[Piece]]:
        """Merge the open windows: pieces of the emptiest fill up the fullest."""
        left = sorted(self.open, key=lambda w: w[0])
        self.open, self.most = left[-1:], 1
        for _, pieces in left[-2::-1]:
            for piece in pieces:
                yield from self.add(piece)
        yield from (pieces for _, pieces in self.open)


def _rows(windows: list[tuple[int, list[Piece]]], length: int, keep_ids: bool) -> pa.RecordBatch:
    import zlib

    out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                            "sequence_id", "offset", "ids", "open")}
    for sequence, pieces in windows:
        offset, held = 0, sum(len(p.ids) for p in pieces) // 4
        for p in pieces:
            n = len(p.ids) // 4
            for k, v in zip(out, (p.doc_id, p.start, n, zlib.crc32(p.ids), p.doc_tokens, sequence,
                                  offset, p.ids if keep_ids else None, held < length)):
                out[k].append(v)
            offset += n
    kinds = {"ids": pa.binary(), "open": pa.bool_()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()],
                                      names=list(out))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 1024, end_id: int = 0,
                   open_windows: int = 32, keep_ids: bool = True) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into sequences of ``length``.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` follows each
    document.  Returns one row per piece of a document: ``doc_id, start,
    length, ids_crc32, doc_tokens, sequence_id, offset, ids`` with the ids as
    little-endian unsigned 32-bit integers (null unless ``keep_ids``).  Pieces
    of a sequence follow each other from offset 0.  A null or empty text is a
    document of the end id alone; repeated and null ``doc_id`` values pack like
    any other; other columns are ignored; no rows give no rows.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = tokenizer_at(tokenizer), Windows(length, open_windows)
        sequence = TaskContext.get().partitionId() << 32
        for batch in text_batches(batches):
            full = []
            for doc_id, ids in zip(column(batch, "doc_id").to_pylist(), encoder.encode(texts(batch))):
                ids += end
                for pieces in windows.add(Piece(doc_id, 0, ids, len(ids) // 4)):
                    full.append((sequence, pieces))
                    sequence += 1
            yield _rows(full, length, keep_ids)
        yield _rows([(sequence + i, pieces) for i, pieces in enumerate(windows.rest())], length, keep_ids)

    ship_package(docs.sparkSession)
    packed = saved(docs.select("doc_id", "text").mapInArrow(pack, PIECES), "packing")
    return packed.where("not open").unionByName(_merge_leftovers(packed, length)).drop("open")


def _merge_leftovers(packed: DataFrame, length: int) -> DataFrame:
    """Join the partly filled windows of all tasks, whole, best fit first."""
    left = packed.where("open").groupBy("sequence_id").agg(F.sum("length").alias("held"))
    groups = packed.where("open").select("sequence_id").distinct().count() // MERGE_GROUP + 1

    def merge(_, rows):
        windows: list[list[int]] = []
        target, before = [], []
        rows = rows.sort_values(["held", "sequence_id"], ascending=[False, True])
        for sequence, held in zip(rows["sequence_id"], rows["held"]):
            fits = [(w[1], i) for i, w in enumerate(windows) if w[1] + held <= length]
            if not fits:
                windows.append([sequence, 0])
                fits = [(0, len(windows) - 1)]
            into = windows[max(fits)[1]]
            target.append(into[0])
            before.append(into[1])
            into[1] += held
        return rows[["sequence_id"]].assign(target=target, before=before)

    moves = (left.withColumn("part", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))
             .groupBy("part").applyInPandas(merge, "sequence_id long, target long, before long"))
    return (packed.where("open").join(moves, "sequence_id")
            .withColumns({"sequence_id": F.col("target"), "offset": F.col("offset") + F.col("before")})
            .drop("target", "before"))
