"""Hashed byte trigrams of whole texts, and linear scores over them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import map_texts, texts

BUCKETS = 4096

#: Lower-cases A-Z and turns every other ASCII character into a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


class TextGrams:
    """The trigram buckets of a batch of texts, laid out one text after the other."""

    def __init__(self, batch: list[str], table: bytes | None = None):
        parts = [t.encode() for t in batch]
        data = b" " + b"  ".join(parts) + b"   "
        codes = np.frombuffer(data.translate(table) if table else data, np.uint8).astype(np.uint32)
        mixed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D).astype(np.uint32)
        self.buckets = ((mixed ^ (mixed >> 15)) * np.uint32(0x27D4EB2F) >> 20).astype(np.intp)  # 12 bits
        self.lengths = np.array([len(p) for p in parts])
        self.starts = np.cumsum(np.r_[0, self.lengths + 2])[:-1]

    def shares(self) -> np.ndarray:
        """Per text, the share of its trigrams in each bucket."""
        out = np.zeros((len(self.lengths), BUCKETS), np.float32)
        for i, (start, n) in enumerate(zip(self.starts, self.lengths)):
            if n:
                out[i] = np.bincount(self.buckets[start:start + n], minlength=BUCKETS) / n
        return out

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Per text and column of ``weights``, the mean weight of the text's trigrams."""
        out = np.zeros((len(self.lengths), weights.shape[1]))
        bounds = np.c_[self.starts, self.starts + self.lengths].ravel()
        for k in range(weights.shape[1]):
            found = np.append(weights[:, k][self.buckets], 0.0)
            out[:, k] = np.add.reduceat(found, bounds)[::2]
        return np.where(self.lengths[:, None] > 0, out / np.maximum(self.lengths, 1)[:, None], 0.0)


def collect_shares(df: DataFrame, target: str, most: int, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Trigram shares and the ``target`` values of a sample ``df``, on Spark's driver.

    A sample has about ``most`` rows.  What exceeds that by more than a quarter
    is left out, whatever the sample, to protect the memory.
    """

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [s.tobytes() for s in TextGrams(texts(batch), table).shares()]
        return pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], names=["y", "x"])

    kind = df.schema[target].dataType.simpleString()
    got = map_texts(df.select("text", target), rows, f"y {kind}, x binary")
    got = got.orderBy(F.xxhash64("x"), "y").limit(most + most // 4).toPandas()
    got = got.iloc[got["x"].map(bytes).argsort()]  # the same order however the rows arrive
    x = np.frombuffer(b"".join(map(bytes, got["x"])), np.float32).reshape(-1, BUCKETS)
    return x, got["y"].to_numpy()
