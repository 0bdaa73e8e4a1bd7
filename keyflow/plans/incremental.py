"""A stored table of additive totals, kept up to date by merging a log in slices.

The table remembers up to which log position it has merged, so a slice is
whatever lies between that position and the next end: running a merge again
adds nothing, and a log that has grown is merged from where the last run
stopped.  Each merge writes its totals to a new folder and then commits by
creating the next version's file in a ledger.  Creating fails where the file
exists, so of two merges at once one raises, and a merge that failed half-way
stays invisible.  Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sinks.files import create_file, stored

LEDGER = "version long, up_to long, folder string"


class IncrementalTable:
    """Totals of ``measure`` per ``key`` over a log, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, key: str, measure: str):
        self.spark, self.root, self.key, self.measure = spark, root.rstrip("/"), key, measure

    def _latest(self) -> tuple[int, int | None, str | None]:
        """The last version, the log position it reaches and its folder."""
        try:
            row = self.spark.read.schema(LEDGER).json(f"{self.root}/ledger").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            row = None
        return tuple(row) if row else (0, None, None)

    @property
    def merged_up_to(self) -> int | None:
        """The highest log position merged so far."""
        return self._latest()[1]

    def read(self) -> DataFrame:
        schema = f"{self.key} string, {self.measure} long"
        folder = self._latest()[2]
        return self.spark.read.schema(schema).parquet(folder) if folder else self.spark.createDataFrame([], schema)

    def merge(self, log: DataFrame, end: int, totals: Callable[[DataFrame], DataFrame], seq: str = "seq") -> bool:
        """Add the ``totals`` (one row per key) of the records up to ``end`` not merged yet.

        Returns whether there was anything left to merge up to ``end``.
        """
        version, start, _ = self._latest()
        if start is not None and end <= start:
            return False
        part = log.where(F.col(seq) <= end)
        delta = totals(part if start is None else part.where(F.col(seq) > start))
        k, m = self.key, self.measure
        both = self.read().unionByName(delta.select(k, F.col(m).cast("long").alias(m)))
        folder = f"{self.root}/v{version + 1:08d}-{uuid.uuid4().hex}"
        stored(both.groupBy(k).agg(F.sum(m).alias(m)), folder)
        create_file(self.spark, f"{self.root}/ledger/{version + 1:08d}.json",
                    json.dumps({"version": version + 1, "up_to": end, "folder": folder}))
        return True
