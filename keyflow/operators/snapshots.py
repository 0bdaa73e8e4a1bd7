"""Stored snapshots of a table, so that any past state is read without replaying its whole log.

A snapshot holds the table as it stood at one position of the log, deletes left
out.  Each one is made from the one before it and the records in between.  A
reading of the table at any position then takes the last snapshot before it and
the records since, at most one interval of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.tables import table_snapshot
from keyflow.sinks.ledger import Kept, Ledger, Version

ROWS = "seq long, key string, value string"


class Snapshots:
    """Snapshots below the folder ``path`` of the table behind a log of ``seq, key, value``.

    Every snapshot is a version of a ledger, whose note ``seq`` is its log position.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ledger = Ledger(spark, path, {"rows": Kept(ROWS)})

    def _table(self, log: DataFrame, version: Version, until: int) -> DataFrame:
        """The table at log position ``until`` from a snapshot at or before it."""
        since = log.select("seq", "key", "value").where(F.col("seq") <= until)
        if version.number:
            since = since.where(F.col("seq") > version.notes["seq"]).unionByName(self.ledger.read("rows", version))
        return table_snapshot(since)

    def extend(self, log: DataFrame, every: int) -> int:
        """Add the snapshots that are due: one whenever the log has grown by ``every`` positions.

        Returns how many there are.  It can be stopped and run again at any time;
        records that arrive behind the last snapshot are not taken up.
        """
        if every < 1:
            raise ValueError("the interval between snapshots has to be positive")
        ends = log.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).first()
        version = self.ledger.last()
        at = version.notes["seq"] if version.number else (ends["first"] or 0) - 1
        while ends["last"] is not None and at + every <= ends["last"]:
            at += every
            self.ledger.commit(version.number + 1, {"rows": self._table(log, version, at)}, replaced=["rows"], seq=at)
            version = self.ledger.at(version.number + 1)
        return version.number

    def before(self, seq: int) -> Version:
        """The last snapshot at or before a log position; version 0, without rows, if there is none."""
        low, high = Version(), self.ledger.last()
        if high.number and high.notes["seq"] <= seq:
            return high
        while high.number - low.number > 1:
            middle = self.ledger.at((low.number + high.number) // 2)
            low, high = (middle, high) if middle.notes["seq"] <= seq else (low, middle)
        return low

    def as_of(self, log: DataFrame, seq: int) -> DataFrame:
        """The table right after the record at log position ``seq``: ``seq, key, value``.

        The bounds on ``seq`` reach the log's scan, so of a log landed in order only
        the files since the snapshot are read.
        """
        return self._table(log, self.before(seq), seq)
