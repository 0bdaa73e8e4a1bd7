"""Tables that grow commit by commit and change together.

Every commit writes new folders, then creates one small file, the next version
of the ledger, which names all folders that the tables consist of.  Before that
file exists nobody sees the new folders; from then on everybody sees all of
them.  An attempt that failed half-way leaves nothing but unused folders, and a
commit that was made already is not made again, so jobs can be restarted at any
moment.

Folders are merged in tiers: as soon as a table has :data:`FAN` folders of one
tier, the same commit turns them into one of the next.  So a table consists of a
number of folders that grows with the logarithm of its commits, and each row is
rewritten once per tier.  Old folders stay until a retention policy on the
storage removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyflow.sinks.files import create_file, read_file, write_table

#: Folders of one tier that are merged into one of the next.
FAN = 8


@dataclass(frozen=True)
class Kept:
    """A table of a ledger: its columns, and what becomes of the rows of merged folders.

    ``fold`` has to give the same in the end however often and in whatever groups
    it is applied, as sums per key do; without it, all rows are kept.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class Version:
    """A state of the ledger: each table's folders with their tiers, and notes of the last commit."""

    number: int = 0
    folders: Mapping[str, list[tuple[int, str]]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)


class Ledger:
    """The tables ``kept`` below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str, kept: Mapping[str, Kept]):
        self.spark, self.root, self.kept = spark, root.rstrip("/"), dict(kept)

    def _file(self, number: int) -> str:
        return f"{self.root}/ledger/{number:012d}.json"

    def at(self, number: int) -> Version | None:
        """The version with this number, if it has been committed."""
        text = read_file(self.spark, self._file(number)) if number else None
        if text is None:
            return None if number else Version()
        found = json.loads(text)
        return Version(number, {k: [tuple(f) for f in v] for k, v in found["folders"].items()}, found["notes"])

    def last(self) -> Version:
        """The latest version.  Versions have no gaps, so a search by doubling finds it in a few steps."""
        low, step = Version(), 1
        while found := self.at(low.number + step):
            low, step = found, 2 * step
        while step > 1:
            step //= 2
            low = self.at(low.number + step) or low
        return low

    def read(self, table: str, version: Version | None = None) -> DataFrame:
        """The rows of ``table`` in a version, by default the latest one; none before the first commit."""
        return self._rows(table, [f for _, f in (version or self.last()).folders.get(table, [])])

    def _rows(self, table: str, folders: list[str]) -> DataFrame:
        schema = T.StructType.fromDDL(self.kept[table].schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(f) for f in folders]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.select(*schema.names)

    def _written(self, table: str, rows: DataFrame) -> str:
        names = T.StructType.fromDDL(self.kept[table].schema).names
        return write_table(rows.select(*names), f"{self.root}/{table}/{uuid.uuid4().hex}", self.kept[table].partition_by)

    def write(self, table: str, rows: DataFrame) -> tuple[str, DataFrame]:
        """Write rows that the next commit may take over by their folder, and read them back."""
        folder = self._written(table, rows)
        return folder, self._rows(table, [folder])

    def commit(self, number: int, rows: Mapping[str, DataFrame | str], replaced: Collection[str] = (), **notes: object) -> bool:
        """Add ``rows`` (or folders from :meth:`write`) to the tables as version ``number``.

        Tables named in ``replaced`` consist of nothing else from then on.  Returns
        False, and changes nothing, if that version exists already.  Of two commits
        of one version at once, one raises.
        """
        if self.at(number):
            return False
        before = self.at(number - 1)
        if before is None:
            raise ValueError(f"version {number} does not follow the last one in {self.root}")
        folders = {k: list(v) for k, v in before.folders.items()}
        for table, new in rows.items():
            own = folders[table] = [] if table in replaced else folders.get(table, [])
            own.append((0, new if isinstance(new, str) else self._written(table, new)))
            while len(own) >= FAN and own[-FAN][0] == own[-1][0]:
                merged = self._rows(table, [f for _, f in own[-FAN:]])
                fold = self.kept[table].fold
                own[-FAN:] = [(own[-1][0] + 1, self._written(table, fold(merged) if fold else merged))]
        create_file(self.spark, self._file(number), json.dumps({"folders": folders, "notes": notes}))
        return True
