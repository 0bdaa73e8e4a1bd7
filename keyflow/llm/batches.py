"""Running Python over texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import run_folder, ship_package
from keyflow.sinks.files import write_table

#: Bytes of text handled at once inside a task.  Long texts form small
#: batches, so working memory does not follow the number of rows in a batch.
BATCH_BYTES = 2_000_000
#: Characters of the longest key that a :class:`Memo` keeps.
LONG = 64


def text_batches(batches: Iterable[pa.RecordBatch], text: str = "text",
                 size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so each holds about ``size`` bytes of text, one row at least."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        lengths = pc.fill_null(pc.binary_length(column), 0).to_pylist()
        start = held = 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(df: DataFrame, rows: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              text: str = "text") -> DataFrame:
    """Apply ``rows`` to batches of about :data:`BATCH_BYTES` of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text):
            yield rows(batch)

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def boxed(docs: DataFrame, without: Iterable[str] = ()) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``docs`` as ``row`` and ``text``, and a function that unpacks such rows again.

    The other columns travel inside ``row``, so what an operator adds beside it
    cannot clash with them.  The function restores the columns' order and
    appends those it is given; columns named in ``without`` are left out.
    """
    names = [c for c in docs.columns if c.lower() not in without]
    rest = [F.col(f"`{c}`") for c in names if c != "text"] or [F.lit(None).cast("int").alias("none")]

    def unboxed(df: DataFrame, *added: str) -> DataFrame:
        return df.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in names], *added)

    return docs.select(F.struct(*rest).alias("row"), "text"), unboxed


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The texts of a batch; a null text counts as empty."""
    return [x or "" for x in column(batch, name).to_pylist()]


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Later steps read the written files, so a lost executor never makes them
    recompute what came before.
    """
    path = write_table(df, f"{run_folder(df.sparkSession, job)}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Memo(dict):
    """Remembers the result of ``make`` for up to ``most`` keys, then starts afresh.

    Natural text repeats its words, so work done once per distinct word is
    small next to the text.  A key of over :data:`LONG` characters, such as a
    line of a language written without spaces, hardly comes again and is not
    kept, so the bound on the keys also bounds a task's memory.
    """

    def __init__(self, make: Callable, most: int = 400_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(key) > LONG:
            return value
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value
