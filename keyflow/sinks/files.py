"""Parquet outputs.

Every output is written by one Spark job whose commit makes it visible as a
whole.  Several logical outputs that must appear together are written as one
table partitioned by an ``output`` column, so they share that single commit.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` in one job and return the path.

    An existing table at ``path`` is an error: outputs go to new folders and
    nothing a caller points at is replaced.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table written by :func:`write_table` or by a stream.

    The schema is given, not inferred from the files, so an output that got
    no rows reads as an empty table; a missing folder still is an error.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stored(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` with :func:`write_table` and continue from the written table."""
    return read_table(df.sparkSession, write_table(df, path, partition_by), df.schema)


def through(df: DataFrame, path: str, partitions: int | None = None,
            key: str | None = None) -> DataFrame:
    """Save an intermediate result and continue from the saved copy.

    Cuts the lineage (later stages, and their retries after a lost
    executor, read the written files instead of recomputing), and can
    change the partitioning on the way: ``partitions`` and ``key``
    hash-partition the rows before they are written.
    """
    if partitions is not None or key is not None:
        cols = [key] if key else []
        df = df.repartition(partitions, *cols) if partitions else df.repartition(*cols)
    return stored(df, path)


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file at ``path``, wherever Spark can write; fails if it exists.

    The text is written under another name first, so nobody ever reads a part of it.
    """
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    draft = hadoop.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    files = target.getFileSystem(sc._jsc.hadoopConfiguration())
    out = files.create(draft, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    context = hadoop.FileContext.getFileContext(files.makeQualified(target).toUri(), sc._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), files.makeQualified(target), sc._gateway.new_array(sc._jvm.org.apache.hadoop.fs.Options.Rename, 0))


def read_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    sc = spark.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    source = files.open(target)
    try:
        return sc._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
