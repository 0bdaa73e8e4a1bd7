"""Topic logs landed as Parquet: one row per appended record.

Every topic shares one schema (``seq, msg_id, ts, key, value``).  The schema
is given explicitly, never inferred, so a batch replay and a stream read the
same columns with the same types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("msg_id", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])

WIRE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("topic", T.StringType(), False),
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("log_offset", T.LongType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

TOPIC_FORMAT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("key_format", T.StringType(), False),
    T.StructField("value_format", T.StringType(), False),
    T.StructField("cleanup_policy", T.StringType(), False),
    T.StructField("delete_retention_ms", T.LongType(), False),
    T.StructField("partitions", T.IntegerType(), False),
])


def table_glob(name: str) -> str:
    """File-name pattern of table ``name``: ``name.parquet`` or parts
    ``name-<anything>.parquet`` landed next to each other, each a file or a
    folder of files."""
    return f"{{{name}.parquet,{name}-*.parquet}}"


def table_path(tables_dir: str, name: str) -> str:
    """Location (a glob) of table ``name`` inside a folder of landed tables."""
    return f"{tables_dir.rstrip('/')}/{table_glob(name)}"


def read_topic(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType = TOPIC_SCHEMA) -> DataFrame:
    """Read a landed topic as a bounded DataFrame with an explicit schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_topic_stream(spark: SparkSession, folder: str, name: str | None = None,
                      schema: T.StructType = TOPIC_SCHEMA,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files as a stream.

    ``name`` restricts the stream to one table, found as :func:`read_topic`
    finds it.  New files appended to the folder are picked up by later
    micro-batches.
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder if name is None else table_path(folder, name))
