"""Append-only archive of the purchase stream, partitioned by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.session import run_folder
from keyflow.sinks.files import read_table
from keyflow.sinks.ledger import Kept, Ledger
from keyflow.sources.topics import TOPIC_SCHEMA, read_topic, read_topic_stream
from keyflow.streaming.runtime import run_to_end, start

TOPIC = "purchases"


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def archive_query(spark: SparkSession, source_dir: str, out: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append every purchase record to ``out/archive/day=<date>/``.

    The file sink lists committed files in its own log, so a restart after
    a failure neither drops nor repeats a record.
    """
    src = read_topic_stream(spark, source_dir, TOPIC, max_files_per_trigger=max_files_per_trigger)
    rows = src.withColumn("day", utc_day(F.col("ts")))
    return start(rows, "purchases_archive", f"{out}/checkpoints/archive",
                 sink=f"{out}/archive", partition_by=["day"], available_now=available_now)


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    return read_table(spark, f"{out}/archive", T.StructType([*TOPIC_SCHEMA, T.StructField("day", T.DateType())]))


def purchases_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the archive job to the end of the available input and read the folder."""
    out = out_dir or run_folder(spark, "purchases_archive")
    run_to_end(archive_query(spark, tables_dir, out))
    return read_archive(spark, out)


def purchases_archive_erasure(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The purchase archive without what users had bought before they were deleted.

    The archive is rewritten next to the old one, and one entry in a ledger moves
    readers to it, so a job that fails midway leaves the archive whole.  Run again
    with the same ``out_dir`` it erases anew, with what has been archived and
    deleted since.
    """
    out = out_dir or run_folder(spark, "purchases_archive_erasure")
    kept = purchases_archive(spark, tables_dir, out)
    deletes = (read_topic(spark, tables_dir, "user_profiles").where("key is not null and value is null")
               .groupBy("key").agg(F.max("seq").alias("deleted")))
    left = kept.join(deletes, "key", "left").where("deleted is null or seq > deleted").select(*kept.columns)
    tables = Ledger(spark, f"{out}/erased", {"archive": Kept("seq long, msg_id long, ts timestamp, key string, value string, day date", partition_by=("day",))})
    tables.commit(tables.last().number + 1, {"archive": left}, replaced=["archive"])
    return tables.read("archive")


PURCHASES_ARCHIVE_SQL = """
SELECT seq, msg_id, ts, key, value, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM purchases
"""

PURCHASES_ARCHIVE_ERASURE_SQL = PURCHASES_ARCHIVE_SQL + """
p WHERE NOT EXISTS (SELECT 1 FROM user_profiles u WHERE u.key = p.key AND u.value IS NULL AND u.seq > p.seq)
"""
