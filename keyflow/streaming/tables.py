"""A changelog stream maintained as a table.

The table is the latest record per key; the streaming aggregate keeps it in
checkpointed state and each micro-batch publishes the keys it changed,
deletes included (as a null value), so a consumer can follow the table
without replaying the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.colours import parse_votes, user_colour_changelog
from keyflow.session import run_folder
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runtime import UpdatedTable, run_to_end, start


def table_updates(changelog: DataFrame, key: str = "key", value: str = "value",
                  seq: str = "seq") -> DataFrame:
    """Latest ``(seq, value)`` per key of a changelog stream (update mode).

    A record older than the key's current one (by ``seq``) changes nothing,
    so late arrivals cannot roll a key back.
    """
    last = changelog.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(seq).alias("seq"), F.col(value).alias("value"))).alias("__last"))
    return last.select(F.col("__last.seq").alias("seq"), key, F.col("__last.value").alias("value"))


def _published(spark: SparkSession, out: str) -> UpdatedTable:
    return UpdatedTable(spark, f"{out}/table", ["key"], "key string, seq long, value string")


def table_query(spark: SparkSession, source_dir: str, topic: str, out: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Publish every changed key of ``topic`` to ``out/table``."""
    log = read_topic_stream(spark, source_dir, topic, max_files_per_trigger=max_files_per_trigger)
    return start(table_updates(log.select("seq", "key", "value")), f"table_{topic}",
                 f"{out}/checkpoints/table", mode="update", batch_fn=_published(spark, out).publish,
                 available_now=available_now)


def published_table(spark: SparkSession, out: str) -> DataFrame:
    """The current table from the published updates: deletes dropped."""
    return _published(spark, out).read().where(F.col("value").isNotNull()).select("seq", "key", "value")


def user_table_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the user table from the ``user_profiles`` stream and read it."""
    out = out_dir or run_folder(spark, "user_table_stream")
    run_to_end(table_query(spark, tables_dir, "user_profiles", out))
    return published_table(spark, out)


def _joined(spark: SparkSession, out: str) -> UpdatedTable:
    return UpdatedTable(spark, f"{out}/joined", ["user"], "user string, profile string, colour string")


def joined_table_query(spark: SparkSession, source_dir: str, out: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Publish every changed row of the user and favourite-colour tables' join.

    Both changelogs meet in one aggregate that keeps each side's last record
    by position, so it does not matter which stream runs ahead.  A user who is
    in neither table any more is published with nulls: a delete.
    """
    record, none = F.struct("seq", "value"), F.lit(None).cast("struct<seq:bigint,value:string>")
    profiles = read_topic_stream(spark, source_dir, "user_profiles", max_files_per_trigger=max_files_per_trigger).where("key is not null")
    votes = user_colour_changelog(parse_votes(read_topic_stream(spark, source_dir, "colour_votes", max_files_per_trigger=max_files_per_trigger)))
    changes = profiles.select(F.col("key").alias("user"), record.alias("profile"), none.alias("colour")).unionByName(
        votes.select(F.col("key").alias("user"), none.alias("profile"), record.alias("colour")))
    rows = changes.groupBy("user").agg(F.max("profile").alias("profile"), F.max("colour").alias("colour")).select(
        "user", F.col("profile.value").alias("profile"), F.col("colour.value").alias("colour"))
    return start(rows, "profile_colour_join", f"{out}/checkpoints/join", mode="update", batch_fn=_joined(spark, out).publish, available_now=available_now)


def profile_colour_join_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the join of the two tables up to date from both streams and read it."""
    out = out_dir or run_folder(spark, "profile_colour_join_stream")
    run_to_end(joined_table_query(spark, tables_dir, out))
    return _joined(spark, out).read().where("profile is not null or colour is not null")
