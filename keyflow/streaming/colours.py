"""The favourite-colour tally as a continuous job with retractions.

Stage 1 parses the vote stream, quarantines non-valid votes and appends the
re-keyed valid votes to an intermediate user-to-colour changelog folder.
Stage 2 reads that folder back as a stream and treats it as a table: it keeps
every user's current colour, and a batch moves the users it brings from their
old colours to their new ones.  Every count that a batch touches is published,
decrements to 0 included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.operators.tables import latest_per_key
from keyflow.plans.colours import parse_votes, user_colour_changelog
from keyflow.session import run_folder
from keyflow.sinks.ledger import Kept, Ledger
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runtime import run_to_end, start

TOPIC = "colour_votes"
CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
])


def stage_one(spark: SparkSession, source_dir: str, out: str,
              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Parse votes; append valid re-keyed votes to ``out/user_colours`` and
    the others to ``out/quarantine``."""
    votes = read_topic_stream(spark, source_dir, TOPIC, max_files_per_trigger=max_files_per_trigger)
    parsed = parse_votes(votes)
    q1 = start(user_colour_changelog(parsed), "user_colours", f"{out}/checkpoints/user_colours",
               sink=f"{out}/user_colours", available_now=available_now)
    q2 = start(parsed.where(F.col("status") != "valid"), "vote_rejects",
               f"{out}/checkpoints/quarantine", sink=f"{out}/quarantine", available_now=available_now)
    return q1, q2


def tally_tables(spark: SparkSession, out: str) -> Ledger:
    """``users``: every user's current colour, and the one before their last batch; ``counts``: users
    per colour after each batch that touched it."""
    return Ledger(spark, f"{out}/tally", {"users": Kept("seq long, key string, value string, was string", latest_per_key),
                                          "counts": Kept("batch_id long, colour string, count long", lambda rows: latest_per_key(rows, "colour", "batch_id"))})


def moved_users(votes: DataFrame, users: DataFrame) -> DataFrame:
    """``seq, key, value, was``: the users of a batch of ``votes`` with their new and their old colour.

    Only rows of ``users`` whose user voted are looked at, and a user's votes are
    reduced to the last one before they are shuffled.  Votes that are not newer
    than what is known of their user, such as replayed ones, change nothing.
    """
    known = users.join(votes.select("key").distinct(), "key", "left_semi").select("seq", "key", "value", F.lit(True).alias("known"))
    last = F.struct("seq", "value")
    each = votes.select("seq", "key", "value", F.lit(False).alias("known")).unionByName(known).groupBy("key").agg(
        F.max(last).alias("now"), F.max(F.when(F.col("known"), last)).alias("before"))
    return each.select("now.seq", "key", "now.value", F.col("before.value").alias("was"))


def changed_counts(votes: DataFrame, moved: DataFrame, counts: DataFrame) -> DataFrame:
    """``colour, count`` of every colour that the batch voted for or took a user from."""
    def change(colour: str, by: int, changed: bool = True) -> list[Column]:
        return [F.col(colour).alias("colour"), F.lit(by).cast("long").alias("count"), F.lit(changed).alias("changed")]

    changes = (moved.select(*change("value", 1)).unionByName(moved.select(*change("was", -1)))
               .unionByName(votes.select(*change("value", 0)))  # a colour that was left again within the batch
               .unionByName(counts.select("colour", "count", F.lit(False).alias("changed"))))
    return changes.where("colour is not null").groupBy("colour").agg(F.sum("count").alias("count"), F.bool_or("changed").alias("changed")).where("changed").drop("changed")


def stage_two(spark: SparkSession, out: str, available_now: bool = True):
    """Read the changelog folder as a table and publish colour counts.

    A batch is one commit of :func:`tally_tables`, so users and counts always agree.
    """
    def tally(votes: DataFrame, batch_id: int) -> None:
        tables = tally_tables(votes.sparkSession, out)
        if tables.at(batch_id + 1):
            return  # committed by an earlier attempt
        before = tables.at(batch_id)
        folder, moved = tables.write("users", moved_users(votes, tables.read("users", before)))
        counts = changed_counts(votes, moved, published_colour_counts(votes.sparkSession, out))
        tables.commit(batch_id + 1, {"users": folder, "counts": counts.withColumn("batch_id", F.lit(batch_id).cast("long"))})

    log = spark.readStream.schema(CHANGELOG_SCHEMA).parquet(f"{out}/user_colours")
    return start(log, "colour_counts", f"{out}/checkpoints/counts", batch_fn=tally, available_now=available_now)


def published_colour_counts(spark: SparkSession, out: str) -> DataFrame:
    """The current number of users per colour."""
    return latest_per_key(tally_tables(spark, out).read("counts"), "colour", "batch_id").select("colour", "count")


def favourite_colour_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run both stages to the end of the available input."""
    out = out_dir or run_folder(spark, "favourite_colour_stream")
    run_to_end(*stage_one(spark, tables_dir, out))
    run_to_end(stage_two(spark, out))
    return published_colour_counts(spark, out)
