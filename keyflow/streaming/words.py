"""Word count as a continuous job over the ``text_lines`` stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.dedupe import one_record_per_seq
from keyflow.plans.words import count_words
from keyflow.session import run_folder
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runtime import UpdatedTable, run_to_end, start

TOPIC = "text_lines"


def _published(spark: SparkSession, out: str) -> UpdatedTable:
    return UpdatedTable(spark, f"{out}/counts", ["word"], "word string, count long")


def word_count_queries(spark: SparkSession, source_dir: str, out: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the two queries of the job and return them.

    * ``counts``: landed copies are dropped by ``seq`` (state per record),
      running totals per word live in the aggregation state, and each batch
      publishes the words it changed to ``out/counts``.
    * ``quarantine``: null-value records appended to ``out/quarantine``.
    """
    lines = read_topic_stream(spark, source_dir, TOPIC, max_files_per_trigger=max_files_per_trigger)
    records = one_record_per_seq(lines.where(F.col("value").isNotNull()).select("seq", "value"))
    counts = count_words(records)
    q1 = start(counts, "word_count", f"{out}/checkpoints/counts", mode="update",
               batch_fn=_published(spark, out).publish, available_now=available_now)
    rejects = (one_record_per_seq(lines.where(F.col("value").isNull()).select("seq"))
               .withColumn("reason", F.lit("null_value")))
    q2 = start(rejects, "word_rejects", f"{out}/checkpoints/quarantine",
               sink=f"{out}/quarantine", available_now=available_now)
    return q1, q2


def published_counts(spark: SparkSession, out: str) -> DataFrame:
    """The output table: every word's latest published count."""
    return _published(spark, out).read()


def word_count_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the streaming word count to the end of the available input."""
    out = out_dir or run_folder(spark, "word_count_stream")
    run_to_end(*word_count_queries(spark, tables_dir, out))
    return published_counts(spark, out)
