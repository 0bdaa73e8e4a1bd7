"""Word count over the ``text_lines`` topic, its update history, exports and
the record-level text operators (upper-casing, tokenizing, re-keying).

Rows sharing a ``seq`` are copies of one landed record and count once; a
record with a null value is quarantined.  A line's words are its
lower-cased text split on single spaces (see
:func:`keyflow.functions.text.split_on_space`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import long_bytes, utf8_bytes
from keyflow.functions.text import first_char, split_on_space, split_on_whitespace
from keyflow.operators.dedupe import one_record_per_seq
from keyflow.operators.records import flat_map_values
from keyflow.operators.scan import Running, running_aggregate, seq_buckets
from keyflow.plans.incremental import IncrementalTable
from keyflow.plans.sql_text import sql_lower, sql_split_space, sql_upper
from keyflow.session import run_folder
from keyflow.sinks.files import stored, write_table
from keyflow.sources.topics import read_topic

TOPIC = "text_lines"


def line_records(lines: DataFrame, cols: tuple[str, ...] = ("seq", "value")) -> DataFrame:
    """One row per landed record, projected to ``cols`` before the dedupe shuffle."""
    return one_record_per_seq(lines.select(*cols))


def accepted_lines(lines: DataFrame, cols: tuple[str, ...] = ("seq", "value")) -> DataFrame:
    """Records with a value; the null filter runs before the dedupe shuffle."""
    return line_records(lines.where(F.col("value").isNotNull()), cols)


def null_value_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows for records whose value is null."""
    return (lines.where(F.col("value").isNull()).select("seq").distinct()
            .withColumn("reason", F.lit("null_value")))


def word_tokens(records: DataFrame) -> DataFrame:
    """``(seq, pos, word)`` for every token of every accepted record."""
    lowered = records.select("seq", F.lower("value").alias("line"))
    return flat_map_values(lowered, split_on_space(F.col("line")), out="word").drop("line")


def count_words(records: DataFrame) -> DataFrame:
    """Total occurrences per word; partial counts are combined map-side."""
    return word_tokens(records).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


def text_lines_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean record table: one row per record with a value, unchanged.

    Null-value records go to ``quarantine`` with reason ``null_value``.
    """
    out = _out(spark, out_dir, "text_lines_ingest")
    lines = read_topic(spark, tables_dir, TOPIC)
    write_table(null_value_rejects(lines), f"{out}/quarantine")
    records = accepted_lines(lines, ("seq", "msg_id", "ts", "key", "value"))
    return stored(records, f"{out}/records")


TEXT_LINES_INGEST_SQL = """
SELECT DISTINCT seq, msg_id, ts, key, value FROM text_lines WHERE value IS NOT NULL
"""


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final word totals, written to ``counts``; null-value records quarantined."""
    out = _out(spark, out_dir, "word_count")
    lines = read_topic(spark, tables_dir, TOPIC)
    write_table(null_value_rejects(lines), f"{out}/quarantine")
    return stored(count_words(accepted_lines(lines)), f"{out}/counts")


_TOKENS_SQL = f"""
WITH rec AS (SELECT DISTINCT seq, value FROM text_lines WHERE value IS NOT NULL),
low AS (SELECT seq, {sql_lower('value')} AS v FROM rec),
arr AS (SELECT seq, {sql_split_space('v')} AS toks FROM low),
tok AS (SELECT seq, unnest(range(len(toks))) AS pos, unnest(toks) AS word FROM arr)
"""

WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT word, count(*) AS count FROM tok GROUP BY word
"""


def word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published history: each word's running count after each occurrence.

    Ordered by ``(seq, pos)``; computed per ``(word, seq bucket)`` so very
    frequent words are spread over many tasks.
    """
    lines = read_topic(spark, tables_dir, TOPIC)
    buckets = seq_buckets(lines)
    # Lines are deduplicated before tokenizing: that shuffle moves each line
    # once, while the scan's exchange and its map-side per-bucket totals then
    # carry each token once.
    tokens = word_tokens(accepted_lines(lines)).withColumn("pos", F.col("pos").cast("int"))
    hist = running_aggregate(tokens, ["word"], ["seq", "pos"],
                             [Running("count", "sum", F.lit(1).cast("long"))], buckets)
    return hist.select("seq", "pos", "word", "count")


WORD_COUNT_UPDATES_SQL = _TOKENS_SQL + """
SELECT seq, pos::INTEGER AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tok
"""


def encode_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals as topic bytes: UTF-8 word key, 8-byte big-endian count value."""
    out = _out(spark, out_dir, "encode_word_counts")
    counts = count_words(accepted_lines(read_topic(spark, tables_dir, TOPIC)))
    encoded = counts.select(utf8_bytes(F.col("word")).alias("key"),
                            long_bytes(F.col("count")).alias("value"))
    return stored(encoded, f"{out}/records")


ENCODE_WORD_COUNTS_SQL = WORD_COUNT_SQL.replace(
    "SELECT word, count(*) AS count FROM tok GROUP BY word",
    "SELECT encode(word) AS key, from_hex(lpad(to_hex(count(*)::BIGINT), 16, '0')) AS value "
    "FROM tok GROUP BY word")


def upper_case_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its value upper-cased (full Unicode mapping), key kept."""
    recs = line_records(read_topic(spark, tables_dir, TOPIC), ("seq", "key", "value"))
    return recs.select("seq", "key", F.upper("value").alias("value"))


UPPER_CASE_LINES_SQL = f"""
SELECT DISTINCT seq, key, {sql_upper('value')} AS value FROM text_lines
"""


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per white-space separated token, keeping the record key."""
    recs = accepted_lines(read_topic(spark, tables_dir, TOPIC), ("seq", "key", "value"))
    toks = flat_map_values(recs, split_on_whitespace(F.col("value")), out="token")
    return toks.select("seq", F.col("pos").cast("int").alias("pos"), "key", "token")


LINE_TOKENS_SQL = r"""
WITH rec AS (SELECT DISTINCT seq, key, value FROM text_lines WHERE value IS NOT NULL),
tr AS (SELECT seq, key, value, regexp_replace(value, '[ \t\n\x0B\f\r]+$', '') AS t FROM rec),
arr AS (SELECT seq, key, CASE WHEN length(value) > 0 AND t = '' THEN []::VARCHAR[]
               ELSE regexp_split_to_array(t, '[ \t\n\x0B\f\r]+') END AS toks FROM tr)
SELECT seq, unnest(range(len(toks)))::INTEGER AS pos, key, unnest(toks) AS token FROM arr
"""


def word_key_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per word, keyed by the word, carrying the line's key as value."""
    recs = accepted_lines(read_topic(spark, tables_dir, TOPIC), ("seq", "key", "value"))
    lowered = recs.select("seq", F.col("key").alias("line_key"), F.lower("value").alias("line"))
    toks = flat_map_values(lowered, split_on_space(F.col("line")), out="word")
    return toks.select("seq", F.col("pos").cast("int").alias("pos"), F.col("word").alias("key"),
                       F.col("line_key").alias("value"))


WORD_KEY_PAIRS_SQL = f"""
WITH rec AS (SELECT DISTINCT seq, key, value FROM text_lines WHERE value IS NOT NULL),
arr AS (SELECT seq, key, {sql_split_space(sql_lower('value'))} AS toks FROM rec)
SELECT seq, unnest(range(len(toks)))::INTEGER AS pos, unnest(toks) AS key, key AS value FROM arr
"""


def word_first_letter_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per first character (the empty token under '')."""
    toks = word_tokens(accepted_lines(read_topic(spark, tables_dir, TOPIC)))
    return toks.groupBy(first_char(F.col("word")).alias("letter")).agg(
        F.count(F.lit(1)).alias("count"))


WORD_FIRST_LETTER_COUNT_SQL = _TOKENS_SQL + """
SELECT substring(word, 1, 1) AS letter, count(*) AS count FROM tok GROUP BY 1
"""


def distinct_words_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words.

    ``rsd`` is the relative standard deviation; the sketch is merged
    map-side, so the shuffle is one sketch per task.
    """
    toks = word_tokens(accepted_lines(read_topic(spark, tables_dir, TOPIC)))
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def top_words_approx(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts.

    Counts are combined map-side and the top ``k`` are taken per task before
    a final merge of ``k`` rows per task, so the answer is exact (well within
    any error bound) at the cost of one aggregate over the tokens.
    """
    counts = count_words(accepted_lines(read_topic(spark, tables_dir, TOPIC)))
    return counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)


def slice_bounds(lines: DataFrame, after: int | None = None, slices: int = 4) -> list[int]:
    """Ends of up to ``slices`` consecutive ``seq`` ranges covering the log past ``after``."""
    new = lines if after is None else lines.where(F.col("seq") > after)
    low, high = new.agg(F.min("seq"), F.max("seq")).first()
    if high is None:
        return []
    step = -(-(high - low + 1) // slices)
    return sorted({min(high, low - 1 + step * (i + 1)) for i in range(slices)})


def word_count_incremental_merge(spark: SparkSession, tables_dir: str,
                                 boundaries: list[int] | None = None,
                                 out_dir: str | None = None) -> DataFrame:
    """Merge the log into a stored word-count table in consecutive ``seq`` slices.

    ``boundaries`` are the slice ends (default: what the table has not merged
    yet, in four equal slices).  Each merge reads only the records between the
    position merged so far and its end (both bounds reach the Parquet scan).
    Run again with the same ``out_dir``, it adds the records that have been
    appended since and nothing else.  Returns the stored table.
    """
    lines = read_topic(spark, tables_dir, TOPIC)
    table = IncrementalTable(spark, f"{_out(spark, out_dir, 'word_count_incremental_merge')}/word_counts",
                             key="word", measure="count")
    for end in slice_bounds(lines, table.merged_up_to) if boundaries is None else sorted(boundaries):
        table.merge(lines, end, lambda part: count_words(accepted_lines(part)))
    return table.read()
