"""Raw broker records (``wire_records``) decoded, quarantined and compacted by
each topic's declared formats and cleanup policy (``topic_formats``).

Formats: ``string`` is valid UTF-8 text; ``long`` exactly 8 bytes and
``integer`` exactly 4 bytes, big-endian two's complement; ``json`` valid
UTF-8 holding a JSON object, kept as text.  A null key or value is no error;
a null value is a tombstone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.binary import bytes_int, bytes_long, json_object_text, utf8_text
from keyflow.operators.tables import as_of_column, compact_log, latest_micros
from keyflow.session import run_folder
from keyflow.sinks.files import stored
from keyflow.sources.topics import TOPIC_FORMAT_SCHEMA, WIRE_SCHEMA, read_topic

TOPIC = "wire_records"
FORMATS = "topic_formats"
WIRE_COLS = ["seq", "topic", "partition_id", "log_offset", "ts", "key", "value"]


def with_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire records joined to their topic's formats.

    ``topic_formats`` holds one row per topic, a count fixed by the broker
    set-up rather than by data volume, so it is broadcast and the records
    are never shuffled for the join.
    """
    wire = read_topic(spark, tables_dir, TOPIC, WIRE_SCHEMA)
    formats = read_topic(spark, tables_dir, FORMATS, TOPIC_FORMAT_SCHEMA)
    return wire.join(F.broadcast(formats), "topic", "inner")


def _as_text(b: Column, fmt: Column) -> Column:
    return (F.when(fmt == "string", utf8_text(b))
            .when(fmt == "json", json_object_text(b))
            .when(fmt == "long", bytes_long(b).cast("string"))
            .when(fmt == "integer", bytes_int(b).cast("string")))


def decoded(df: DataFrame) -> DataFrame:
    """Add ``key_text``, ``long_value``, ``text_value`` and ``reason``
    (null, ``bad_key`` or ``bad_value``)."""
    kf, vf, v = F.col("key_format"), F.col("value_format"), F.col("value")
    key_text = _as_text(F.col("key"), kf)
    long_value = (F.when(vf == "long", bytes_long(v))
                  .when(vf == "integer", bytes_int(v).cast("long")))
    text_value = (F.when(vf == "string", utf8_text(v))
                  .when(vf == "json", json_object_text(v)))
    value_ok = v.isNull() | long_value.isNotNull() | text_value.isNotNull()
    key_ok = F.col("key").isNull() | key_text.isNotNull()
    reason = F.when(~key_ok, "bad_key").when(~value_ok, "bad_value")
    return df.select(*WIRE_COLS, key_text.alias("key_text"), long_value.alias("long_value"),
                     text_value.alias("text_value"), reason.alias("reason"))


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


def ingest(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Decode every record once into ``out/decoded`` partitioned by outcome;
    ``outcome=rejected`` is the quarantine (with the reason)."""
    d = decoded(with_formats(spark, tables_dir))
    routed = d.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("rejected"))
    return stored(routed.drop("key", "value"), f"{out}/decoded", partition_by=["outcome"])


def wire_records_decode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed records: key text, numeric value or text value."""
    routed = ingest(spark, tables_dir, _out(spark, out_dir, "wire_records_decode"))
    return routed.where(F.col("outcome") == "valid").select(
        "seq", "topic", "partition_id", "log_offset", "ts", F.col("key_text").alias("key"),
        "long_value", "text_value")


def wire_records_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quarantine: records whose key or value does not match the format."""
    routed = ingest(spark, tables_dir, _out(spark, out_dir, "wire_records_rejects"))
    return routed.where(F.col("outcome") == "rejected").select(
        "seq", "topic", "reason")


def wire_log_compaction(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Compacted topics keep the last record per ``(topic, partition, key)``
    (tombstones only within the topic's retention before ``as_of``, default
    the latest ``ts``); other topics keep every record.  Written to
    ``compacted``."""
    out = _out(spark, out_dir, "wire_log_compaction")
    wire = read_topic(spark, tables_dir, TOPIC, WIRE_SCHEMA)
    when = as_of_column(as_of, latest_micros(wire) if as_of is None else 0)
    df = with_formats(spark, tables_dir)
    compacting = F.col("cleanup_policy") == "compact"
    retention = F.make_dt_interval(secs=(F.col("delete_retention_ms") / 1000).cast("decimal(18,6)"))
    kept = compact_log(df.where(compacting).select(*WIRE_COLS, retention.alias("__ret")),
                       when, F.col("__ret"), key="key", seq="log_offset",
                       partition_cols=["topic", "partition_id"]).select(*WIRE_COLS)
    rest = df.where(~compacting).select(*WIRE_COLS)
    return stored(kept.unionByName(rest), f"{out}/compacted").select(*WIRE_COLS)


def wire_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value bytes of every key of every compacted topic."""
    df = with_formats(spark, tables_dir).where(
        (F.col("cleanup_policy") == "compact") & F.col("key").isNotNull())
    last = df.groupBy("topic", "key").agg(
        F.max(F.struct("log_offset", "value", "partition_id")).alias("r"))
    return last.where(F.col("r.value").isNotNull()).select(
        "topic", "key", F.col("r.value").alias("value"), F.col("r.partition_id").alias("partition_id"),
        F.col("r.log_offset").alias("log_offset"))


# The same results stated in SQL (DuckDB), for the tests.
_WIRE_SQL = """
WITH w AS (SELECT r.*, f.key_format, f.value_format, f.cleanup_policy, f.delete_retention_ms
           FROM wire_records r JOIN topic_formats f USING (topic)),
d AS (
  SELECT *,
    CASE WHEN key_format = 'string' THEN try(decode(key)) END AS key_text,
    CASE WHEN value_format = 'long' AND octet_length(value) = 8
         THEN (('0x' || hex(value))::UBIGINT::HUGEINT
               - CASE WHEN ('0x' || hex(value))::UBIGINT >= 9223372036854775808
                      THEN 18446744073709551616::HUGEINT ELSE 0 END)::BIGINT
         WHEN value_format = 'integer' AND octet_length(value) = 4
         THEN (('0x' || hex(value))::UBIGINT::BIGINT
               - CASE WHEN ('0x' || hex(value))::UBIGINT >= 2147483648 THEN 4294967296 ELSE 0 END)
    END AS long_value,
    CASE WHEN value_format = 'string' THEN try(decode(value))
         WHEN value_format = 'json' AND coalesce(json_valid(try(decode(value))), false)
              AND json_type(CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END) = 'OBJECT'
         THEN try(decode(value)) END AS text_value
  FROM w),
r AS (SELECT *, CASE WHEN key IS NOT NULL AND key_text IS NULL THEN 'bad_key'
                     WHEN value IS NOT NULL AND long_value IS NULL AND text_value IS NULL THEN 'bad_value'
                END AS reason FROM d)
"""

WIRE_RECORDS_DECODE_SQL = _WIRE_SQL + """
SELECT seq, topic, partition_id, log_offset, ts, key_text AS key, long_value, text_value
FROM r WHERE reason IS NULL
"""

WIRE_RECORDS_REJECTS_SQL = _WIRE_SQL + "SELECT seq, topic, reason FROM r WHERE reason IS NOT NULL"

WIRE_LOG_COMPACTION_SQL = """
WITH w AS (SELECT r.*, f.cleanup_policy, f.delete_retention_ms
           FROM wire_records r JOIN topic_formats f USING (topic)),
c AS (SELECT *, row_number() OVER (PARTITION BY topic, partition_id, key ORDER BY log_offset DESC) AS rn
      FROM w WHERE cleanup_policy = 'compact' AND key IS NOT NULL)
SELECT seq, topic, partition_id, log_offset, ts, key, value FROM c
WHERE rn = 1 AND NOT (value IS NULL AND epoch_ms(ts) < epoch_ms((SELECT max(ts) FROM wire_records)) - delete_retention_ms)
UNION ALL
SELECT seq, topic, partition_id, log_offset, ts, key, value FROM w WHERE cleanup_policy <> 'compact'
"""

WIRE_TABLE_SNAPSHOT_SQL = """
WITH w AS (SELECT r.* FROM wire_records r JOIN topic_formats f USING (topic)
           WHERE f.cleanup_policy = 'compact' AND r.key IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY topic, key ORDER BY log_offset DESC) AS rn FROM w)
SELECT topic, key, value, partition_id, log_offset FROM l WHERE rn = 1 AND value IS NOT NULL
"""
