"""The user table: the ``user_profiles`` changelog read as a table.

A record with a value sets its key's profile, a null value deletes the key,
an empty string is a profile, and null-key records are ignored.  Views of
the table (snapshot, point in time, versions), its changelog and filtered or
mapped tables, compaction, and aggregates per email domain that follow
profile changes and deletes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.profiles import email_domain, field_count, has_email
from keyflow.operators.aggregates import table_regroup_snapshot
from keyflow.operators.lifetimes import reduce_current_rows
from keyflow.operators.records import table_filter, table_map_values
from keyflow.operators.scan import Running, previous_value, running_aggregate, seq_buckets
from keyflow.operators.joins import table_join
from keyflow.operators.snapshots import Snapshots
from keyflow.operators.tables import (as_of_column, compact_log, latest_micros, table_as_of,
                                      table_changelog, table_snapshot, table_versions)
from keyflow.plans.balances import default_as_of
from keyflow.plans.colours import parse_votes, user_colour_changelog
from keyflow.plans.sql_text import sql_lower
from keyflow.session import run_folder
from keyflow.sinks.files import stored
from keyflow.sources.topics import TOPIC_SCHEMA, read_topic

TOPIC = "user_profiles"
RETENTION = dt.timedelta(hours=24)


def profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic(spark, tables_dir, TOPIC)


def user_table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest profile of every user not deleted."""
    return table_snapshot(profiles(spark, tables_dir)).select("seq", "key", "value")


def user_table_as_of(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """The user table after the record at ``as_of`` (default: mid-log)."""
    raw = profiles(spark, tables_dir)
    as_of = default_as_of(raw) if as_of is None else as_of
    return table_as_of(raw, as_of).select("seq", "key", "value")


def user_table_from_snapshots(spark: SparkSession, tables_dir: str, as_of: int | None = None, every: int | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """The user table after the record at ``as_of``, read from stored snapshots.

    For repeated looks into the past of a long log.  A snapshot is added for every
    ``every`` log positions (default: a tenth of the log); called again with the
    same ``out_dir``, the job adds only those that are due since.
    """
    raw = profiles(spark, tables_dir)
    as_of = default_as_of(raw) if as_of is None else as_of
    snapshots = Snapshots(spark, f"{out_dir or run_folder(spark, 'user_table_from_snapshots')}/snapshots")
    snapshots.extend(raw, every or seq_buckets(raw, buckets=10).width)
    return snapshots.as_of(raw, as_of)


def user_table_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change with a key, deletes flagged."""
    return table_changelog(profiles(spark, tables_dir))


def user_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile version with the ``[from, to)`` log interval it was current."""
    raw = profiles(spark, tables_dir)
    return table_versions(raw, seq_buckets(raw))


def user_table_compaction(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Each user's last record, unchanged; deletes older than 24 hours before
    ``as_of`` (default: the latest ``ts``) are dropped.  Written to ``compacted``."""
    out = out_dir or run_folder(spark, "user_table_compaction")
    raw = profiles(spark, tables_dir)
    when = as_of_column(as_of, latest_micros(raw) if as_of is None else 0)
    compacted = compact_log(raw, when,
                            F.make_dt_interval(secs=F.lit(RETENTION.total_seconds())))
    return stored(compacted, f"{out}/compacted").select(
        "seq", "msg_id", "ts", "key", "value")


def profiles_with_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog of the table filtered to profiles with an email: a profile
    without one becomes a delete."""
    log = profiles(spark, tables_dir).where(F.col("key").isNotNull()).select("seq", "key", "value")
    return table_filter(log, has_email(F.col("value")))


def profile_value_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changelog with values mapped to their length; deletes stay deletes."""
    log = profiles(spark, tables_dir).where(F.col("key").isNotNull()).select("seq", "key", "value")
    return table_map_values(log, F.length("value"), value="value").withColumnRenamed("value", "length")


def _by_domain(spark: SparkSession, tables_dir: str, measure, out: str) -> DataFrame:
    return table_regroup_snapshot(profiles(spark, tables_dir), email_domain, measure, "domain", out)


def users_per_email_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users per email domain; emptied domains report 0."""
    return _by_domain(spark, tables_dir, lambda v: F.lit(1), "users")


def profile_length_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total code-point length of current profiles per email domain."""
    return _by_domain(spark, tables_dir, F.length, "total_length")


def profile_fields_by_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total number of profile fields per email domain."""
    return _by_domain(spark, tables_dir, field_count, "fields")


def domain_owner_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner of each email domain, its longest-standing current user, after every record that concerns it.

    A user has been in a domain since the record that brought them there from
    elsewhere.  The owner is null once the domain is empty.
    """
    raw = profiles(spark, tables_dir)
    buckets = seq_buckets(raw)
    log = raw.where("key is not null").select("seq", "key", "value")
    came = previous_value(log.withColumn("domain", email_domain(F.col("value"))), ["key"], F.col("domain"), "was", buckets)
    joined = F.when(~F.col("domain").eqNullSafe(F.col("was.value")), F.col("seq"))
    members = running_aggregate(came.withColumn("entry", joined), ["key"], ["seq"], [Running("since", "max", F.col("entry"))], buckets)
    found = reduce_current_rows(members, email_domain, F.struct("since", "key"), F.min, buckets, group="domain", out="first")
    return found.select("seq", "domain", F.col("first.key").alias("owner"))


def longest_profile_by_domain_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length of the longest current profile per email domain after every record that concerns it."""
    raw = profiles(spark, tables_dir)
    return reduce_current_rows(raw, email_domain, F.length("value"), F.max, seq_buckets(raw), group="domain", out="length")


def _colour_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_colour_changelog(parse_votes(read_topic(spark, tables_dir, "colour_votes")))


def profile_colour_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profile and current colour of every user present in either table."""
    j = table_join(profiles(spark, tables_dir), _colour_log(spark, tables_dir), how="full",
                   left_out="profile", right_out="colour")
    return j.select(F.col("key").alias("user"), "profile", "colour")


def profile_colour_join_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update history of the outer join of the user and colour tables.

    One row per change on either side (``side``), ordered by ``(seq, side)``:
    the user's profile and colour right after the change; when both are
    gone the row is a delete (``is_delete``).
    """
    p = (profiles(spark, tables_dir).where(F.col("key").isNotNull())
         .select("seq", "key", "value", F.lit("profile").alias("side")))
    c = _colour_log(spark, tables_dir).select("seq", "key", "value", F.lit("colour").alias("side"))
    both = p.unionByName(c)
    return joined_history(both)


def user_changes_join_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same history from one log that holds the changes of both tables.

    Here the log positions order the two sides, so each row is what the join
    published at that moment.
    """
    changes = read_topic(spark, tables_dir, "user_changes", T.StructType([*TOPIC_SCHEMA, T.StructField("side", T.StringType())]))
    return joined_history(changes.where("key is not null").select("seq", "key", "value", "side"))


def joined_history(both: DataFrame) -> DataFrame:
    """The joined row of a user after every change (``seq, key, value, side``) on either side."""
    buckets = seq_buckets(both)

    def latest(side: str) -> Column:
        return F.when(F.col("side") == side, F.struct(F.col("seq"), F.col("value")))

    run = running_aggregate(both, ["key"], ["seq", "side"],
                            [Running("__p", "max", latest("profile")),
                             Running("__c", "max", latest("colour"))], buckets)
    out = run.select("seq", "side", F.col("key").alias("user"),
                     F.col("__p.value").alias("profile"), F.col("__c.value").alias("colour"))
    return out.withColumn("is_delete", F.col("profile").isNull() & F.col("colour").isNull())


# The same results stated in SQL (DuckDB), for the tests.
USER_CHANGES_JOIN_UPDATES_SQL = """
WITH c AS (SELECT *, max(seq) FILTER (WHERE side = 'profile') OVER w AS p, max(seq) FILTER (WHERE side = 'colour') OVER w AS q
           FROM user_changes WHERE key IS NOT NULL WINDOW w AS (PARTITION BY key ORDER BY seq))
SELECT c.seq, c.side, c.key AS "user", a.value AS profile, b.value AS colour, a.value IS NULL AND b.value IS NULL AS is_delete
FROM c LEFT JOIN user_changes a ON a.seq = c.p LEFT JOIN user_changes b ON b.seq = c.q
"""

_LOG_SQL = "WITH log AS (SELECT seq, msg_id, ts, key, value FROM user_profiles WHERE key IS NOT NULL)\n"

USER_TABLE_SNAPSHOT_SQL = _LOG_SQL + """
SELECT seq, key, value FROM (SELECT max(seq) AS seq, key, arg_max_null(value, seq) AS value
                             FROM log GROUP BY key) WHERE value IS NOT NULL
"""

USER_TABLE_AS_OF_SQL = _LOG_SQL + """
SELECT seq, key, value FROM (SELECT max(seq) AS seq, key, arg_max_null(value, seq) AS value
  FROM log WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM user_profiles) GROUP BY key)
WHERE value IS NOT NULL
"""

USER_TABLE_CHANGELOG_SQL = _LOG_SQL + "SELECT seq, key, value, value IS NULL AS is_delete FROM log"

USER_TABLE_VERSIONS_SQL = _LOG_SQL + """
SELECT key, value, valid_from_seq, valid_to_seq FROM (
  SELECT key, value, seq AS valid_from_seq,
         lead(seq) OVER (PARTITION BY key ORDER BY seq) AS valid_to_seq FROM log)
WHERE value IS NOT NULL
"""

USER_TABLE_COMPACTION_SQL = _LOG_SQL + """
SELECT seq, msg_id, ts, key, value FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM log)
WHERE rn = 1 AND NOT (value IS NULL AND ts < (SELECT max(ts) FROM user_profiles) - INTERVAL 24 HOUR)
"""

PROFILES_WITH_EMAIL_SQL = _LOG_SQL + """
SELECT seq, key, CASE WHEN list_bool_or(list_transform(string_split(value, ','),
                       lambda f: starts_with(f, 'Email=') AND length(f) > 6)) THEN value END AS value
FROM log
"""

PROFILE_VALUE_LENGTHS_SQL = _LOG_SQL + "SELECT seq, key, length(value)::INTEGER AS length FROM log"

_DOMAIN_SQL = f"""
, em AS (SELECT *, substr(list_filter(string_split(value, ','), lambda f: starts_with(f, 'Email='))[1], 7) AS email
         FROM log),
dom AS (SELECT *, CASE WHEN contains(email, '@') AND regexp_extract(email, '@([^@]*)$', 1) <> ''
                       THEN {sql_lower("regexp_extract(email, '@([^@]*)$', 1)")} END AS domain FROM em),
cur AS (SELECT key, arg_max_null(value, seq) AS value, arg_max_null(domain, seq) AS domain
        FROM dom GROUP BY key),
ever AS (SELECT DISTINCT domain FROM dom WHERE value IS NOT NULL AND domain IS NOT NULL)
"""

USERS_PER_EMAIL_DOMAIN_SQL = _LOG_SQL + _DOMAIN_SQL + """
SELECT e.domain, count(cur.key)::BIGINT AS users
FROM ever e LEFT JOIN cur ON cur.domain = e.domain AND cur.value IS NOT NULL GROUP BY e.domain
"""

PROFILE_LENGTH_BY_DOMAIN_SQL = _LOG_SQL + _DOMAIN_SQL + """
SELECT e.domain, coalesce(sum(length(cur.value)), 0)::BIGINT AS total_length
FROM ever e LEFT JOIN cur ON cur.domain = e.domain AND cur.value IS NOT NULL GROUP BY e.domain
"""

PROFILE_FIELDS_BY_DOMAIN_SQL = _LOG_SQL + _DOMAIN_SQL + """
SELECT e.domain, coalesce(sum(len(string_split(cur.value, ','))), 0)::BIGINT AS fields
FROM ever e LEFT JOIN cur ON cur.domain = e.domain AND cur.value IS NOT NULL GROUP BY e.domain
"""

PROFILE_COLOUR_JOIN_SQL = f"""
WITH log AS (SELECT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
prof AS (SELECT key AS "user", value AS profile FROM (
           SELECT key, arg_max_null(value, seq) AS value FROM log GROUP BY key) WHERE value IS NOT NULL),
parts AS (SELECT seq, value, string_split(value, ',') AS p FROM colour_votes),
votes AS (SELECT seq, {sql_lower('p[1]')} AS "user", {sql_lower('p[2]')} AS colour
          FROM parts WHERE value IS NOT NULL AND len(p) >= 2),
col AS (SELECT "user", arg_max(colour, seq) AS colour FROM votes
        WHERE colour IN ('red', 'green', 'blue') GROUP BY "user")
SELECT coalesce(prof."user", col."user") AS "user", profile, colour
FROM prof FULL OUTER JOIN col ON prof."user" = col."user"
"""

_MEMBERS_SQL = _LOG_SQL + _DOMAIN_SQL + """
, v AS (SELECT *, lag(domain) OVER w AS was, lead(seq) OVER w AS until FROM dom WINDOW w AS (PARTITION BY key ORDER BY seq)),
m AS (SELECT *, max(CASE WHEN domain IS DISTINCT FROM was THEN seq END) OVER (PARTITION BY key ORDER BY seq) AS since FROM v),
asked AS (SELECT seq, domain FROM m WHERE domain IS NOT NULL UNION SELECT seq, was FROM m WHERE was IS NOT NULL),
found AS (SELECT a.seq, a.domain, m.key, m.value, m.since FROM asked a LEFT JOIN m ON m.domain = a.domain AND m.seq <= a.seq AND coalesce(m.until > a.seq, true))
"""

DOMAIN_OWNER_UPDATES_SQL = _MEMBERS_SQL + "SELECT seq, domain, arg_min(key, since) AS owner FROM found GROUP BY seq, domain"

LONGEST_PROFILE_BY_DOMAIN_UPDATES_SQL = _MEMBERS_SQL + "SELECT seq, domain, max(length(value))::INTEGER AS length FROM found GROUP BY seq, domain"
