"""Purchase enrichment and the other jobs over the ``purchases`` topic.

A purchase sees the user table as it stood when the purchase arrived: the
latest ``user_profiles`` record of its key with a smaller ``seq`` (both
topics share one log order), unless that record is a delete.  Later changes
never revise an emitted purchase.  The enrichment writes an inner output
(hits only) and a left output (every purchase), rendered as
``Purchase=<p>,UserInfo=[<profile>]`` or ``Purchase=<p>,UserInfo=null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import first_char
from keyflow.operators.aggregates import stream_aggregate, stream_count
from keyflow.operators.joins import asof_lookup, window_pairs
from keyflow.operators.records import select_key
from keyflow.operators.scan import Running, busy_apart, running_aggregate, seq_buckets
from keyflow.plans.balances import DECODED_TRANSACTIONS_SQL, decode, valid_keyed
from keyflow.session import run_folder
from keyflow.sinks.files import stored
from keyflow.sinks.ledger import Kept, Ledger
from keyflow.sources.topics import read_topic

TOPIC = "purchases"
PROFILES = "user_profiles"
TRANSACTIONS = "bank_transactions"
JOIN_OUTPUT, LEFT_OUTPUT = "join", "left-join"
DEFAULT_WINDOW_S = 600


def enrichment_text(purchase: Column, profile: Column, hit: Column) -> Column:
    """The published enrichment value; a null purchase is written as ``null``."""
    p = F.coalesce(purchase, F.lit("null"))
    return F.when(hit, F.concat(F.lit("Purchase="), p, F.lit(",UserInfo=["), profile, F.lit("]"))
                  ).otherwise(F.concat(F.lit("Purchase="), p, F.lit(",UserInfo=null")))


def lookup_profiles(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] = ("seq", "key", "value")) -> DataFrame:
    """Purchases with ``match``: the key's latest earlier profile record
    (``struct(seq, value)``, null value for a delete), or null."""
    purchases = read_topic(spark, tables_dir, TOPIC)
    profiles = read_topic(spark, tables_dir, PROFILES)
    buckets = seq_buckets(purchases.select("seq").unionByName(profiles.select("seq")))
    return asof_lookup(purchases.select(*cols), profiles.select("seq", "key", "value"), buckets)


def _hit() -> Column:
    return F.col("match").isNotNull() & F.col("match.value").isNotNull()


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, key, value, hit`` for every purchase: the left output plus a hit flag."""
    m = lookup_profiles(spark, tables_dir)
    return m.select("seq", "key", enrichment_text(F.col("value"), F.col("match.value"), _hit()).alias("value"),
                    _hit().alias("hit"))


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


def purchase_enrichment_outputs(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Both outputs from one read of the purchases, committed together.

    Rows are tagged ``join`` (hits) and ``left-join`` (all) and written by one job,
    and one entry in a ledger makes them visible.  A job that is started again
    with the same ``out_dir`` goes on from there: it writes what was not committed,
    and otherwise returns what is there.
    """
    tables = Ledger(spark, _out(spark, out_dir, "purchase_enrichment"), {"outputs": Kept("output string, seq long, key string, value string", partition_by=("output",))})
    if not tables.last().number:
        outputs = F.when(F.col("hit"), F.array(F.lit(JOIN_OUTPUT), F.lit(LEFT_OUTPUT))).otherwise(F.array(F.lit(LEFT_OUTPUT)))
        tables.commit(1, {"outputs": enriched(spark, tables_dir).select(F.explode(outputs).alias("output"), "seq", "key", "value")})
    return tables.read("outputs")


def purchase_enrichment_inner(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Purchases whose buyer then had a profile, written to the inner output."""
    out = _out(spark, out_dir, "purchase_enrichment_inner")
    e = enriched(spark, tables_dir).where(F.col("hit")).select("seq", "key", "value")
    return stored(e, f"{out}/{JOIN_OUTPUT}")


def purchase_enrichment_left(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Every purchase with its then-current profile or the null marker."""
    out = _out(spark, out_dir, "purchase_enrichment_left")
    e = enriched(spark, tables_dir).select("seq", "key", "value")
    return stored(e, f"{out}/{LEFT_OUTPUT}")


def purchase_profile_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join as columns: purchase, matched profile and its ``seq``."""
    m = lookup_profiles(spark, tables_dir)
    return m.select("seq", "key", F.col("value").alias("purchase"),
                    F.when(_hit(), F.col("match.value")).alias("profile"),
                    F.when(_hit(), F.col("match.seq")).alias("profile_seq"))


def enrichment_miss_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases counted by lookup outcome: hit, deleted, not_yet, never, no_key.

    Only purchases with no earlier profile record need to know whether their
    key ever gets one; they are first counted per key (combined map-side, so
    a busy buyer is one row per task) and only those counts meet the set of
    profiled keys.
    """
    m = lookup_profiles(spark, tables_dir, ("seq", "key"))
    known = (F.when(F.col("key").isNull(), "no_key")
             .when(_hit(), "hit")
             .when(F.col("match").isNotNull(), "deleted"))
    tagged = m.select("key", known.alias("reason"))
    direct = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("purchases"))
    waiting = tagged.where(F.col("reason").isNull()).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"))
    profiled = (read_topic(spark, tables_dir, PROFILES).where(F.col("key").isNotNull())
                .groupBy("key").agg(F.lit(True).alias("known")))
    later = waiting.join(profiled, "key", "left").groupBy(
        F.when(F.col("known"), "not_yet").otherwise("never").alias("reason")).agg(
        F.sum("n").alias("purchases"))
    return direct.unionByName(later)


def key_by_first_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase re-keyed by the first character of its key."""
    p = read_topic(spark, tables_dir, TOPIC).select("seq", "key", "value")
    return select_key(p, first_char(F.col("key")))


def purchases_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase records per buying user."""
    return stream_count(read_topic(spark, tables_dir, TOPIC), out="purchases")


def purchase_text_length_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of purchase text lengths per user, starting from zero."""
    return stream_aggregate(read_topic(spark, tables_dir, TOPIC), F.lit(0).cast("long"),
                            lambda v: F.length(v).cast("long"), "total_length")


def payment_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Keyed purchases and valid keyed transactions, columns renamed apart."""
    p = (read_topic(spark, tables_dir, TOPIC).where(F.col("key").isNotNull())
         .select(F.col("seq").alias("purchase_seq"), F.col("key").alias("p_key"),
                 F.col("value").alias("purchase"), F.col("ts").alias("p_ts")))
    t = (valid_keyed(decode(read_topic(spark, tables_dir, TRANSACTIONS)))
         .select(F.col("seq").alias("transaction_seq"), F.col("key").alias("t_key"),
                 "amount", F.col("ts").alias("t_ts")))
    return p, t


def _pairs(p: DataFrame, t: DataFrame, window_s: int) -> DataFrame:
    pairs = window_pairs(p, t, "p_key", "t_key", "p_ts", "t_ts", window_s, window_s)
    return pairs.select("purchase_seq", "transaction_seq", F.col("p_key").alias("key"),
                        "purchase", "amount")


def purchase_payment_match(spark: SparkSession, tables_dir: str,
                           window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Purchases paired with the same user's valid transactions appended
    within ``window_s`` seconds either side."""
    p, t = payment_inputs(spark, tables_dir)
    return _pairs(p, t, window_s)


def purchase_payment_outer(spark: SparkSession, tables_dir: str, window_s: int = DEFAULT_WINDOW_S,
                           out_dir: str | None = None) -> DataFrame:
    """The window join plus unmatched purchases and unmatched transactions.

    Pairs are written once to ``pairs``; the unmatched sides are anti-joins
    against the ``seq`` columns of that table.  A record in many pairs is
    reduced to one row first, and these rows are merged and never broadcast.
    """
    out = _out(spark, out_dir, "purchase_payment_outer")
    p, t = payment_inputs(spark, tables_dir)
    pairs = stored(_pairs(p, t, window_s), f"{out}/pairs")
    lone_p = p.join(pairs.select("purchase_seq").distinct().hint("merge"), "purchase_seq", "left_anti").select(
        "purchase_seq", F.lit(None).cast("long").alias("transaction_seq"),
        F.col("p_key").alias("key"), "purchase", F.lit(None).cast("int").alias("amount"))
    lone_t = t.join(pairs.select("transaction_seq").distinct().hint("merge"), "transaction_seq", "left_anti").select(
        F.lit(None).cast("long").alias("purchase_seq"), "transaction_seq",
        F.col("t_key").alias("key"), F.lit(None).cast("string").alias("purchase"), "amount")
    return pairs.unionByName(lone_p).unionByName(lone_t)


def unpaid_purchases(spark: SparkSession, tables_dir: str, window_s: int = DEFAULT_WINDOW_S) -> DataFrame:
    """Purchases with no valid same-user transaction within the window.

    Only the nearest transaction before and after a purchase can tell, so both
    logs are shuffled once and scanned in either direction of time, and no pairs are built.
    Only busy buyers are split by time.
    """
    p, t = payment_inputs(spark, tables_dir)
    p = p.select(F.col("purchase_seq").alias("seq"), F.col("p_key").alias("key"), F.col("purchase").alias("value"), F.col("p_ts").alias("ts"),
                 F.lit(False).alias("paid"))
    t = t.select(F.col("t_key").alias("key"), F.col("t_ts").alias("ts"), F.lit(True).alias("paid"))
    both = p.unionByName(t, allowMissingColumns=True).withColumn("at", F.unix_micros("ts"))
    times = [read_topic(spark, tables_dir, topic).select(F.unix_micros("ts").alias("at")) for topic in (TOPIC, TRANSACTIONS)]
    keys = [read_topic(spark, tables_dir, topic).select("key") for topic in (TOPIC, TRANSACTIONS)]
    buckets = seq_buckets(times[0].unionByName(times[1]), seq="at").for_busy_keys(keys[0].unionByName(keys[1]), "key")
    paid_at = F.when(F.col("paid"), F.col("at"))
    measures = [Running("before", "max", paid_at), Running("after", "min", paid_at, ahead=True)]
    rows = both.drop("ts").withColumn("first", (~F.col("paid")).cast("int"))  # transactions first at equal times
    nearest = busy_apart(rows, "key", buckets, lambda some, split: running_aggregate(some, ["key"], ["at", "first"], measures, split, seq="at"))
    reach = window_s * 1_000_000
    near = (F.col("at") - F.col("before") <= reach) | (F.col("after") - F.col("at") <= reach)
    return nearest.where(~F.col("paid") & ~F.coalesce(near, F.lit(False))).select("seq", "key", "value", F.timestamp_micros("at").alias("ts"))


# The same results stated in SQL (DuckDB), for the tests.
_ASOF_SQL = """
WITH prof AS (SELECT seq, key, value FROM user_profiles WHERE key IS NOT NULL),
m AS (SELECT p.seq, p.key, p.value, u.seq AS useq, u.value AS uvalue,
             u.seq IS NOT NULL AND u.value IS NOT NULL AS hit
      FROM purchases p ASOF LEFT JOIN prof u ON p.key = u.key AND p.seq > u.seq),
e AS (SELECT seq, key, hit,
        CASE WHEN hit THEN 'Purchase=' || coalesce(value, 'null') || ',UserInfo=[' || uvalue || ']'
             ELSE 'Purchase=' || coalesce(value, 'null') || ',UserInfo=null' END AS value
      FROM m)
"""

PURCHASE_ENRICHMENT_INNER_SQL = _ASOF_SQL + "SELECT seq, key, value FROM e WHERE hit"

PURCHASE_ENRICHMENT_LEFT_SQL = _ASOF_SQL + "SELECT seq, key, value FROM e"

PURCHASE_ENRICHMENT_OUTPUTS_SQL = _ASOF_SQL + """
SELECT 'join' AS output, seq, key, value FROM e WHERE hit
UNION ALL SELECT 'left-join', seq, key, value FROM e
"""

PURCHASE_PROFILE_ASOF_SQL = _ASOF_SQL + """
SELECT seq, key, value AS purchase, CASE WHEN hit THEN uvalue END AS profile,
       CASE WHEN hit THEN useq END AS profile_seq FROM m
"""

ENRICHMENT_MISS_REASONS_SQL = _ASOF_SQL + """
SELECT reason, count(*) AS purchases FROM (
  SELECT CASE WHEN key IS NULL THEN 'no_key' WHEN hit THEN 'hit' WHEN useq IS NOT NULL THEN 'deleted'
              WHEN key IN (SELECT key FROM prof) THEN 'not_yet' ELSE 'never' END AS reason FROM m)
GROUP BY reason
"""

KEY_BY_FIRST_LETTER_SQL = "SELECT seq, substring(key, 1, 1) AS key, value FROM purchases"

PURCHASES_PER_USER_SQL = """
SELECT key, count(*) AS purchases FROM purchases
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

PURCHASE_TEXT_LENGTH_PER_USER_SQL = """
SELECT key, sum(length(value))::BIGINT AS total_length FROM purchases
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""

_PAIRS_SQL = DECODED_TRANSACTIONS_SQL + """

, pur AS (SELECT seq, key, value, ts FROM purchases WHERE key IS NOT NULL),
pairs AS (
  SELECT p.seq AS purchase_seq, t.seq AS transaction_seq, p.key, p.value AS purchase, t.amount
  FROM pur p JOIN valid t ON p.key = t.key
   AND t.ts BETWEEN p.ts - INTERVAL 600 SECOND AND p.ts + INTERVAL 600 SECOND)
"""

PURCHASE_PAYMENT_MATCH_SQL = _PAIRS_SQL + "SELECT * FROM pairs"

PURCHASE_PAYMENT_OUTER_SQL = _PAIRS_SQL + """
SELECT * FROM pairs
UNION ALL
SELECT seq, NULL::BIGINT, key, value, NULL::INTEGER FROM pur
WHERE seq NOT IN (SELECT purchase_seq FROM pairs)
UNION ALL
SELECT NULL::BIGINT, seq, key, NULL::VARCHAR, amount FROM valid
WHERE seq NOT IN (SELECT transaction_seq FROM pairs)
"""

UNPAID_PURCHASES_SQL = _PAIRS_SQL + """
SELECT seq, key, value, ts FROM pur WHERE seq NOT IN (SELECT purchase_seq FROM pairs)
"""
