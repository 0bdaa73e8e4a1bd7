"""Account balances from the ``bank_transactions`` topic and the jobs around
them: decoding and quarantine, redelivery removal, point-in-time balances,
running histories, filters, routing, per-account reductions and exports.

A record is one ``seq`` (landed copies count once).  Valid records are
grouped by the record key, never by the payer name inside the JSON.  A
balance is the 64-bit sum of amounts; ``last_updated`` is the latest
transaction time, floored at the epoch, so a late record adds its amount but
cannot move the time back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.functions.binary import utf8_bytes
from keyflow.functions.transactions import (balance_json, epoch_floor_millis, format_iso_millis,
                                            with_decoded_transaction)
from keyflow.operators.dedupe import dedupe_redeliveries, one_record_per_seq
from keyflow.operators.folds import GuardedBalance, fold_in_order
from keyflow.operators.records import branch, filter_not, filter_records, peek
from keyflow.operators.scan import Running, running_aggregate, seq_buckets
from keyflow.plans.sql_text import sql_lower
from keyflow.session import run_folder
from keyflow.sinks.files import stored
from keyflow.sinks.ledger import Kept, Ledger
from keyflow.sources.topics import read_topic

TOPIC = "bank_transactions"
DECODED_COLS = ["seq", "msg_id", "ts", "key", "name", "amount", "time"]
AMOUNT_BANDS = (("large", 100), ("medium", 10), ("small", 0))


def decode(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per record with its decoded fields and reject ``reason``.

    Decoding runs before the dedupe shuffle, so the shuffle carries typed
    columns instead of JSON text (the raw value only when ``keep_value``).
    On a stream copies go first, which leaves the decoding to all tasks.
    """
    cols = ["seq", "msg_id", "ts", "key", "value"]
    raw = raw.select(*cols)
    d = with_decoded_transaction(one_record_per_seq(raw) if raw.isStreaming else raw)
    out = [c for c in cols if keep_value or c != "value"]
    decoded = d.select(*out, "name", "amount", "time", "reason", F.unix_millis("time").alias("time_ms"))
    return decoded if raw.isStreaming else one_record_per_seq(decoded)


def valid_keyed(decoded: DataFrame) -> DataFrame:
    """Valid records that belong to an account."""
    return decoded.where(F.col("reason").isNull() & F.col("key").isNotNull())


def _entries(raw: DataFrame) -> DataFrame:
    """``seq, key, amount, time_ms`` of the valid records of accounts, landed copies included.

    The histories drop copies inside their own shuffle.  It carries these fields
    only, a fraction of the JSON text, and no record is parsed twice.
    """
    valid = valid_keyed(with_decoded_transaction(raw.select("seq", "key", "value")))
    return valid.select("seq", "key", F.col("amount").cast("long").alias("amount"), F.unix_millis("time").alias("time_ms"))


def _history(raw: DataFrame, *measures: Running) -> DataFrame:
    """Every valid record of an account with running ``measures``."""
    return running_aggregate(_entries(raw), ["key"], ["seq"], measures, seq_buckets(raw), distinct_rows=True)


def balances(valid: DataFrame) -> DataFrame:
    """``key, balance, last_updated, value`` per account.

    Sum and maximum are combined map-side, so an account holding a large
    share of the log costs one partial row per task.
    """
    agg = valid.groupBy("key").agg(F.sum(F.col("amount").cast("long")).alias("balance"),
                                   F.max("time_ms").alias("__ms"))
    last = format_iso_millis(epoch_floor_millis(F.col("__ms")))
    return agg.select("key", "balance", last.alias("last_updated")).withColumn(
        "value", balance_json(F.col("balance"), F.col("last_updated")))


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or run_folder(spark, job)


def ingest(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Decode the log once into ``out/decoded``, partitioned by outcome.

    ``outcome=valid`` holds the typed records, ``outcome=rejected`` the
    quarantine with the raw value and the reason; one job commits both.
    """
    d = decode(read_topic(spark, tables_dir, TOPIC), keep_value=True)
    routed = d.select(
        *DECODED_COLS, "time_ms", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("reason").isNull(), "valid").otherwise("rejected").alias("outcome"))
    return stored(routed, f"{out}/decoded", partition_by=["outcome"])


def _outcome(routed: DataFrame, outcome: str) -> DataFrame:
    return routed.where(F.col("outcome") == outcome)


def bank_transactions_decode(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Typed transactions; undecodable records land in the quarantine partition."""
    routed = ingest(spark, tables_dir, _out(spark, out_dir, "bank_transactions_decode"))
    return _outcome(routed, "valid").select(*DECODED_COLS)


def bank_transactions_rejects(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """The quarantine: undecodable records with the first failing check."""
    routed = ingest(spark, tables_dir, _out(spark, out_dir, "bank_transactions_rejects"))
    return _outcome(routed, "rejected").select("seq", "key", "value", "reason")


def bank_balance(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balances as the balance application publishes them, written to ``balances``."""
    out = _out(spark, out_dir, "bank_balance")
    routed = ingest(spark, tables_dir, out)
    valid = _outcome(routed, "valid").where(F.col("key").isNotNull())
    return stored(balances(valid), f"{out}/balances")


def bank_balance_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's balance and last-updated time after every valid record."""
    run = _history(read_topic(spark, tables_dir, TOPIC), Running("balance", "sum", F.col("amount")), Running("__ms", "max", F.col("time_ms")))
    last = format_iso_millis(epoch_floor_millis(F.col("__ms")))
    return run.select("seq", "key", "balance", last.alias("last_updated")).withColumn(
        "value", balance_json(F.col("balance"), F.col("last_updated")))


def bank_transactions_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per producer message: the copy with the smallest ``seq``."""
    raw = read_topic(spark, tables_dir, TOPIC)
    return dedupe_redeliveries(raw, ("msg_id",), "seq").select(
        "seq", "msg_id", "ts", "key", "value")


def bank_balance_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balances after dropping redelivered messages, so a retry counts once."""
    raw = read_topic(spark, tables_dir, TOPIC)
    decoded = with_decoded_transaction(raw.select("seq", "msg_id", "key", "value")).select(
        "seq", "msg_id", "key", "amount", F.unix_millis("time").alias("time_ms"), "reason")
    first = decoded.groupBy("msg_id").agg(
        F.min_by(F.struct("key", "amount", "time_ms", "reason"), F.col("seq")).alias("r"))
    kept = first.select("r.key", "r.amount", "r.time_ms", "r.reason")
    return balances(valid_keyed(kept))


def default_as_of(df: DataFrame, seq: str = "seq") -> int:
    """The middle of the log's ``seq`` range: the default point for as-of views."""
    row = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi")).first()
    return ((row["lo"] or 0) + (row["hi"] or 0)) // 2


def balance_as_of(spark: SparkSession, tables_dir: str, as_of: int | None = None) -> DataFrame:
    """Balances over the records with ``seq <= as_of`` (default: mid-log)."""
    raw = read_topic(spark, tables_dir, TOPIC)
    as_of = default_as_of(raw) if as_of is None else as_of
    return balances(valid_keyed(decode(raw.where(F.col("seq") <= F.lit(as_of)))))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dated before their account's last-updated time at arrival."""
    run = _history(read_topic(spark, tables_dir, TOPIC), Running("__prev", "max", F.col("time_ms"), inclusive=False))
    prev = epoch_floor_millis(F.coalesce(F.col("__prev"), F.lit(0).cast("long")))
    late = run.withColumn("__last", prev).where(F.col("time_ms") < F.col("__last"))
    return late.select("seq", "key", format_iso_millis(F.col("time_ms")).alias("time"),
                       format_iso_millis(F.col("__last")).alias("last_updated"),
                       (F.col("__last") - F.col("time_ms")).alias("lag_ms"))


def overdrawn_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts whose running balance went below zero: first time and lowest point."""
    run = _history(read_topic(spark, tables_dir, TOPIC), Running("running", "sum", F.col("amount")))
    agg = run.groupBy("key").agg(
        F.min(F.when(F.col("running") < 0, F.col("seq"))).alias("first_negative_seq"),
        F.min("running").alias("min_balance"),
        F.sum("amount").alias("balance"))
    return agg.where(F.col("first_negative_seq").isNotNull()).select(
        "key", "first_negative_seq", "min_balance", "balance")


def _positive(amount: Column) -> Column:
    return amount > 0


def positive_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose amount is greater than zero (invalid records are unknown)."""
    d = decode(read_topic(spark, tables_dir, TOPIC)).select("seq", "key", "amount")
    return filter_records(d, _positive(F.col("amount")))


def non_positive_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly the records the positive filter drops, unknown amounts included."""
    d = decode(read_topic(spark, tables_dir, TOPIC)).select("seq", "key", "amount")
    return filter_not(d, _positive(F.col("amount")))


def transaction_amount_bands(spark: SparkSession, tables_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Route valid records to the first band they match; each band is its own
    output folder (``band=large`` ...), all committed by one job."""
    out = _out(spark, out_dir, "transaction_amount_bands")
    d = decode(read_topic(spark, tables_dir, TOPIC))
    valid = d.where(F.col("reason").isNull()).select("seq", "key", "amount")
    routed = branch(valid, [(name, F.col("amount") > lo) for name, lo in AMOUNT_BANDS], "band")
    return stored(routed, f"{out}/bands", partition_by=["band"]).select(
        "seq", "key", "amount", "band")


def largest_transaction_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest amount per account and the first record that carried it."""
    valid = valid_keyed(decode(read_topic(spark, tables_dir, TOPIC)))
    best = valid.groupBy("key").agg(
        F.min(F.struct((-F.col("amount").cast("long")).alias("neg"), F.col("seq"))).alias("b"))
    return best.select("key", (-F.col("b.neg")).cast("int").alias("amount"),
                       F.col("b.seq").alias("seq"))


def transactions_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and total per lower-cased payer name from the JSON (key ignored)."""
    d = decode(read_topic(spark, tables_dir, TOPIC))
    named = d.where(F.col("reason").isNull() & F.col("name").isNotNull())
    return named.groupBy(F.lower("name").alias("name")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount").cast("long")).alias("total"))


QUANTILES = (0.5, 0.9, 0.99)


def balance_quantiles_approx(spark: SparkSession, tables_dir: str,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of final balances over all accounts.

    ``percentile_approx`` merges per-task summaries; its rank error is at
    most ``n / accuracy``, well inside one percent of the accounts.
    """
    bal = balances(valid_keyed(decode(read_topic(spark, tables_dir, TOPIC))))
    qs = bal.agg(F.percentile_approx("balance", list(QUANTILES), accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("i", "balance")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("balance").cast("long").alias("balance"))


STATS = "records long, amount_sum long, amount_min int, amount_max int"


def observed_transactions(spark: SparkSession, out: str) -> Ledger:
    """The tables ``rows`` and ``stats`` that :func:`transaction_stats_peek` writes below ``out``."""
    return Ledger(spark, out, {"rows": Kept("seq long, key string, amount int"), "stats": Kept(STATS)})


def transaction_stats_peek(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Decoded records passed through unchanged; count, sum, min and max of the
    amount are observed by the same pass that writes the rows.  One entry in a
    ledger makes ``rows`` and ``stats`` visible together; started again with the
    same ``out_dir``, the job returns what it has committed."""
    tables = observed_transactions(spark, _out(spark, out_dir, "transaction_stats_peek"))
    if not tables.last().number:
        d = decode(read_topic(spark, tables_dir, TOPIC))
        rows = d.where(F.col("reason").isNull()).select("seq", "key", "amount")
        observed, seen = peek(rows, "transaction_stats", F.count(F.lit(1)).alias("records"),
                              F.sum(F.col("amount").cast("long")).alias("amount_sum"),
                              F.min("amount").alias("amount_min"), F.max("amount").alias("amount_max"))
        folder, _ = tables.write("rows", observed)
        found = seen.get
        tables.commit(1, {"rows": folder, "stats": spark.createDataFrame([tuple(found.get(f.split()[0]) for f in STATS.split(", "))], STATS)})
    return tables.read("rows")


def encode_balances(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Balances as topic bytes: UTF-8 key, UTF-8 JSON value, written to ``records``."""
    out = _out(spark, out_dir, "encode_balances")
    bal = balances(valid_keyed(decode(read_topic(spark, tables_dir, TOPIC))))
    enc = bal.select(utf8_bytes(F.col("key")).alias("key"), utf8_bytes(F.col("value")).alias("value"))
    return stored(enc, f"{out}/records")


def account_statement_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's opening balance, money in, money out and closing balance per day.

    A transaction belongs to the UTC date of its own time.  The log is first
    reduced to one row per account and day, map-side, so the opening balances
    are summed over days and not over transactions.
    """
    amount = F.col("amount").cast("long")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("time_ms") / 86_400_000).cast("int"))
    days = valid_keyed(decode(read_topic(spark, tables_dir, TOPIC))).groupBy("key", day.alias("day")).agg(
        F.count("*").alias("transactions"), F.sum(F.greatest(amount, F.lit(0))).alias("credits"),
        F.sum(F.least(amount, F.lit(0))).alias("debits"))
    earlier = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum(F.col("credits") + F.col("debits")).over(earlier), F.lit(0))
    return days.withColumn("opening", opening).select(
        "key", "day", "transactions", "opening", "credits", "debits",
        (F.col("opening") + F.col("credits") + F.col("debits")).alias("closing"))


def balance_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to book for accounts whose balance counted redelivered messages again.

    Every message's first log position is found among the messages alone;
    a valid record behind it is a redelivery.
    """
    raw = read_topic(spark, tables_dir, TOPIC)
    first = raw.groupBy("msg_id").agg(F.min("seq").alias("first"), F.max("seq").alias("last")).where("first < last")
    valid = valid_keyed(decode(raw)).select("seq", "msg_id", "key", F.col("amount").cast("long").alias("amount"))
    again = F.coalesce(F.col("seq") > F.col("first"), F.lit(False))
    sums = valid.join(first, "msg_id", "left").groupBy("key").agg(
        F.count(F.when(again, 1)).alias("redeliveries"), F.sum("amount").alias("balance"),
        F.coalesce(-F.sum(F.when(again, F.col("amount"))), F.lit(0)).alias("correction"))
    return sums.where("redeliveries > 0").withColumn("corrected_balance", F.col("balance") + F.col("correction"))


def transaction_approvals(spark: SparkSession, tables_dir: str, limit: int = 0) -> DataFrame:
    """Every valid transaction in log order: accepted, or refused because it would take the account below ``limit``.

    Deposits are always accepted; a refused withdrawal changes nothing.
    """
    raw = read_topic(spark, tables_dir, TOPIC)
    buckets = seq_buckets(raw).for_busy_keys(raw, "key")
    run = fold_in_order(_entries(raw), GuardedBalance(limit), buckets, value="amount", after="balance", distinct_rows=True)
    accepted = (F.col("amount") >= 0) | (F.col("balance") != F.col("before"))
    return run.select("seq", "key", F.col("amount").cast("int").alias("amount"), accepted.alias("accepted"), "balance")


def statement_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily closing balances that transactions arriving after the end of the day have changed.

    ``published`` is what the closing balance was when the day ended.  A late
    transaction misses in it on all days from its own up to the one before its
    arrival, so the log is reduced to one row per account, day and day of arrival
    before balances are summed over days.
    """
    amount, arrived = F.col("amount").cast("long"), F.floor(F.unix_micros("ts") / 86_400_000_000).cast("int")
    day = F.floor(F.col("time_ms") / 86_400_000).cast("int")
    sums = valid_keyed(decode(read_topic(spark, tables_dir, TOPIC))).groupBy("key", day.alias("dated"), arrived.alias("arrived")).agg(F.sum(amount).alias("amount"))
    # An amount belongs to the closing balances from its day on, and to the published ones from the day on by whose end it was there.
    moves = sums.select("key", F.explode(F.array(
        F.struct(F.col("dated").alias("day"), F.col("amount").alias("closing"), F.lit(0).cast("long").alias("published"), F.lit(True).alias("shown")),
        F.struct(F.greatest("dated", "arrived").alias("day"), F.lit(0).cast("long").alias("closing"), F.col("amount").alias("published"), F.lit(False).alias("shown")))).alias("m")).select("key", "m.*")
    days = moves.groupBy("key", "day").agg(F.sum("closing").alias("closing"), F.sum("published").alias("published"), F.max("shown").alias("shown"))
    upto = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = days.select("key", F.date_add(F.lit("1970-01-01").cast("date"), F.col("day")).alias("day"), "shown",
                         F.sum("published").over(upto).alias("published"), F.sum("closing").over(upto).alias("closing"))
    return totals.where("shown and published != closing").select("key", "day", "published", "closing", (F.col("closing") - F.col("published")).alias("difference"))


# The results of the pipelines above stated in SQL (DuckDB), for the tests.  ``tx`` decodes every
# record once: amount and time are checked the same way as
# keyflow.functions.transactions.
DECODED_TRANSACTIONS_SQL = r"""
WITH rec AS (SELECT DISTINCT seq, msg_id, ts, key, value FROM bank_transactions),
v AS (SELECT *, CASE WHEN json_valid(value) THEN value END AS jv FROM rec),
j AS (SELECT *, CASE WHEN coalesce(json_type(jv) = 'OBJECT', false) THEN jv END AS ov FROM v),
f AS (
  SELECT *, ov IS NOT NULL AS is_obj,
    json_type(ov, '$.amount') AS a_type,
    json_extract_string(ov, '$.amount') AS a_text,
    CASE WHEN json_type(ov, '$.time') = 'VARCHAR' THEN json_extract_string(ov, '$.time') END AS t_text,
    CASE WHEN json_type(ov, '$.name') = 'VARCHAR' THEN json_extract_string(ov, '$.name') END AS name_text
  FROM j),
p AS (
  SELECT *,
    CASE WHEN a_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              AND trunc(a_text::DOUBLE) BETWEEN -2147483648 AND 2147483647
         THEN trunc(a_text::DOUBLE)::INTEGER
         WHEN a_type = 'VARCHAR' AND regexp_full_match(a_text, '[+-]?[0-9]+')
         THEN TRY_CAST(a_text AS INTEGER) END AS amt,
    CASE WHEN regexp_full_match(t_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
         THEN TRY_CAST(substr(t_text, 1, 10) || ' ' || substr(t_text, 12, 8) || '.'
                       || rpad(coalesce(regexp_extract(t_text, '\.([0-9]+)Z$', 1), ''), 3, '0')
                       AS TIMESTAMP) END AS tm
  FROM f),
r AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_obj THEN 'bad_json'
         WHEN amt IS NULL THEN 'bad_amount' WHEN tm IS NULL THEN 'bad_time' END AS reason
  FROM p),
tx AS (
  SELECT seq, msg_id, ts, key, value, reason,
    CASE WHEN reason IS NULL THEN name_text END AS name,
    CASE WHEN reason IS NULL THEN amt END AS amount,
    CASE WHEN reason IS NULL THEN tm END AS time,
    CASE WHEN reason IS NULL THEN epoch_ms(tm) END AS time_ms
  FROM r),
valid AS (SELECT * FROM tx WHERE reason IS NULL AND key IS NOT NULL)
"""


def _iso_sql(ms: str) -> str:
    frac = f"(({ms}) % 1000 + 1000) % 1000"
    return (f"(strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN {frac} = 0 THEN '' ELSE '.' || lpad(({frac})::VARCHAR, 3, '0') END || 'Z')")


_BAL_SELECT = f"""
SELECT key, balance, {_iso_sql('greatest(ms, 0)')} AS last_updated,
  '{{"balance":' || balance || ',"lastUpdated":"' || {_iso_sql('greatest(ms, 0)')} || '"}}' AS value
FROM (SELECT key, sum(amount)::BIGINT AS balance, max(time_ms) AS ms FROM {{src}} GROUP BY key)
"""

BANK_TRANSACTIONS_DECODE_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, msg_id, ts, key, name, amount, time FROM tx WHERE reason IS NULL
"""

BANK_TRANSACTIONS_REJECTS_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, key, value, reason FROM tx WHERE reason IS NOT NULL
"""

BANK_BALANCE_SQL = DECODED_TRANSACTIONS_SQL + _BAL_SELECT.replace("{src}", "valid")

BANK_BALANCE_UPDATES_SQL = DECODED_TRANSACTIONS_SQL + f"""
, run AS (
  SELECT seq, key,
    sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT AS balance,
    max(time_ms) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ms
  FROM valid)
SELECT seq, key, balance, {_iso_sql('greatest(ms, 0)')} AS last_updated,
  '{{"balance":' || balance || ',"lastUpdated":"' || {_iso_sql('greatest(ms, 0)')} || '"}}' AS value
FROM run
"""

BANK_TRANSACTIONS_DEDUPE_SQL = """
SELECT DISTINCT seq, msg_id, ts, key, value FROM bank_transactions
WHERE (msg_id, seq) IN (SELECT msg_id, min(seq) FROM bank_transactions GROUP BY msg_id)
"""

BANK_BALANCE_DEDUPED_SQL = DECODED_TRANSACTIONS_SQL + """
, kept AS (SELECT * FROM valid WHERE (msg_id, seq) IN
           (SELECT msg_id, min(seq) FROM bank_transactions GROUP BY msg_id))
""" + _BAL_SELECT.replace("{src}", "kept")

BALANCE_AS_OF_SQL = DECODED_TRANSACTIONS_SQL + """
, upto AS (SELECT * FROM valid WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM bank_transactions))
""" + _BAL_SELECT.replace("{src}", "upto")

LATE_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_SQL + f"""
, prev AS (
  SELECT seq, key, time_ms,
    greatest(coalesce(max(time_ms) OVER (PARTITION BY key ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS last_ms
  FROM valid)
SELECT seq, key, {_iso_sql('time_ms')} AS time, {_iso_sql('last_ms')} AS last_updated,
       last_ms - time_ms AS lag_ms
FROM prev WHERE time_ms < last_ms
"""

OVERDRAWN_ACCOUNTS_SQL = DECODED_TRANSACTIONS_SQL + """
, run AS (
  SELECT seq, key, amount,
    sum(amount) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS running
  FROM valid)
SELECT key, min(seq) FILTER (WHERE running < 0) AS first_negative_seq,
       min(running)::BIGINT AS min_balance, sum(amount)::BIGINT AS balance
FROM run GROUP BY key HAVING min(running) < 0
"""

POSITIVE_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, key, amount FROM tx WHERE amount > 0
"""

NON_POSITIVE_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, key, amount FROM tx WHERE NOT coalesce(amount > 0, false)
"""

TRANSACTION_AMOUNT_BANDS_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, key, amount,
  CASE WHEN amount > 100 THEN 'large' WHEN amount > 10 THEN 'medium' ELSE 'small' END AS band
FROM tx WHERE reason IS NULL AND amount > 0
"""

LARGEST_TRANSACTION_PER_ACCOUNT_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT key, max(amount) AS amount, arg_min(seq, (-amount::BIGINT, seq)) AS seq
FROM valid GROUP BY key
"""

TRANSACTIONS_BY_NAME_SQL = DECODED_TRANSACTIONS_SQL + f"""
SELECT {sql_lower('name')} AS name, count(*) AS transactions, sum(amount)::BIGINT AS total
FROM tx WHERE reason IS NULL AND name IS NOT NULL GROUP BY 1
"""

TRANSACTION_STATS_PEEK_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT seq, key, amount FROM tx WHERE reason IS NULL
"""

ENCODE_BALANCES_SQL = DECODED_TRANSACTIONS_SQL + """
SELECT encode(key) AS key, encode(value) AS value FROM (""" + _BAL_SELECT.replace("{src}", "valid") + ")"

BALANCE_STATE_INSPECT_SQL = DECODED_TRANSACTIONS_SQL + """
, upto AS (SELECT * FROM valid WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM bank_transactions))
SELECT key, balance, last_updated FROM (""" + _BAL_SELECT.replace("{src}", "upto") + ")"

ACCOUNT_STATEMENT_DAILY_SQL = DECODED_TRANSACTIONS_SQL + """
, days AS (SELECT key, CAST(time AS DATE) AS day, count(*) AS transactions,
                  sum(greatest(amount, 0))::BIGINT AS credits, sum(least(amount, 0))::BIGINT AS debits FROM valid GROUP BY 1, 2)
SELECT d.key, d.day, d.transactions, coalesce(sum(e.credits + e.debits), 0)::BIGINT AS opening, d.credits, d.debits,
       (coalesce(sum(e.credits + e.debits), 0) + d.credits + d.debits)::BIGINT AS closing
FROM days d LEFT JOIN days e ON e.key = d.key AND e.day < d.day GROUP BY d.key, d.day, d.transactions, d.credits, d.debits
"""

BALANCE_CORRECTIONS_SQL = DECODED_TRANSACTIONS_SQL + """
, marked AS (SELECT *, seq > (SELECT min(b.seq) FROM bank_transactions b WHERE b.msg_id = v.msg_id) AS again FROM valid v)
SELECT key, count(*) FILTER (WHERE again) AS redeliveries, sum(amount)::BIGINT AS balance,
       -sum(amount) FILTER (WHERE again)::BIGINT AS correction, (sum(amount) - sum(amount) FILTER (WHERE again))::BIGINT AS corrected_balance
FROM marked GROUP BY key HAVING count(*) FILTER (WHERE again) > 0
"""

TRANSACTION_APPROVALS_SQL = DECODED_TRANSACTIONS_SQL.replace("WITH rec", "WITH RECURSIVE rec", 1) + """
, n AS (SELECT seq, key, amount, row_number() OVER (PARTITION BY key ORDER BY seq) AS i FROM valid),
run AS (
  SELECT seq, key, amount, i, amount >= 0 AS accepted, greatest(amount, 0)::BIGINT AS balance FROM n WHERE i = 1
  UNION ALL
  SELECT n.seq, n.key, n.amount, n.i, n.amount >= 0 OR r.balance + n.amount >= 0,
         r.balance + CASE WHEN n.amount >= 0 OR r.balance + n.amount >= 0 THEN n.amount ELSE 0 END
  FROM run r JOIN n ON n.key = r.key AND n.i = r.i + 1)
SELECT seq, key, amount, accepted, balance FROM run
"""

STATEMENT_RESTATEMENTS_SQL = DECODED_TRANSACTIONS_SQL + """
, days AS (SELECT DISTINCT key, CAST(time AS DATE) AS day FROM valid),
sums AS (
  SELECT d.key, d.day, sum(v.amount)::BIGINT AS closing,
         coalesce(sum(v.amount) FILTER (WHERE epoch_us(v.ts) < epoch_us((d.day + 1)::TIMESTAMP)), 0)::BIGINT AS published
  FROM days d JOIN valid v ON v.key = d.key AND CAST(v.time AS DATE) <= d.day GROUP BY d.key, d.day)
SELECT key, day, published, closing, closing - published AS difference FROM sums WHERE published != closing
"""

_STATES_SQL = ", ".join(f"s{i} AS (SELECT key, balance, last_updated FROM (" + _BAL_SELECT.replace(
    "{src}", f"(SELECT * FROM valid WHERE seq <= (SELECT min(seq) + {i} * (max(seq) - min(seq)) // 3 FROM bank_transactions))") + "))" for i in (1, 2))

BALANCE_STATE_CHANGES_SQL = DECODED_TRANSACTIONS_SQL + ", " + _STATES_SQL + """
SELECT s2.key, s1.balance AS balance_before, s1.last_updated AS last_updated_before, s2.balance, s2.last_updated FROM s2 LEFT JOIN s1 ON s1.key = s2.key
WHERE s1.balance IS DISTINCT FROM s2.balance OR s1.last_updated IS DISTINCT FROM s2.last_updated
"""
