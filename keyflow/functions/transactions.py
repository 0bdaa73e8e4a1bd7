"""Decoding of JSON bank transactions and rendering of balances.

A transaction value is one JSON object ``{"name", "amount", "time"}`` and
nothing besides.  A record
is valid when ``amount`` is a JSON integer, a JSON decimal (truncated toward
zero) or a string holding an integer, all within 32 bits, and ``time`` is an
ISO-8601 UTC instant ``YYYY-MM-DDTHH:MM:SS[.fraction]Z``; fraction digits
past milliseconds are truncated.  Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow.functions.json_text import is_object, parse_alone

# The JSON value a client writes: the fields read and their types.  Other
# fields are ignored; nothing is inferred from the data.
TRANSACTION_JSON_SCHEMA = T.StructType([
    T.StructField("name", T.StringType(), True),
    T.StructField("amount", T.IntegerType(), True),
    T.StructField("time", T.StringType(), True),
])

ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

REJECT_REASONS = ("null_value", "bad_json", "bad_amount", "bad_time")


def _type_of(field: str) -> str:
    return TRANSACTION_JSON_SCHEMA[field].dataType.simpleString()


def _once(*fields: Column) -> Column:
    """The given fields as columns of a one-row generator (see
    :func:`with_decoded_transaction`)."""
    return F.inline(F.array(F.struct(*fields)))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def parse_iso_instant(t: Column) -> Column:
    """ISO-8601 UTC text to a timestamp truncated to milliseconds, else null.

    The parse carries its own ``Z`` offset, so the session time zone does not
    matter.
    """
    frac = F.regexp_extract(t, r"\.([0-9]+)Z\z", 1)
    text = F.concat(F.substring(t, 1, 19), F.lit("."), F.rpad(frac, 3, "0"), F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))
    return F.when(t.rlike(ISO_INSTANT_PATTERN), parsed)


DECODED_FIELDS = ("name", "amount", "time", "reason")


def with_decoded_transaction(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name``, ``amount``, ``time`` and ``reason`` decoded from ``value``
    by :data:`TRANSACTION_JSON_SCHEMA`.

    ``reason`` is null for a valid record, else the first that applies of
    ``null_value``, ``bad_json``, ``bad_amount`` and ``bad_time``; the other
    fields are filled only for valid records (``name`` only when it is a
    JSON string).  The JSON text is parsed once: each step is its own
    projection, so the optimizer keeps the parsed value instead of
    re-parsing it for every field.  The parsed value and the decoded fields
    are produced by one-row generators: a later filter on a decoded field
    (say ``reason IS NULL``) cannot be rewritten into the scan's filter as a
    second copy of the parsing, because predicates on a generator's output
    stay above it.
    """
    keep = df.columns
    v = df.select(*keep, _once(parse_alone(F.col(value)).alias("__v")))
    parts = v.select(
        *keep, is_object(F.col("__v"), F.col(value)).alias("__obj"),
        F.try_variant_get("__v", "$[0].amount", "variant").alias("__a"),
        F.try_variant_get("__v", "$[0].time", "variant").alias("__t"),
        F.try_variant_get("__v", "$[0].name", "variant").alias("__n"))
    typed = parts.select(
        *keep, "__obj", "__a", "__t", "__n",
        _json_type(F.col("__a")).alias("__at"), _json_type(F.col("__t")).alias("__tt"),
        _json_type(F.col("__n")).alias("__nt"))
    a_type = F.col("__at")
    a_int = F.try_variant_get("__a", "$", _type_of("amount"))
    a_text = F.try_variant_get("__a", "$", "string")
    amount = (F.when(a_type.isin(*_NUMBER_TYPES) | a_type.startswith("DECIMAL"), a_int)
              .when((a_type == "STRING") & a_text.rlike(INTEGER_TEXT_PATTERN), a_int))
    time = F.when(F.col("__tt") == "STRING",
                  parse_iso_instant(F.try_variant_get("__t", "$", _type_of("time"))))
    name = F.when(F.col("__nt") == "STRING", F.try_variant_get("__n", "$", _type_of("name")))
    fields = typed.select(*keep, "__obj", amount.alias("__amount"),
                          time.alias("__time"), name.alias("__name"))
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(~F.col("__obj"), F.lit("bad_json"))
              .when(F.col("__amount").isNull(), F.lit("bad_amount"))
              .when(F.col("__time").isNull(), F.lit("bad_time")))
    with_reason = fields.select(*keep, "__amount", "__time", "__name", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return with_reason.select(*keep, _once(F.when(ok, F.col("__name")).alias("name"),
                                           F.when(ok, F.col("__amount")).alias("amount"),
                                           F.when(ok, F.col("__time")).alias("time"),
                                           F.col("reason").alias("reason")))


def with_payer(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payer``: the lower-cased ``name`` of any JSON object, valid transaction or not; null
    where that is missing or no string."""
    parsed = df.select(*df.columns, _once(parse_alone(F.col(value)).alias("__v")))
    name = F.try_variant_get("__v", "$[0].name", "variant")
    known = is_object(F.col("__v"), F.col(value)) & (_json_type(name) == "STRING")
    return parsed.select(*df.columns, F.when(known, F.lower(F.try_variant_get("__v", "$[0].name", "string"))).alias("payer"))


_MS_PER_DAY = 86_400_000


def format_iso_millis(ms: Column) -> Column:
    """Epoch milliseconds as ISO-8601 UTC text, like ``2026-03-01T03:51:06.628Z``.

    The fraction is left out when it is ``.000``.  Pure integer and date
    arithmetic, so the result does not depend on the session time zone.
    """
    days = F.floor(ms / F.lit(_MS_PER_DAY))
    rest = ms - days * F.lit(_MS_PER_DAY)
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string")

    def two(n: Column) -> Column:
        return F.lpad(n.cast("string"), 2, "0")

    hh = F.floor(rest / 3_600_000)
    mm = F.floor(rest / 60_000) % 60
    ss = F.floor(rest / 1000) % 60
    frac = rest % 1000
    fraction = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(frac.cast("string"), 3, "0")))
    return F.concat(date, F.lit("T"), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss),
                    fraction, F.lit("Z"))


def epoch_floor_millis(ms: Column) -> Column:
    """Clamp a time in milliseconds at the epoch, as the balance starts there."""
    return F.greatest(ms, F.lit(0).cast("long"))


def balance_json(balance: Column, last_updated: Column) -> Column:
    """The published balance value ``{"balance":B,"lastUpdated":"L"}``."""
    return F.to_json(F.struct(balance.alias("balance"), last_updated.alias("lastUpdated")))
