"""Building small landed tables for tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

TOPIC_ARROW = pa.schema([("seq", pa.int64()), ("msg_id", pa.int64()),
                         ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.string()),
                         ("value", pa.string())])


def topic_rows(records, start_msg: int = 1):
    """``(seq, key, value)`` or ``(seq, key, value, ts)`` tuples to full topic rows."""
    rows = []
    for i, r in enumerate(records):
        seq, key, value = r[:3]
        ts = r[3] if len(r) > 3 else T0 + dt.timedelta(seconds=seq)
        rows.append({"seq": seq, "msg_id": start_msg + i, "ts": ts, "key": key, "value": value})
    return rows


def write_topic(folder: str, name: str, records, rows=None) -> str:
    rows = rows if rows is not None else topic_rows(records)
    table = pa.Table.from_pylist(rows, schema=TOPIC_ARROW)
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    return path
