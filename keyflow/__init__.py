"""keyflow: keyed event streams and changelog tables on Spark DataFrames.

A topic is a DataFrame of records ``(seq, key, value, ...)`` where ``seq`` is
the log position.  A *stream* reads every record as an insert; a *table* reads
the same records as upserts where a null value deletes the key.  Operators in
:mod:`keyflow.operators` turn one into the other, aggregate with retractions,
join as of a log position and compact logs.  Ready-made pipelines live in
:mod:`keyflow.plans` (batch) and :mod:`keyflow.streaming` (Structured
Streaming).
"""

__version__ = "0.1.0"
