"""Batch pipelines over landed topic tables.

Each public function takes ``(spark, tables_dir, ...)`` and returns a
DataFrame; steps that publish results write them under ``out_dir`` (by
default a fresh folder under the session's shared checkpoint root) and the
returned DataFrame reads the written table back.  Module-level ``*_SQL``
constants state the same results in plain SQL over the raw tables; the test
suite checks every pipeline against them with DuckDB.
"""
