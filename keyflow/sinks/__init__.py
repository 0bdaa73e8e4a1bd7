"""Writers: output tables, quarantines and multi-output commits."""

from keyflow.sinks.files import read_table, write_table

__all__ = ["read_table", "write_table"]
