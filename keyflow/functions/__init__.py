"""Column expressions used inside the operators: text splitting, JSON
transaction decoding, ISO time formatting, profile fields and byte codecs.

All are built from Spark's own functions so they run inside whole-stage
code generation; none is a Python UDF.
"""
