"""Text splitting with the exact edge cases of a log-processing tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters a regular-expression \s matches by default:
# space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def _empty() -> Column:
    return F.array().cast("array<string>")


def split_on_space(s: Column) -> Column:
    """Split on the single space U+0020, dropping trailing empty tokens.

    ``"a  b"`` gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``,
    ``"a  "`` gives ``["a"]``, an all-space line gives ``[]`` and an empty
    line gives ``[""]``.  Tabs and newlines stay inside tokens.  A null
    line gives null.
    """
    trimmed = F.rtrim(s)  # removes trailing U+0020 only
    return F.when((F.length(s) > 0) & (trimmed == ""), _empty()).otherwise(
        F.split(trimmed, " ", -1))


def split_on_whitespace(s: Column) -> Column:
    """Split on runs of white space, dropping trailing empty tokens.

    A leading run gives one empty first token; an all-white-space value
    gives ``[]`` and an empty value ``[""]``.
    """
    trimmed = F.regexp_replace(s, WHITESPACE_CLASS + "+\\z", "")
    return F.when((F.length(s) > 0) & (trimmed == ""), _empty()).otherwise(
        F.split(trimmed, WHITESPACE_CLASS + "+", -1))


def first_char(s: Column) -> Column:
    """First code point of ``s``; empty stays empty and null stays null."""
    return F.substring(s, 1, 1)
