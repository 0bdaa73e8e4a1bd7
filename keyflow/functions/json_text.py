"""Reading a text as exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_alone(text: Column) -> Column:
    """``text`` parsed as the first of two array elements, the second its hash; else null.

    The parser stops at the end of a value and ignores what follows.  Closing
    the text into an array makes it read on: text after the value breaks the
    array, drops the hash or adds elements, and :func:`is_object` sees that.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_object(parsed: Column, text: Column) -> Column:
    """Whether ``text``, parsed by :func:`parse_alone`, is one JSON object and nothing else."""
    kind = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    alone = (F.try_variant_get(parsed, "$[1]", "long") == F.xxhash64(text)) & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.coalesce(kind.startswith("OBJECT") & alone, F.lit(False))
