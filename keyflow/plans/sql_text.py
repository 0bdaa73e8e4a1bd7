"""SQL fragments shared by the SQL statements of the results (DuckDB dialect).

DuckDB's ``lower``/``upper`` use simple case mapping, while the pipelines use
Unicode full, locale-independent mapping.  The fragments below restate the
differences that occur in text: capital dotted I lower-cases to ``i`` plus a
combining dot, a capital sigma ending a word lower-cases to the final sigma,
and sharp s upper-cases to ``SS``.
"""

from __future__ import annotations


def sql_lower(col: str) -> str:
    """Full-mapping lower case of ``col`` in DuckDB SQL."""
    dotted = f"replace({col}, 'İ', 'i' || chr(775))"
    final_sigma = rf"regexp_replace({dotted}, '(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g')"
    return f"lower({final_sigma})"


def sql_upper(col: str) -> str:
    """Full-mapping upper case of ``col`` in DuckDB SQL."""
    return f"upper(replace({col}, 'ß', 'SS'))"


def sql_split_space(col: str) -> str:
    """Split on U+0020 with trailing empty tokens dropped (DuckDB SQL)."""
    return (f"CASE WHEN length({col}) > 0 AND rtrim({col}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, ' '), ' ') END")
