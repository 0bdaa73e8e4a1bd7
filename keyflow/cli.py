"""Command line: run one job over a folder of landed tables.

    python -m keyflow <job> <tables_dir> <result_dir>

A job is any public function ``(spark, tables_dir, ...)`` of the modules in
:data:`MODULES` that needs no more than these two and returns a DataFrame.
Its own outputs (quarantines, intermediate tables, checkpoints) go below the
session's ``spark.checkpoint.dir``; its result is written as Parquet to
``result_dir``.  ``python -m keyflow --list`` names the jobs.
"""

from __future__ import annotations

import importlib
import inspect
import sys
from collections.abc import Callable

from keyflow.session import build_session

MODULES = ("plans.words", "plans.balances", "plans.colours", "plans.users", "plans.purchases", "plans.wire", "plans.overview", "streaming.words",
           "streaming.balances", "streaming.colours", "streaming.enrichment", "streaming.payments", "streaming.tables", "streaming.archive", "streaming.histories")


def _is_job(function: Callable, module: str) -> bool:
    if function.__module__ != module or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return needed == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame"


def jobs() -> dict[str, Callable]:
    """Job name to function."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"keyflow.{name}")
        found |= {n: f for n, f in inspect.getmembers(module, inspect.isfunction) if _is_job(f, module.__name__)}
    return found


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    available = jobs()
    if not args or args[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if args[0] == "--list":
        print("\n".join(sorted(available)))
        return 0
    if len(args) != 3 or args[0] not in available:
        print(__doc__, file=sys.stderr)
        return 2
    job, tables_dir, result_dir = args
    spark = build_session(app_name=f"keyflow-{job}")
    available[job](spark, tables_dir).write.parquet(result_dir)
    return 0
