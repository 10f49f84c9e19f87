"""Run one report job and write its result.

    python -m sheetlens JOB TABLES_DIR OUT_DIR [--format parquet|csv] [--master local[8]]

JOB is the name of a job function in one of the ``sheetlens.plans`` modules
(for example ``pivot_by_category`` or ``cleaning_report``); ``--list`` prints
them all.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from sheetlens.session import build_session
from sheetlens.sinks.export import write_csv

PLAN_MODULES = (
    "orders", "profiling", "revenue", "measures", "business", "staff", "steps", "uploads", "cleaning", "charts",
    "insights", "bundles", "upserts", "views", "restatements",
)


def jobs() -> dict[str, object]:
    """Every public plan function that takes (spark, tables_dir) and returns a DataFrame."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"sheetlens.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and inspect.signature(fn).return_annotation == "DataFrame":
                found[fname] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="sheetlens", description="Run one sheetlens report job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.format == "csv":
        write_csv(result, args.out_dir)
    else:
        result.write.mode("overwrite").parquet(args.out_dir)


if __name__ == "__main__":
    main()
