"""Command line: run one query over a folder of tables and write its result.

    python -m pulmo metadata.adult_target_label_combinations --data /tables --out /results/top30
    python -m pulmo --list

The query is named as ``<module>.<function>``; every such function takes
(spark, data_dir) and returns a DataFrame, which is written as Parquet to a new
folder (an existing folder is never replaced).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

# Short module names and the modules holding (spark, data_dir) query functions.
MODULES = {name: f"pulmo.plans.{name}" for name in
           ["metadata", "audits", "cleaning", "deliveries", "cohorts", "sampling", "files", "pixels", "dicom", "models", "evaluation",
            "history"]}
MODULES.update({name: f"pulmo.streaming.{name}" for name in ["png_ingest", "dicom_gate", "epoch_monitor"]})


def available() -> list[str]:
    """Public functions of those modules taking (spark, data_dir) and returning a DataFrame."""
    names = []
    for short, full in MODULES.items():
        mod = importlib.import_module(full)
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == mod.__name__ and not fn_name.startswith(("_", "run_"))
                    and [p for p in sig.parameters.values() if p.default is p.empty] == [
                        sig.parameters.get("spark"), sig.parameters.get("data_dir")] and sig.return_annotation == "DataFrame"):
                names.append(f"{short}.{fn_name}")
    return sorted(names)


def resolve(name: str):
    mod_name, _, fn_name = name.rpartition(".")
    if mod_name not in MODULES or name not in available():
        raise SystemExit(f"unknown query {name!r}; see --list")
    return getattr(importlib.import_module(MODULES[mod_name]), fn_name)


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pulmo", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="<module>.<function>, for example metadata.label_totals")
    parser.add_argument("--data", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="new folder for the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the queries")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if not (args.query and args.data and args.out):
        parser.error("query, --data and --out are required")
    fn = resolve(args.query)
    if spark is None:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"pulmo {args.query}").getOrCreate()
    fn(spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
