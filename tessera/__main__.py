"""Run one job from the command line.

    python -m tessera fiscal.best_day /data/tables --show 20
    python -m tessera kills.top_weapons_in_box /data/tables --output /data/out/top_weapons --format parquet
    python -m tessera --list

``<module>.<job>`` names a ``run_<job>`` function in ``tessera.plans``; it
reads its tables from ``<tables_dir>/<table>.parquet``.  Without
``--master`` the master comes from spark-submit or the environment.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tessera.plans
from tessera.session import build_session


def available_jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(tessera.plans.__path__):
        module = importlib.import_module(f"tessera.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                jobs[f"{info.name}.{name[4:]}"] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description="Run one tessera job.")
    parser.add_argument("job", nargs="?", help="<module>.<job>, for example fiscal.best_day")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv, orc)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; choose from: {', '.join(sorted(jobs))}")
    spark = spark or build_session(master=args.master)
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
