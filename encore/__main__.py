"""Command-line runner: ``python -m encore <job> <folder> [--out PATH] [--show N]``.

Runs one job of (spark, folder) from ``encore.plans`` over the tables in
``folder``.  With ``--out`` the result is written as Parquet to a new path;
otherwise the first rows are shown.  ``python -m encore --list`` lists the
jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from encore.plans import candidates, dashboards, feeds, ingest, loads, maintenance, monitoring, scoring, streams, training

_MODULES = [ingest, dashboards, feeds, monitoring, scoring, training, candidates, loads, maintenance, streams]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, base)."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(available))}) and a table folder")
    spark = SparkSession.builder.appName(f"encore-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
