"""Run one job over a data folder and write its result as Parquet.

    python -m roadpulse JOB TABLES_DIR OUT_DIR
    python -m roadpulse --list

JOB is any ``(spark, tables_dir)`` job of ``roadpulse.plans`` (for example
``municipality_share`` or ``report_suite``). The session comes from
``spark-submit`` or the local defaults; set ``spark.checkpoint.dir`` to a
shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from roadpulse.plans import feed, feed_audit, history, legacy, maps, reports, suites, trends

JOB_MODULES = [reports, feed, feed_audit, maps, trends, history, legacy, suites]


def jobs() -> dict[str, Callable]:
    """Every public function of the job modules whose parameters are (spark, tables_dir)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables_dir and args.out_dir) or args.job not in available:
        parser.error("give a known JOB, TABLES_DIR and OUT_DIR (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"roadpulse-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
