"""Run one report from the command line.

    python -m aeroframe --list
    python -m aeroframe busiest_airports /data/aviation --show 20
    python -m aeroframe carrier_network_summary /data/aviation --output /reports/carriers
    python -m aeroframe sql /data/aviation --query "SELECT country, COUNT(*) FROM airport GROUP BY country"

The report is read from the Parquet tables in the given folder and either
printed (first rows only) or written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aeroframe import jobs
from aeroframe.session import tuned_builder
from aeroframe.sources.tables import AviationTables
from aeroframe.sources.views import aviation_views, sql_over_views


def reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aeroframe", description="Run an aviation route-network report.")
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding airline.parquet, airport.parquet, route.parquet, ...")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    parser.add_argument("--query", help="with report 'sql': SQL over the views airline, airport, route, plane and aline")
    parser.add_argument("--output", help="write the report as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    parser.add_argument("--master", help="Spark master, for example local[8]; default: the session's")
    args = parser.parse_args(argv)

    available = reports()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name:42s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if args.report == "sql":
        if not args.query or not args.base_dir:
            parser.error("'sql' needs a tables folder and --query")
    elif args.report not in available or not args.base_dir:
        parser.error("give a report name from --list and a tables folder")
    spark = tuned_builder(args.master).getOrCreate()
    if args.report == "sql":
        tables = AviationTables(spark, args.base_dir)
        df = sql_over_views(spark, aviation_views(tables), args.query)
    else:
        df = available[args.report](spark, args.base_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
