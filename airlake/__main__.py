"""Command line: run one job over a data folder and show or save its result.

    python -m airlake list
    python -m airlake hourly_metrics /data/air --show 20
    python -m airlake city_summary /data/air --out /data/reports/city_summary.parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from airlake.plans import feed, forecast, ingest, maintenance, serving, series, speed, stations, sync
from airlake.session import build_session

_MODULES = (serving, series, forecast, feed, ingest, speed, stations, maintenance, sync)
_HELPERS = {"archive", "serving_view", "feature_readings", "hourly_series", "filled_series",
            "feed", "realtime_readings", "last_hourly_means"}


def jobs() -> dict:
    """Every public job ``(spark, data_dir, ...) -> DataFrame`` of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in _HELPERS:
                continue
            params = inspect.signature(fn).parameters
            needed = [name for name, p in params.items() if p.default is p.empty]
            if needed == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    """Parse the arguments, then list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="python -m airlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list' to print the jobs")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
