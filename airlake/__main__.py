"""Run one job from the command line.

    python -m airlake JOB SOURCE_DIR [--out PATH] [--show N]

``SOURCE_DIR`` holds the tables (``flights.parquet``, ``airlines.parquet``,
``airports.parquet``, ``landing_lines.parquet``).  The result is written as
Parquet to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from airlake.plans import forecasts, loads, models, reports, streams
from airlake.session import build_session, remove_intermediates


def available_jobs() -> dict:
    """Every ``(spark, source_dir)`` job of the plans modules, by name."""
    jobs = {}
    for module in (reports, loads, models, forecasts, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m airlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("source_dir")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = jobs[args.job](spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    remove_intermediates(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
