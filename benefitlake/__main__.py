"""Command line: run one job on a raw-table folder and print or save its result.

    python -m benefitlake list
    python -m benefitlake member_contribution_summary /data/raw --show 20
    python -m benefitlake warehouse_build /data/raw --output /data/reports/build
    python -m benefitlake nightly_update /data/raw --warehouse /data/warehouse --as-of 2025-02-01

The session comes from ``spark-submit`` or, run directly, from
:func:`benefitlake.session.build_session` with ``--master``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from benefitlake.plans import jobs, nightly, quality, refresh, reports, reviews, standing_summaries
from benefitlake.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, nightly, quality, refresh, reports, reviews, standing_summaries, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "raw_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="benefitlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("raw_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", default=None, help="write the result as Parquet to this folder")
    parser.add_argument("--warehouse", default=None, help="folder of tables that the job continues or replaces")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="day on which ages are taken")
    parser.add_argument("--run-ts", type=dt.datetime.fromisoformat, default=None, help="instant stamped on the rows (UTC)")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in registry or not args.raw_dir:
        parser.error(f"unknown job {args.job!r} or missing raw_dir; try 'list'")

    run = {name: value for name in ("warehouse", "as_of", "run_ts") if (value := getattr(args, name)) is not None}
    taken = inspect.signature(registry[args.job]).parameters
    if "run" not in taken and (unknown := run.keys() - taken.keys()):
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    from benefitlake.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.raw_dir, **run)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
