"""Command line: run one job over a folder of tables.

    python -m intakeline <job> <tables_folder> [--output PATH] [--show N] [--master URL] [--url TEMPLATE]

With ``--output`` the job's rows are written there as Parquet (never over an
existing folder); otherwise the first rows are shown.  ``python -m intakeline
--list`` names the jobs.  Under spark-submit, omit ``--master``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from intakeline.plans import backtest, features, ingestion, landing_store, loading, model, monitoring, range_load, store, streams, validation

_MODULES = (validation, ingestion, landing_store, range_load, loading, store, features, model, backtest, monitoring, streams)


def jobs() -> dict:
    """Every job function ``(spark, folder, ...)`` of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="intakeline", description="Run one intake job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--url", help="request URL of the complaint service, with [from_date] and [to_date] for a window's dates")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")
    takes_url = inspect.signature(available[args.job]).parameters.get("url_template")
    if takes_url and takes_url.default is inspect.Parameter.empty and not args.url:
        parser.error(f"{args.job} needs --url")
    from intakeline.session import build_session

    spark = build_session(f"intakeline-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables, **({"url_template": args.url} if takes_url and args.url else {}))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
