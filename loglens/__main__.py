"""Run one job from the command line.

    python -m loglens JOB LOG_FOLDER [--out PATH] [--rows N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to a new folder at PATH. ``python -m loglens --list`` names the jobs."""

from __future__ import annotations

import argparse
import sys

from loglens.plans import daily, events, ingest, reports, snapshot, staged, worklist
from loglens.session import build_session
from loglens.streaming import ingest as stream_ingest
from loglens.streaming import monitors


def jobs() -> dict:
    found = {}
    for module in (reports, ingest, staged, snapshot, events, daily, worklist, monitors, stream_ingest):
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] in (("spark", "log_dir"), ("spark", "folder"))
                    and str(fn.__annotations__.get("return")) == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loglens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("log_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.log_dir:
        parser.error(f"unknown job {args.job!r} or missing folder; --list names the jobs")
    spark = build_session()
    result = available[args.job](spark, args.log_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
