"""Run one job from the command line.

    python -m refinery list
    python -m refinery stats_summary /data/tables [--master local[8]] [--show 20]
    python -m refinery document_refresh /data/tables --output /data/out/gold --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from refinery.plans import documents, tabular


def jobs() -> dict:
    """Every public job of the tabular and document flows that takes (spark, root)."""
    found = {}
    for module in (tabular, documents):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refinery", description="Run a refinery job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding measurements, doc_files and questions")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", default=None, help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, csv, json)")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; try 'list'")

    from refinery.session import build_session

    spark = build_session(f"refinery-{args.job}", master=args.master)
    result = available[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
