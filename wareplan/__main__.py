"""Run one job from the command line and write its result.

    python -m wareplan <job> <input folder> <output folder> [--format parquet|csv] [--master local[*]]
    python -m wareplan --list
"""

from __future__ import annotations

import argparse
import inspect

from .jobs import analysis, facts, measures, planning, workbooks
from .session import build_session

MODULES = [facts, measures, planning, analysis, workbooks]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="wareplan")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?", help="folder of raw Parquet inputs")
    parser.add_argument("out", nargs="?", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    result = registry[args.job](spark, args.base)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
