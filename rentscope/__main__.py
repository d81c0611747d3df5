"""Run one job over a folder of tables and write its result.

    python -m rentscope <job> --data /path/to/tables --out /path/to/result [--format parquet|csv|json]
    python -m rentscope --list

``<job>`` is the name of any ``run_<job>`` loader in ``rentscope.plans`` or
``rentscope.sources``.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
from collections.abc import Callable

import rentscope.plans
import rentscope.sources


def jobs() -> dict[str, Callable]:
    """Every ``run_<job>`` loader of the plans and sources packages, by job name."""
    found: dict[str, Callable] = {}
    for package in (rentscope.plans, rentscope.sources):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for attr in dir(module):
                if attr.startswith("run_") and callable(getattr(module, attr)):
                    found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rentscope", description="Run a rentscope job over a folder of tables")
    parser.add_argument("job", nargs="?", help="job name, e.g. find_comparables_batch")
    parser.add_argument("--data", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.data or not args.out:
        parser.error("--data and --out are required")

    from rentscope.session import build_session

    spark = build_session(f"rentscope-{args.job}")
    result = available[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").csv(args.out)
    else:
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
