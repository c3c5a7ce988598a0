"""Run one job from the command line.

    python -m callmetrics JOB SOURCE_DIR [--out PATH] [--format parquet|csv] [--master URL] [--show N]

SOURCE_DIR holds the input tables as Parquet. Without --out the first rows
are printed; with --out the whole result is written there (replacing it).
``python -m callmetrics --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m callmetrics", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list or not args.job:
        for name in names:
            doc = inspect.getdoc(getattr(jobs, name)) or ""
            print(f"{name:36} {' '.join(doc.split(chr(10) + chr(10))[0].split())}")
        return 0
    if args.job not in names or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; --list shows the jobs")
    spark = build_session(args.master, f"callmetrics-{args.job}", args.shuffle_partitions)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
