"""Run one job from the command line.

    python -m rankfold JOB ROOT [--files FOLDER] [--out PATH] [--show N]

JOB is a job name (for example ``genre_stats`` or ``payload_region_summary``), ROOT
the folder holding the landed ``<table>.parquet`` tables.  With ``--files`` these tables
are first written there from the CSV and JSON files in FOLDER.  With ``--out`` the result
is written there as parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from rankfold.jobs import exports, feed, landed, models, ratings, snapshots, streams
from rankfold.session import build_session
from rankfold.sources.files import load_files

_MODULES = (ratings, landed, snapshots, exports, feed, streams, models)


def find_job(name: str):
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rankfold", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--files")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session()
    if args.files:
        load_files(spark, args.files, args.root)
    result = job(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
