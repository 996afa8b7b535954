"""Run one job from the command line.

    python -m cinerank top_rated /data/service                 # print the result
    python -m cinerank recommend_users /data/service --out /data/recs --master yarn

The job name is a function of ``cinerank.jobs`` with or without its ``_job`` suffix.
With ``--out`` the result is written as Parquet (the folder must not exist yet). On a cluster the
package's code is sent to the executors first.
"""

from __future__ import annotations

import argparse
import sys

from cinerank import jobs
from cinerank.session import build_session, ship_package


def _job(name: str):
    for candidate in (f"{name}_job", name):
        fn = getattr(jobs, candidate, None)
        if callable(fn) and candidate.endswith("_job"):
            return fn
    names = sorted(n[:-4] for n in dir(jobs) if n.endswith("_job"))
    raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(names)}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. top_rated or recommend_users")
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    fn = _job(args.job)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    if not args.master.startswith("local"):
        ship_package(spark)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
