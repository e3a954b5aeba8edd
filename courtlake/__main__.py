"""Command line: run one job over a landing folder.

    python -m courtlake JOB FEED_DIR [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from courtlake import jobs
from courtlake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="courtlake")
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("feed_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = build_session(f"courtlake-{args.job}", master=args.master)
    df = available_jobs()[args.job](spark, args.feed_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
