"""Run one job from the command line.

    python -m chargeline end_to_end_refresh /data/landing --master "local[*]" --show 20
    python -m chargeline feature_panel /data/landing --output /data/out/features

Without ``--output`` the first rows are shown; with it the result is written
as Parquet to that (new) location.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]}


def main(argv=None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="chargeline", description="Run a chargeline job over a landing root.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding the landing tables as Parquet")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--output", default=None, help="new folder to write the result to")
    args = parser.parse_args(argv)
    spark = build_session(args.master) if args.master else build_session()
    result = known[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
