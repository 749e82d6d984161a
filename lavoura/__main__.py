"""Run one job from the command line.

    python -m lavoura correlation_table /data/tables --show 20
    python -m lavoura daily_backfill /data/tables --out /data/out/diario --master local[8]

The job is looked up among the batch, model and streaming jobs; its result
is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect

from lavoura.plans import jobs, models, streams
from lavoura.session import build_session


def available_jobs() -> dict:
    found = {}
    for module in (jobs, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "root"]
                        and all(p.default is not p.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="lavoura", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    args = parser.parse_args(argv)
    spark = build_session(args.master, args.shuffle_partitions)
    result = known[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
