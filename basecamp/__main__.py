"""Command line: run one job over a landing folder.

    python -m basecamp JOB DATA_DIR [--output PATH] [--as-of YYYY-MM-DD] [--tune]

Works the same under ``spark-submit``, which supplies the session settings.
Without ``--output`` the first rows are printed; with it the result is
written as Parquet, replacing what was there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from basecamp import jobs
from basecamp.plans import tuning
from basecamp.streaming import jobs as streaming_jobs


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Public job functions taking ``(spark, data_dir, ...)``, by name."""
    found = {}
    for module in (jobs, streaming_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns_frame = signature.return_annotation in (DataFrame, "DataFrame")
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: Sequence[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m basecamp", description="Run one basecamp job.")
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="job name, for example fct_bookings")
    parser.add_argument("data_dir", help="landing folder holding the raw_<name>.parquet inputs")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--as-of", dest="as_of", help="run date for jobs that take one (YYYY-MM-DD)")
    parser.add_argument("--tune", action="store_true", help="size shuffle partitions to the input first")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"basecamp-{args.job}").getOrCreate()
    if args.tune:
        tuning.tune_session(spark, args.data_dir)
    job = registry[args.job]
    kwargs = {}
    if args.as_of is not None:
        if "as_of" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no run date")
        kwargs["as_of"] = args.as_of
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
