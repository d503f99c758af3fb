"""Run one job over a data folder and store its result as Parquet.

    python -m pingstats device_daily_events /data/feed /data/reports/device_daily_events

The data folder holds one ``<table>.parquet`` per input table. Works the same under
``spark-submit``; the session's settings (``spark.checkpoint.dir`` above all) come from
the submit command or the cluster defaults.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from pingstats.plans import jobs
from pingstats.streaming import jobs as stream_jobs


def available() -> dict:
    """Every job of (spark, data_dir), by name."""
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    runnable = available()
    parser = argparse.ArgumentParser(prog="pingstats", description="Run a pingstats job over a data folder.")
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("data_dir", help="folder holding <table>.parquet files")
    parser.add_argument("output", help="where to write the result as Parquet (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pingstats {args.job}").getOrCreate()
    runnable[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
