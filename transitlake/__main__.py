"""Run one job from the command line.

    python -m transitlake JOB FOLDER [--output PATH] [--show N]

JOB is the name of a function in ``transitlake.jobs`` (for example
``fct_busiest_routes`` or ``ingest_feed``); FOLDER holds the stored tables.
With ``--output`` the result is written there as Parquet (the folder must not
exist); otherwise its row count and first rows are printed. Use spark-submit
to run it on a cluster; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from transitlake import jobs
from transitlake.session import apply_recommended_conf


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m transitlake", description="Run one timetable job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, one of: " + ", ".join(job_names()))
    parser.add_argument("folder", help="folder holding raw_*.parquet and feed_archives.parquet")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cluster", action="store_true", help="apply the large-cluster settings")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"transitlake-{args.job}").getOrCreate()
    apply_recommended_conf(spark, cluster=args.cluster)
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
