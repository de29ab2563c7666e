"""Run one ledger job from the command line.

    python -m tallyspark <job> <landing-folder> [--output PATH] [--rows N]

``<job>`` is a function of ``tallyspark.tasks`` (for example
``pnl_by_fiscal_year``, ``bronze_to_silver_load`` or ``quality_suite``). The
result is written as Parquet to ``--output`` when given, else its first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from tallyspark import tasks


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(tasks, inspect.isfunction)
                  if fn.__module__ == tasks.__name__ and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
                  and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tallyspark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names(), metavar="job")
    parser.add_argument("source_dir", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"tallyspark-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    result = getattr(tasks, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
