"""Run one job over a data folder: ``python -m promosight JOB DATA_DIR [--output PATH] [--show N]``.

``--list`` prints the job names. ``--slice`` narrows the exploration jobs, as JSON:
``--slice '{"segments": ["Premium"], "age": [25, 40]}'``. Results are written as Parquet with
``--output``, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from promosight.operators.explore import SliceFilter
from promosight.plans.catalog import jobs
from promosight.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="promosight", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--slice", type=json.loads, help="filters of an exploration job as a JSON object")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    catalog = jobs()
    if args.list or not args.job:
        print("\n".join(catalog))
        return 0
    if args.job not in catalog or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; use --list")
    options = {}
    if args.slice is not None:
        if "flt" not in inspect.signature(catalog[args.job]).parameters:
            parser.error(f"{args.job} takes no --slice")
        options["flt"] = SliceFilter(**args.slice)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"promosight-{args.job}").getOrCreate()
    result = catalog[args.job](spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
