"""Run one job from the command line (works under ``spark-submit`` too).

    python -m shelfwise sku_size_metrics_all /data/retail --as-of 2025-06-15 --out /data/out/metrics
    python -m shelfwise upcoming_po_lines /data/retail --format json --out /data/out/po_lines
    python -m shelfwise --list

Without ``--out`` the first rows are printed.  Session settings (master,
``spark.checkpoint.dir``, shuffle partitions) come from ``spark-submit`` or
``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from shelfwise.plans import blocks, jobs
from shelfwise.sources import sinks


def available_jobs() -> dict:
    """Every public job taking ``(spark, base_dir, ...)`` in ``plans.jobs`` and ``plans.blocks``."""
    found = {}
    for module in (blocks, jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfwise", description="Run a shelfwise report.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", help="as-of date YYYY-MM-DD (default: the data's present)")
    parser.add_argument("--sku", help="base SKU for single-SKU jobs")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if not args.job or not args.base_dir:
        parser.error("a job and a base folder are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    builder = SparkSession.builder.appName(f"shelfwise-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()

    fn = registry[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.sku and "sku_id" in params:
        kwargs["sku_id"] = args.sku
    result = fn(spark, args.base_dir, **kwargs)
    if args.out:
        if args.format == "json":
            sinks.write_json_lines(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
