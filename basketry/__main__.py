"""Run one named job from the command line and write its result as Parquet.

    spark-submit --py-files basketry.zip basketry/__main__.py customer_rfm /data/retail /data/out/rfm
    python -m basketry revenue_by_country /data/retail /tmp/revenue

The job is looked up by name in the ``basketry.plans`` modules.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["ledger", "customers", "segmentation", "segments", "distributions", "feed", "products"]


def find_job(name: str):
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"basketry.plans.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == mod.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. customer_rfm")
    parser.add_argument("data_dir", help="folder holding invoice_lines.parquet, line_feed.parquet, export_rows.parquet")
    parser.add_argument("out", help="output folder for the result (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"basketry-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
