"""Run one job on a tables folder and write its result as Parquet.

    python -m wellcast annual_summary /data/returns /data/reports/annual_summary
    python -m wellcast single_station_history /data/returns /data/reports/plant --station "Plant B 02"
    python -m wellcast recommendations /data/returns /data/reports/advice --years 2025 2026
    python -m wellcast --list

The Spark session comes from the environment (``spark-submit`` or a local
master); its ``spark.checkpoint.dir`` must name shared storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wellcast.plans import audit_jobs, forecasting, history, ingest_jobs, modelling, panel_jobs, plant_jobs, seasonal_jobs
from wellcast.plans import stream_jobs

MODULES = [panel_jobs, plant_jobs, history, seasonal_jobs, modelling, forecasting, audit_jobs, ingest_jobs, stream_jobs]


def jobs() -> dict:
    """Public functions of the job modules that take ``(spark, tables_dir)`` and return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wellcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--station", help="the one station to report on")
    parser.add_argument("--years", type=int, nargs="*",
                        help="the two report years; none given: those of each station's own forecast")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        parser.error("give a known job, a tables folder and an output folder")
    options = {}
    if args.station is not None:
        options["station"] = args.station
    if args.years is not None:
        if len(args.years) not in (0, 2):
            parser.error("give two report years or none")
        options["years"] = args.years or None
    unknown = options.keys() - inspect.signature(available[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"wellcast-{args.job}").getOrCreate()
    available[args.job](spark, args.tables_dir, **options).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
