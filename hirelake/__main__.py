"""Run one job of the warehouse from the command line.

    python -m hirelake build_warehouse s3://landing/2026-07-01
    python -m hirelake time_to_fill_by_department /data/landing --output /data/reports/ttf --format csv
    spark-submit --py-files hirelake.zip -m hirelake department_trend /data/landing --as-of 2026-07-01

The job name is any entry point of ``hirelake.plans`` or
``hirelake.streaming`` taking ``(spark, data_dir)``. Its result is shown, or
written to ``--output`` (replacing earlier output).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

MODULES = (
    "hirelake.plans.warehouse",
    "hirelake.plans.metrics",
    "hirelake.plans.audits",
    "hirelake.plans.feed_reports",
    "hirelake.plans.landed",
    "hirelake.plans.exports",
    "hirelake.plans.analytics",
    "hirelake.plans.models",
    "hirelake.streaming.feed_stream",
)


def find_job(name: str):
    """The public function ``name`` of the job modules whose first parameters
    are ``spark`` and ``data_dir``."""
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--as-of", help="day whose midnight counts as today (YYYY-MM-DD)")
    parser.add_argument("--at", help="batch stamp and feed cut-off (YYYY-MM-DDTHH:MM:SS)")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from hirelake.config import RunParams, apply_scale_defaults, prepare_session

    spark = SparkSession.builder.appName(f"hirelake-{args.job}").getOrCreate()
    apply_scale_defaults(spark)
    prepare_session(spark)
    job = find_job(args.job)
    kwargs = {}
    if "params" in inspect.signature(job).parameters and (args.as_of or args.at):
        defaults = RunParams()
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else defaults.as_of
        at = dt.datetime.fromisoformat(args.at) if args.at else dt.datetime.combine(as_of, defaults.at.time())
        kwargs["params"] = RunParams(as_of=as_of, at=at)
    result = job(spark, args.data_dir, **kwargs)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            getattr(writer, args.format)(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
