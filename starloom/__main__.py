"""Run one job from the command line and show or count its result.

    python -m starloom <job> <tables_dir> [--output-root PATH] [--show N]

``<job>`` is a job function of ``starloom.jobs`` (for example ``top_rated_by_city``,
``rebuild_warehouse`` or ``city_summary``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from starloom.jobs import listing_jobs, model_jobs, star_jobs, star_loads, warehouse_jobs

_MODULES = (star_jobs, listing_jobs, warehouse_jobs, star_loads, model_jobs)


def find_job(name: str):
    for module in _MODULES:
        fn = getattr(module, name, None) or getattr(module, f"{name}_job", None)
        if fn is not None and inspect.isfunction(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m starloom")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output-root", default=None)
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"starloom-{args.job}").getOrCreate()
    job = find_job(args.job)
    kwargs = {}
    if args.output_root and "output_root" in inspect.signature(job).parameters:
        kwargs["output_root"] = args.output_root
    result = job(spark, args.tables_dir, **kwargs)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
