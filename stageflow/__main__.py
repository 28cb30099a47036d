"""Run one job from the command line.

    python -m stageflow funnel_overall /data/funnel/2026-02 [--out /data/reports/funnel_overall]

Jobs are the functions of ``stageflow.plans`` taking ``(spark, data_dir)``. Without
``--out`` the first rows are printed; with it the result is written as Parquet,
replacing an earlier copy.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stageflow.plans import analysis, reports, runs, tables


def available_jobs() -> dict:
    jobs = {}
    for module in (reports, tables, analysis, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="stageflow", description="Run a funnel job over a folder of tables.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"stageflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
