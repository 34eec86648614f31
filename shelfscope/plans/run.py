"""Run one query over a data folder and write its result.

Command line::

    python -m shelfscope.plans.run <query> --data DIR --out PATH [--format parquet|csv]

``<query>`` is the name of a query function in ``shelfscope.plans``
(for example ``loyalty_index`` or ``substitution_scores``); ``--list``
prints them all.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

MODULES = ["lines", "repeat", "loyalty", "penetration", "substitution", "scoring", "evaluation"]


def available_queries() -> dict:
    """Every public ``(spark, data_dir)`` query function of the plan modules, by name."""
    found = {}
    for module_name in MODULES:
        module = importlib.import_module(f"shelfscope.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    queries = available_queries()
    parser = argparse.ArgumentParser(description="Run one shelfscope query and write its result.")
    parser.add_argument("query", nargs="?", choices=sorted(queries))
    parser.add_argument("--data", help="folder with the input tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name in sorted(queries):
            print(f"{name}: {(queries[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.data and args.out):
        parser.error("--data and --out are required")
    spark = SparkSession.builder.appName(f"shelfscope-{args.query}").getOrCreate()
    result = queries[args.query](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
