"""Run a query from the command line.

    python -m songstar list
    python -m songstar run top_songs_by_plays /data/music --show 10
    python -m songstar run scheduled_star_refresh /data/music --output /data/out/songplays

Spark settings (master, memory, ``spark.checkpoint.dir``) come from the
usual places: spark-submit options, ``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from songstar.plans import queries


def available() -> dict:
    """Query functions of ``songstar.plans.queries`` that take (spark, input folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == queries.__name__ and params[:2] == ["spark", "sf_dir"] and not name.startswith("_"):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="songstar", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of input tables")
    run.add_argument("query")
    run.add_argument("input_folder")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    queries_by_name = available()
    if args.command == "list":
        for name, fn in sorted(queries_by_name.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.query not in queries_by_name:
        parser.error(f"unknown query {args.query!r}; see 'python -m songstar list'")
    spark = SparkSession.builder.appName(f"songstar {args.query}").getOrCreate()
    result = queries_by_name[args.query](spark, args.input_folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
