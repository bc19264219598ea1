"""Run a named job over a folder of captures.

    python -m tidemark list
    python -m tidemark run canal_inserts /data/captures --out /data/reports/inserts
    python -m tidemark run latest_by_key /data/captures --show 20

``--out`` writes the result as Parquet to a folder that must not exist yet; ``--show``
prints the first rows.  Session settings come from ``spark-submit`` or the
environment; the shared checkpoint folder is read from
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import contextlib
import inspect
import sys

from tidemark.operators.strict import strict_decoding
from tidemark.plans import catalog


def jobs() -> dict:
    """Every named job of the catalog."""
    return {
        name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if fn.__module__ == catalog.__name__ and not name.startswith("_") and name != "table_path"
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--strict", action="store_true", help="fail at a record that cannot be decoded instead of skipping it")
    args = parser.parse_args(argv)
    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidemark list'")
    from pyspark.sql import SparkSession

    from tidemark.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    with strict_decoding() if args.strict else contextlib.nullcontext():
        result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
