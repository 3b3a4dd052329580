"""Command line: run the import, and optionally the merged export.

    spark-submit rdfloom/cli.py import --dumps DIR --out DIR [--export DIR]
    python -m rdfloom import --dumps DIR --out DIR [--export DIR] [--master local[8]]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from rdfloom.plans.graph import import_graph
from rdfloom.session import build_session, ensure_checkpoint_dir
from rdfloom.sources.dumps import load_dumps


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rdfloom")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("import", help="turn six dumps into six graph tables")
    run.add_argument("--dumps", required=True, help="folder holding the six dumps")
    run.add_argument("--out", required=True, help="folder for the six table directories")
    run.add_argument("--export", help="also merge each table into one header-first file here")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    existing = SparkSession.getActiveSession()
    spark = build_session(master=args.master)
    ensure_checkpoint_dir(spark)
    graph = import_graph(load_dumps(spark, args.dumps), args.out)
    print(
        f"pages {graph.pages.pages.count}, categories {graph.categories.categories.count}, "
        f"classes {graph.ontology.classes.count}"
    )
    if args.export:
        from rdfloom.jobs import export_graph

        export_graph(spark, args.out, args.export).count()
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
