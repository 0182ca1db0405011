"""Run one job or report and write its result: ``python -m fieldobs <module>.<function> <data_dir> <out>``.

``<module>`` is one of the ``fieldobs.plans`` modules (``observations``, ``reports``, ``feeds``,
``snapshots``, ``uploads``, ``tables``, ``extras``, ``seasons``, ``releases``, ``catalog``) and ``<function>`` a query in it taking
``(spark, data_dir)``. The result is written as Parquet (or ``--format csv``) to ``<out>``. ``load <csv folder> <table>`` appends
CSV files to a typed table instead; with ``--catalog``, ``<table>`` names a catalog table. Under ``spark-submit`` the cluster's session settings apply; run locally, a ``local[*]`` session is built.
"""

from __future__ import annotations

import argparse
import importlib

from fieldobs.plans.snapshots import load_files
from fieldobs.session import build_session

PLAN_MODULES = ("observations", "reports", "feeds", "snapshots", "uploads", "tables", "extras", "seasons", "releases", "catalog")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fieldobs", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function>, for example reports.checklist_summary, or load")
    parser.add_argument("data_dir", help="folder of the landed tables, one Parquet dataset per table; for load, of the CSV files")
    parser.add_argument("out", help="folder to write the result to; for load, the table to append to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    parser.add_argument("--catalog", action="store_true", help="for load: the table is one of the catalog, not a folder")
    args = parser.parse_args(argv)

    if args.query == "load":
        load_files(build_session(args.master), args.data_dir, args.out, catalog=args.catalog)
        return
    module_name, _, func_name = args.query.partition(".")
    if module_name not in PLAN_MODULES or not func_name:
        parser.error(f"query must be <module>.<function> with module in {', '.join(PLAN_MODULES)}")
    func = getattr(importlib.import_module(f"fieldobs.plans.{module_name}"), func_name, None)
    if func is None or func_name.startswith("_"):
        parser.error(f"no query {func_name!r} in fieldobs.plans.{module_name}")

    spark = build_session(args.master)
    df = func(spark, args.data_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", "true").option("escape", '"').csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
