"""Command line: ``python -m orderlake`` (or ``spark-submit`` with this module).

    orderlake jobs                                  list the named jobs
    orderlake run JOB SOURCE_DIR OUTPUT             write a job's result as Parquet
    orderlake refresh SOURCE_DIR STORE_ROOT         rebuild every table that is queried by name, print failed checks
    orderlake ingest-csv STORE_ROOT TABLE=PATH ...  load CSV exports into the raw layer
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlake.plans import queries


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; leave unset under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the named jobs")
    run = sub.add_parser("run", help="write a job's result as Parquet")
    run.add_argument("job")
    run.add_argument("source_dir")
    run.add_argument("output")
    refresh = sub.add_parser("refresh", help="rebuild raw, staging, mart and quality layers")
    refresh.add_argument("source_dir")
    refresh.add_argument("store_root")
    ingest = sub.add_parser("ingest-csv", help="load CSV exports into the raw layer")
    ingest.add_argument("store_root")
    ingest.add_argument("exports", nargs="+", metavar="TABLE=PATH")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0

    from orderlake.session import build_session

    spark = build_session(args.master)
    if args.command == "run":
        if args.job not in job_names():
            parser.error(f"unknown job {args.job}")
        getattr(queries, args.job)(spark, args.source_dir).write.mode("errorifexists").parquet(args.output)
    elif args.command == "refresh":
        from orderlake.plans.refresh import refresh_by_name

        refresh_by_name(spark, args.source_dir, args.store_root)
        failed = spark.table("quality.data_quality_results").where("status = 'FAIL'")
        for row in failed.orderBy("check_name").collect():
            print(f"FAIL {row.check_name}: {row.actual_value}")
    elif args.command == "ingest-csv":
        from orderlake.sources.csv_export import ingest
        from orderlake.sources.tables import LayerStore

        exports = dict(item.split("=", 1) for item in args.exports)
        for row in ingest(spark, exports, LayerStore(spark, args.store_root)).collect():
            print(f"{row.table_name}\t{row.row_count}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
