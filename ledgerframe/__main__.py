"""Command line: run a migration step or a report with spark-submit.

    spark-submit -m ledgerframe preflight --legacy s3://exports/legacy
    spark-submit -m ledgerframe migrate   --legacy s3://exports/legacy --target s3://warehouse/v1
    spark-submit -m ledgerframe resume    --legacy s3://exports/legacy --target s3://warehouse/v1
    spark-submit -m ledgerframe report address_balances --legacy s3://exports/legacy --out s3://reports/balances

``report`` runs any ``<name>_job`` of ``ledgerframe.plans`` and writes its rows
as Parquet.  The session comes from the submitting environment (master,
``spark.checkpoint.dir`` and the rest of the cluster configuration).
"""

from __future__ import annotations

import argparse
import importlib
import sys

PLAN_MODULES = ("migrate", "audits", "dag", "explorer", "incremental", "ledger", "lookups", "stats")


def find_job(name: str):
    for m in PLAN_MODULES:
        fn = getattr(importlib.import_module(f"ledgerframe.plans.{m}"), f"{name}_job", None)
        if fn is not None:
            return fn
    raise SystemExit(f"no job named {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerframe")
    sub = parser.add_subparsers(dest="command", required=True)
    helps = {
        "preflight": "list legacy rows that would make the migration fail (exit 1 if any)",
        "migrate": "migrate the legacy export into a fresh target location and publish it",
        "resume": "finish a migration that stopped part way at the target location",
    }
    for cmd, text in helps.items():
        p = sub.add_parser(cmd, help=text)
        p.add_argument("--legacy", required=True, help="folder holding <table>.parquet for each legacy table")
        if cmd != "preflight":
            p.add_argument("--target", required=True, help="location of the version-1 tables")
    rep = sub.add_parser("report", help="run one report job and write its rows as Parquet")
    rep.add_argument("name", help="job name, e.g. address_balances or daily_transaction_stats")
    rep.add_argument("--legacy", required=True, help="folder holding <table>.parquet for each legacy table")
    rep.add_argument("--out", required=True, help="new output folder")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from ledgerframe.plans import audits, migrate

    spark = SparkSession.builder.appName(f"ledgerframe-{args.command}").getOrCreate()
    if args.command == "preflight":
        findings = audits.preflight_migration_check_job(spark, args.legacy)
        first = findings.limit(20).collect()
        for r in first:
            print(r.table_name, r.row_key, r.column_name, r.reason)
        return 1 if first else 0
    if args.command == "migrate":
        migrate.migrate_all(spark, args.legacy, args.target).show(truncate=False)
        return 0
    if args.command == "resume":
        migrate.resume_migration(spark, args.legacy, args.target).show(truncate=False)
        return 0
    find_job(args.name)(spark, args.legacy).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
