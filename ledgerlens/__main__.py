"""Command line: run the reporting job or any table job and write its result.

    python -m ledgerlens jobs
    python -m ledgerlens dashboard SALES_PARQUET OUT_DIR [--cache]
    python -m ledgerlens run JOB TABLES_DIR OUT_PATH [--format parquet|csv|json]
    python -m ledgerlens stream JOB LANDING OUT CHECKPOINT [--continuous] [--initial SALES_PARQUET]

Under ``spark-submit`` the session comes from the submit settings; run
directly, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens.plans import analytics_jobs, clean_jobs, dashboard, outputs, sales_reports, table_jobs, text_reports
from ledgerlens.sources.files import write_csv, write_json, write_parquet
from ledgerlens.streaming import aggregates, alerts, ingest, upsert

# Streaming jobs: each takes (spark, landing, out, checkpoint, available_now=...).
STREAM_JOBS = {
    "ingest": lambda spark, landing, out, chk, **kw: ingest.start_ingest(
        spark, landing, f"{out}/valid", f"{out}/quarantine", chk, **kw),
    "changes": lambda spark, landing, out, chk, initial=None, **kw: upsert.start_change_merge(
        spark, landing, out, chk, initial, **kw),
    "monthly_revenue": aggregates.start_monthly_revenue,
    "word_count": aggregates.start_word_count,
    "customer_segments": aggregates.start_customer_segments,
    "quality_counts": aggregates.start_quality_counts,
    "daily_revenue": aggregates.start_final_daily_revenue,
    "spend_alerts": alerts.start_spend_alerts,
}

JOB_MODULES = (sales_reports, text_reports, outputs, table_jobs, clean_jobs, analytics_jobs, dashboard)


def table_jobs_by_name() -> dict:
    """Every public function of the job modules that takes ``(spark, tables_dir)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from ledgerlens.session import local_session
    return local_session()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerlens")
    parser.add_argument("--large-cluster", action="store_true",
                        help="apply the suggested settings for large clusters before running")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the table jobs")
    dash = sub.add_parser("dashboard", help="write the four reports and print their summary")
    dash.add_argument("sales")
    dash.add_argument("out_dir")
    dash.add_argument("--cache", action="store_true", help="keep the pruned sales in executor memory")
    run = sub.add_parser("run", help="run one table job and write its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out_path")
    run.add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")
    stream = sub.add_parser("stream", help="run a streaming job over a landing folder")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("landing")
    stream.add_argument("out")
    stream.add_argument("checkpoint")
    stream.add_argument("--continuous", action="store_true", help="keep running with a one-minute trigger")
    stream.add_argument("--initial", help="sales table the change merge starts from")
    args = parser.parse_args(argv)

    jobs = table_jobs_by_name()
    if args.command == "jobs":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    spark = _session()
    if args.large_cluster:
        from ledgerlens.session import apply_large_cluster_settings
        apply_large_cluster_settings(spark)
    if args.command == "dashboard":
        dashboard.run(spark, args.sales, args.out_dir, cache_input=args.cache).show(truncate=False)
        return 0
    if args.command == "stream":
        from ledgerlens.sources import schemas
        from ledgerlens.sources.tables import read_declared
        extra = {}
        if args.job == "changes" and args.initial:
            extra["initial"] = read_declared(spark, args.initial, schemas.TRANSACTIONS)
        query = STREAM_JOBS[args.job](spark, args.landing, args.out, args.checkpoint,
                                      available_now=not args.continuous, **extra)
        for running in query if isinstance(query, list) else [query]:
            running.awaitTermination()
        return 0 if query.exception() is None else 1
    if args.job not in jobs:
        print(f"unknown job {args.job}; see 'python -m ledgerlens jobs'", file=sys.stderr)
        return 2
    result = jobs[args.job](spark, args.tables_dir)
    {"parquet": write_parquet, "csv": write_csv, "json": write_json}[args.format](result, args.out_path)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
