"""The command line runs table jobs and the reporting job."""

import glob
import json

from ledgerlens.__main__ import main, table_jobs_by_name


def test_lists_jobs(capsys, spark):
    assert main(["jobs"]) == 0
    listed = capsys.readouterr().out
    assert "headline_kpis" in listed and "dashboard_job" in listed
    assert len(table_jobs_by_name()) > 50


def test_runs_a_job_to_json(spark, small_tables, scratch):
    assert main(["run", "headline_kpis", small_tables, scratch + "/kpis", "--format", "json"]) == 0
    record = json.loads(open(glob.glob(scratch + "/kpis/*.json")[0]).read())
    assert set(record) == {"total_revenue", "total_transactions", "unique_customers", "avg_order_value"}


def test_unknown_job_is_refused(spark, small_tables, scratch):
    assert main(["run", "no_such_job", small_tables, scratch + "/x"]) == 2


def test_dashboard_command(spark, small_tables, scratch, capsys):
    assert main(["dashboard", small_tables + "/transactions.parquet", scratch + "/dash"]) == 0
    assert "customer_segments" in capsys.readouterr().out


def test_stream_command(spark, scratch):
    import datetime as dt
    from ledgerlens.sources import schemas
    from ledgerlens.streaming import aggregates
    rows = [(1, "C", "P", "X", 2.5, 2, "2024-01-03", dt.datetime(2024, 1, 3))]
    spark.createDataFrame(rows, schemas.TRANSACTIONS).write.parquet(scratch + "/landing")
    assert main(["stream", "monthly_revenue", scratch + "/landing", scratch + "/out", scratch + "/chk"]) == 0
    assert [(r.year, r.month, r.revenue) for r in aggregates.monthly_revenue(spark, scratch + "/out").collect()] == [
        (2024, 1, 5.0)]


def test_large_cluster_settings_apply(spark, small_tables, scratch):
    from ledgerlens.session import LARGE_CLUSTER_SETTINGS
    keys = [k for k in LARGE_CLUSTER_SETTINGS if k.startswith("spark.sql.")]
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        assert main(["--large-cluster", "run", "headline_kpis", small_tables, scratch + "/k"]) == 0
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4000"
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
