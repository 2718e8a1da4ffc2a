"""Sinks, ingest, de-duplication, change merges and incremental loads."""

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.operators import reports, sales_tables as st
from ledgerlens.plans import dashboard, table_jobs
from ledgerlens.plans.outputs import KPI_SCHEMA, SEGMENTS_SCHEMA
from ledgerlens.sources import schemas
from ledgerlens.sources.files import read_csv, read_json, write_csv, write_json, write_parquet
from ledgerlens.sources.tables import SchemaMismatch, read_declared, read_transactions, table_path
from tests import fixtures
from tests.support import assert_same, plan_text

T0 = dt.datetime(2024, 1, 1)


def sale(tid, price, at_minutes, customer="C1", qty=1, date="2024-01-01"):
    return (tid, customer, "P", "X", price, qty, date, T0 + dt.timedelta(minutes=at_minutes))


def change(cid, tid, op, price, at_minutes):
    values = (None, None, None, None, None, None) if op == "delete" else ("C9", "Q", "Y", price, 2, "2024-02-02")
    return (cid, tid, op, *values, T0 + dt.timedelta(minutes=at_minutes))


def test_csv_round_trip_keeps_awkward_text_and_nulls(spark, scratch):
    # Made-up customer ids with commas, quotes, spaces and an empty string.
    rows = [("a,b", 1.5, 1, 1.5, "Low Value"), ('say "hi"', None, 2, None, "Low Value"),
            ("  spaced  ", 1e20 / 3, 3, 0.1 + 0.2, "High Value"), ("", 0.0, 0, None, None), (None, -1.25, 1, -1.25, "x")]
    df = spark.createDataFrame(rows, SEGMENTS_SCHEMA)
    write_csv(df, scratch + "/csv", single_file=True)
    assert len([f for f in __import__("os").listdir(scratch + "/csv") if f.endswith(".csv")]) == 1
    assert_same(read_csv(spark, scratch + "/csv", SEGMENTS_SCHEMA).toPandas(), df.toPandas())


def test_csv_write_replaces_earlier_output(spark, scratch):
    df = spark.createDataFrame([("a", 1.0, 1, 1.0, "Low Value")], SEGMENTS_SCHEMA)
    write_csv(df.union(df), scratch + "/csv")
    write_csv(df, scratch + "/csv")
    assert read_csv(spark, scratch + "/csv", SEGMENTS_SCHEMA).count() == 1


def test_json_keeps_every_field(spark, scratch):
    df = spark.createDataFrame([(None, 0, 0, 0.0)], KPI_SCHEMA)
    write_json(df, scratch + "/kpis")
    text = "".join(open(p).read() for p in __import__("glob").glob(scratch + "/kpis/*.json"))
    assert '"total_revenue":null' in text
    assert read_json(spark, scratch + "/kpis", KPI_SCHEMA).collect() == df.collect()


def test_parquet_written_twice_equals_once(spark, scratch, odd_tables):
    sales = read_transactions(spark, odd_tables)
    write_parquet(sales, scratch + "/p")
    write_parquet(sales, scratch + "/p")
    assert spark.read.parquet(scratch + "/p").count() == sales.count()


def test_scan_fails_on_missing_path_and_wrong_type(spark, scratch):
    import pytest
    with pytest.raises(Exception):
        read_declared(spark, scratch + "/nothing-here", schemas.TRANSACTIONS).count()
    bad = spark.createDataFrame([(1, "x")], "transaction_id bigint, price string")
    bad.write.parquet(scratch + "/bad")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, scratch + "/bad", schemas.TRANSACTIONS)


def test_ingest_splits_rows_with_first_reason(spark, scratch):
    # Made-up sales with deliberately bad prices and days.
    rows = [sale(1, 10.0, 0), sale(2, None, 0), sale(3, -1.0, 0, date="bad"), sale(4, 5.0, 0, date="2024-02-30"),
            sale(5, float("nan"), 0), sale(6, 0.0, 0, customer=" c1 ")]
    fixtures.sales(spark, rows).write.parquet(scratch + "/in")
    counts = table_jobs.ingest(spark, scratch + "/in", scratch + "/valid", scratch + "/bad")
    assert (counts.valid, counts.quarantined) == (2, 4)
    reasons = {r.transaction_id: r.reason for r in spark.read.parquet(scratch + "/bad").collect()}
    assert reasons == {2: "null_price", 3: "negative_price", 4: "bad_date", 5: "null_price"}
    valid = {r.transaction_id: r for r in spark.read.parquet(scratch + "/valid").collect()}
    assert valid[6].customer_id == " c1 " and valid[6].date == dt.date(2024, 1, 1)
    table_jobs.ingest(spark, scratch + "/in", scratch + "/valid", scratch + "/bad")
    assert spark.read.parquet(scratch + "/valid").count() == 2


def test_partitioned_write_prunes_by_period(spark, scratch, odd_tables):
    table_jobs.write_by_period(read_transactions(spark, odd_tables), scratch + "/by")
    back = spark.read.parquet(scratch + "/by")
    assert back.where((F.year("date") != F.col("year")) | (F.month("date") != F.col("month"))).count() == 0
    one = back.where("year = 2023 AND month = 4")
    assert "PartitionFilters: [isnotnull(year" in one._jdf.queryExecution().executedPlan().toString()
    expected = st.valid_sales(read_transactions(spark, odd_tables)).where(
        (F.year("date") == 2023) & (F.month("date") == 4)).count()
    assert one.count() == expected


def test_dedup_keeps_latest_then_greatest_and_is_idempotent(spark):
    rows = [sale(1, 10.0, 0), sale(1, 8.0, 5), sale(2, 3.0, 0), sale(2, 4.0, 0), sale(2, None, 0),
            sale(3, 1.0, 0), sale(3, 1.0, 0)]
    once = st.latest_per_transaction(fixtures.sales(spark, rows))
    got = {r.transaction_id: r.price for r in once.collect()}
    assert got == {1: 8.0, 2: 4.0, 3: 1.0}
    assert sorted(st.latest_per_transaction(once).collect()) == sorted(once.collect())


def test_changes_latest_wins_deletes_remove_and_reapply_is_stable(spark):
    base = fixtures.sales(spark, [sale(1, 10.0, 100), sale(2, 20.0, 0), sale(3, 30.0, 0)])
    changes = spark.createDataFrame([
        change(1, 1, "update", 11.0, 50),      # older than the base row: still applies
        change(2, 2, "delete", None, 10),
        change(3, 2, "update", 21.0, 5),       # older than the delete: loses
        change(4, 4, "update", 40.0, 7),       # unknown id: inserted
        change(5, 3, "update", 31.0, 9), change(6, 3, "update", 32.0, 9),  # same time: greater id wins
    ], schemas.TRANSACTION_CHANGES)
    merged = st.apply_changes(base, changes)
    got = {r.transaction_id: r.price for r in merged.collect()}
    assert got == {1: 11.0, 3: 32.0, 4: 40.0}
    assert {r.transaction_id: r.ingested_at for r in merged.collect()}[4] == T0 + dt.timedelta(minutes=7)
    again = st.apply_changes(merged, changes)
    assert sorted(again.collect()) == sorted(merged.collect())


def test_change_merge_in_steps_equals_one_merge(spark, scratch, odd_tables):
    from ledgerlens.sources.tables import read_transaction_changes
    sales = read_transactions(spark, odd_tables)
    changes = read_transaction_changes(spark, odd_tables)
    first = changes.where("change_id <= 500")
    table_jobs.merge_change_feed(spark, scratch + "/t", sales, first)
    stepped = table_jobs.merge_change_feed(spark, scratch + "/t", sales, changes)
    assert_same(stepped.toPandas(), st.apply_changes(sales, changes).toPandas())


def test_incremental_load_goes_on_where_it_stopped(spark, scratch, odd_tables):
    sales = read_transactions(spark, odd_tables)
    root = scratch + "/load"
    middle = sales.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    at_once = sales.where(F.col("ingested_at") == F.lit(middle))
    early = sales.where(F.col("ingested_at") < F.lit(middle)).unionByName(at_once.limit(1))
    table_jobs.load_in_arrival_batches(spark, early, root, batch_days=200)
    late_twin = at_once.limit(1).withColumn("transaction_id", F.lit(-5).cast("bigint"))
    whole = sales.unionByName(late_twin)
    done = table_jobs.load_in_arrival_batches(spark, whole, root, batch_days=200)
    assert_same(done.toPandas(), st.latest_per_transaction(whole).toPandas())
    assert table_jobs.load_in_arrival_batches(spark, whole, root, batch_days=200).count() == done.count()


def test_small_batches_leave_the_snapshot_alone(spark, scratch):
    from ledgerlens.plans.stored_table import SnapshotTable
    table = SnapshotTable(spark, scratch + "/t")
    assert table.read() is None and not os.path.exists(scratch + "/t")
    table.commit(spark.range(100), "start")
    for k in range(5):
        table.append(spark.range(1), str(k))
        assert not table.worth_compacting(2)
    table.append(spark.range(30), "large")
    assert table.worth_compacting(2)


def test_partitioned_write_without_valid_rows(spark, scratch):
    sales = fixtures.sales(spark).where("false")
    table_jobs.write_by_period(sales, scratch + "/none")
    assert spark.read.schema(table_jobs.by_period(sales).schema).parquet(scratch + "/none").count() == 0


def test_dashboard_writes_four_reports_with_revenue_laws(spark, scratch, small_tables):
    summary = {r.report: r for r in dashboard.run(spark, table_path(small_tables, "transactions"),
                                                  scratch + "/dash").collect()}
    assert set(summary) == {"kpis", "top_products", "monthly_trend", "customer_segments"}
    assert summary["kpis"].row_count == 1 and summary["top_products"].row_count == 5
    assert summary["kpis"].revenue == summary["customer_segments"].revenue
    assert summary["top_products"].revenue <= summary["kpis"].revenue
    k = reports.kpis(read_transactions(spark, small_tables)).first()
    assert summary["kpis"].revenue == k.total_revenue


def test_update_table_compacts_and_skips_replayed_batches(spark, scratch):
    from ledgerlens.streaming.batches import latest_per_key, record_updates, update_table
    table = update_table(spark, scratch + "/updates", ["k"])
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("b", 5)], [("a", 3), ("c", 2)]]
    for batch_id, rows in enumerate(batches):
        record_updates(table, spark.createDataFrame(rows, "k string, n bigint"), batch_id, "chk", compact_every=2)
    record_updates(table, spark.createDataFrame([("a", 99)], "k string, n bigint"), 1, "chk", compact_every=2)
    got = {r.k: r.n for r in latest_per_key(spark, scratch + "/updates", ["k"]).collect()}
    assert got == {"a": 3, "b": 5, "c": 2}
    snapshot, deltas = table.live_versions()
    assert snapshot is not None and len(deltas) < 2


def test_dashboard_reads_kept_sales_and_lets_them_go(spark, scratch, small_tables, monkeypatch):
    plans, write_reports = [], dashboard.write_reports

    def watched(reports, out_dir):
        plans.extend(plan_text(report) for report in reports.values())
        return write_reports(reports, out_dir)

    monkeypatch.setattr(dashboard, "write_reports", watched)
    sales, before = table_path(small_tables, "transactions"), spark.sparkContext._jsc.getPersistentRDDs().size()
    kept, plain = (dashboard.run(spark, sales, f"{scratch}/{name}", cache_input=cached).collect()
                   for name, cached in (("kept", True), ("plain", False)))
    assert kept == plain
    assert ["InMemoryTableScan" in plan for plan in plans] == [True] * 4 + [False] * 4
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_dashboard_files_are_in_reading_order(spark, scratch, small_tables):
    import csv
    import glob
    dashboard.run(spark, table_path(small_tables, "transactions"), scratch + "/dash")
    trend = list(csv.DictReader(open(glob.glob(scratch + "/dash/monthly_trend/*.csv")[0])))
    assert [int(r["month"]) for r in trend] == sorted(int(r["month"]) for r in trend)
    top = list(csv.DictReader(open(glob.glob(scratch + "/dash/top_products/*.csv")[0])))
    revenue = [float(r["revenue"]) for r in top]
    assert revenue == sorted(revenue, reverse=True)


def test_update_table_refuses_another_stream(spark, scratch):
    import pytest
    from ledgerlens.streaming.batches import record_updates, update_table
    table = update_table(spark, scratch + "/updates", ["k"])
    record_updates(table, spark.createDataFrame([("a", 1)], "k string, n bigint"), 0, "first-checkpoint")
    with pytest.raises(ValueError):
        record_updates(table, spark.createDataFrame([("a", 2)], "k string, n bigint"), 0, "second-checkpoint")
