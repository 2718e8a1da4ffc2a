"""Streaming jobs on hand-made arrivals."""

import datetime as dt

from ledgerlens.sources import schemas
from ledgerlens.streaming import aggregates, alerts
from ledgerlens.streaming.batches import run_available

T0 = dt.datetime(2024, 1, 1)


def land(spark, rows, landing):
    spark.createDataFrame(rows, schemas.TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)


def sale(tid, day, price=10.0):
    return (tid, "C", "P", "X", price, 1, day, T0)


def test_daily_revenue_finalises_days_and_drops_too_late_rows(spark, scratch):
    landing, out, chk = scratch + "/in", scratch + "/out", scratch + "/chk"
    land(spark, [sale(1, "2024-01-01"), sale(2, "2024-01-02"), sale(3, "bad")], landing)
    land(spark, [sale(4, "2024-01-05"), sale(5, "2024-01-01", 5.0)], landing)     # within the allowance
    land(spark, [sale(6, "2024-03-01")], landing)                                 # moves the watermark on
    land(spark, [sale(9, "2024-03-02")], landing)
    land(spark, [sale(7, "2024-01-02", 99.0)], landing)                           # too late: dropped
    land(spark, [sale(8, "2024-04-15")], landing)                                 # finalises 2024-03-01
    run_available(aggregates.start_final_daily_revenue(spark, landing, out, chk, "30 days", files_per_batch=1))
    got = {r.day: (r.revenue, r.transactions) for r in spark.read.parquet(out).collect()}
    assert got == {dt.date(2024, 1, 1): (15.0, 2), dt.date(2024, 1, 2): (10.0, 1), dt.date(2024, 1, 5): (10.0, 1),
                   dt.date(2024, 3, 1): (10.0, 1), dt.date(2024, 3, 2): (10.0, 1)}


def test_monthly_revenue_counts_late_rows_in_their_month(spark, scratch):
    landing, out, chk = scratch + "/in", scratch + "/out", scratch + "/chk"
    land(spark, [sale(1, "2024-01-01"), sale(2, "2024-02-01")], landing)
    land(spark, [sale(3, "2023-01-01", 1.0), sale(4, "2024-01-31", 2.5)], landing)
    run_available(aggregates.start_monthly_revenue(spark, landing, out, chk, files_per_batch=1))
    got = {(r.year, r.month): (r.revenue, r.transactions) for r in aggregates.monthly_revenue(spark, out).collect()}
    assert got == {(2024, 1): (12.5, 2), (2024, 2): (10.0, 1), (2023, 1): (1.0, 1)}


def test_spending_alerts_come_once_across_restarts(spark, scratch):
    landing, out, chk = scratch + "/in", scratch + "/out", scratch + "/chk"

    def arrive(*rows):
        """Sales from (id, customer, price, minutes after midnight), landed and processed."""
        land(spark, [(i, c, "P", "X", price, 1, "2024-01-01", T0 + dt.timedelta(minutes=at)) for i, c, price, at in rows], landing)
        run_available(alerts.start_spend_alerts(spark, landing, out, chk, limit=100, files_per_batch=1))
        return {(r.customer_id, r.day.day): ((r.alerted_at - T0).total_seconds() / 60, r.spend)
                for r in alerts.spend_alerts(spark, out).collect()}

    assert arrive((1, " a ", 60.0, 1), (1, "A", 70.0, 1), (1, "A", 90.0, 5), (2, "A", 30.0, 6), (3, None, 999.0, 6),
                  (4, "A", None, 6), (5, "A", float("nan"), 6), (6, " ", 999.0, 6)) == {}   # exactly the limit
    assert arrive((7, "A", 0.5, 9), (8, "B", 500.0, 9)) == {("A", 1): (9, 100.5), ("B", 1): (9, 500.0)}
    assert arrive((9, "A", -50.0, 10), (8, "B", 500.0, 11)) == {("A", 1): (9, 100.5), ("B", 1): (9, 500.0)}
    next_day = arrive((10, "A", 100.0, 1441), (11, "A", 1.0, 1442))
    assert next_day == {("A", 1): (9, 100.5), ("B", 1): (9, 500.0), ("A", 2): (1442, 101.0)}


def test_open_sales_are_compacted(spark, scratch, monkeypatch):
    monkeypatch.setattr(alerts, "COMPACT_EVERY", 2)
    for k in range(5):
        land(spark, [(k, "A", "P", "X", 30.0, 1, "2024-01-01", T0 + dt.timedelta(hours=k))], scratch + "/in")
    run_available(alerts.start_spend_alerts(spark, scratch + "/in", scratch + "/out", scratch + "/chk", 100, files_per_batch=1))
    assert [(r.alerted_at, r.spend) for r in alerts.spend_alerts(spark, scratch + "/out").collect()] == [
        (T0 + dt.timedelta(hours=3), 120.0)]
