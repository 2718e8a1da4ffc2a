"""Physical plans: pushdown, pruning, broadcast, partial aggregation and top-k."""

from ledgerlens.operators import ranking, reports, rows, words
from ledgerlens.sources.tables import read_product_costs, read_text_lines, read_transactions
from tests.support import plan_text


def test_date_category_filters_reach_the_scan(spark, small_tables):
    plan = plan_text(rows.count_date_category(read_transactions(spark, small_tables)))
    assert "EqualTo(category,Electronics)" in plan and "GreaterThanOrEqual(date,2023-06-01)" in plan
    assert "ReadSchema: struct<category:string,date:string>" in plan


def test_price_floor_pushed_and_columns_pruned(spark, small_tables):
    plan = plan_text(reports.filtered_product_revenue(read_transactions(spark, small_tables)))
    assert "GreaterThan(price,100.0)" in plan
    assert "ReadSchema: struct<product:string,price:double,quantity:bigint>" in plan


def test_reports_combine_before_shuffle(spark, small_tables):
    plan = plan_text(reports.customer_segments(read_transactions(spark, small_tables)))
    assert "partial_sum" in plan and "hashpartitioning(customer_id" in plan


def test_catalogue_join_broadcasts(spark, small_tables):
    plan = plan_text(rows.unit_profit(read_transactions(spark, small_tables), read_product_costs(spark, small_tables)))
    assert "BroadcastHashJoin" in plan


def test_top_k_does_not_sort_everything(spark, small_tables):
    assert "TakeOrderedAndProject" in plan_text(reports.top_products(read_transactions(spark, small_tables)))
    assert "TakeOrderedAndProject" in plan_text(words.top_words(read_text_lines(spark, small_tables)))


def test_top_k_per_group_limits_before_shuffle(spark, small_tables):
    df = ranking.top_customers_by_month(read_transactions(spark, small_tables))
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_native_operators_run_no_python(spark, small_tables):
    sales = read_transactions(spark, small_tables)
    for df in (reports.kpis(sales), rows.price_tiers(sales), words.word_count(read_text_lines(spark, small_tables))):
        plan = plan_text(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_redistribution_is_reused_by_grouping(spark, small_tables):
    plan = plan_text(reports.repartitioned_customer_totals(read_transactions(spark, small_tables), parts=10))
    assert "hashpartitioning(customer_id#" in plan and ", 10)" in plan
    assert plan.count("Exchange (") == 2


def test_stored_table_read_keeps_untouched_rows_without_shuffling_them(spark, scratch, small_tables):
    from ledgerlens.operators import sales_tables as st
    from ledgerlens.plans.stored_table import SnapshotTable
    table = SnapshotTable(spark, scratch + "/t", resolve=st.latest_per_transaction, keys=["transaction_id"])
    sales = read_transactions(spark, small_tables)
    table.commit(st.latest_per_transaction(sales), marker="0")
    table.append(sales.limit(5), marker="1")
    plan = plan_text(table.read())
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "LeftSemi" in plan


def test_single_file_csv_keeps_aggregation_parallel(spark, small_tables, scratch):
    import glob
    from ledgerlens.sources.files import write_csv
    segments = reports.customer_segments(read_transactions(spark, small_tables).repartition(4))
    write_csv(segments, scratch + "/one", single_file=True)
    assert len(glob.glob(scratch + "/one/*.csv")) == 1
    plan = plan_text(segments.repartition(1))
    assert "hashpartitioning(customer_id" in plan and "SinglePartition" in plan


def test_period_write_rebalances_by_period(spark, small_tables):
    from ledgerlens.operators import sales_tables as st
    df = st.with_period(st.valid_sales(read_transactions(spark, small_tables))).hint("rebalance", "year", "month")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_text(df)
