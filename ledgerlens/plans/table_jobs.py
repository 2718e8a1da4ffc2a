"""Jobs that maintain the sales table: ingest with quarantine, de-duplication, change merges,
incremental loads and a period-partitioned copy."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import sales_tables as st
from ledgerlens.plans.stored_table import SnapshotTable
from ledgerlens.session import new_work_dir
from ledgerlens.sources import schemas
from ledgerlens.sources.files import write_parquet
from ledgerlens.sources.tables import read_declared, read_transaction_changes, read_transactions, table_path


LOG = logging.getLogger(__name__)


@dataclass
class IngestCounts:
    valid: int
    quarantined: int


def ingest(spark: SparkSession, sales_path: str, valid_path: str, quarantine_path: str) -> IngestCounts:
    """Read raw sales with the declared schema, write valid rows and quarantined rows with a reason.

    Both outputs replace earlier ones, so a rerun gives the same result. The
    counts are observed while writing, with no extra pass over the data.
    """
    sales = read_declared(spark, sales_path, schemas.TRANSACTIONS)
    seen_valid, seen_bad = Observation("valid"), Observation("quarantined")
    write_parquet(st.valid_sales(sales).observe(seen_valid, F.count(F.lit(1)).alias("rows")), valid_path)
    write_parquet(st.quarantined_sales(sales).observe(seen_bad, F.count(F.lit(1)).alias("rows")), quarantine_path)
    return IngestCounts(valid=seen_valid.get["rows"], quarantined=seen_bad.get["rows"])


def ingested_valid_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the sales table into a new folder and return the valid rows read back."""
    root = new_work_dir(spark, "ingest")
    counts = ingest(spark, table_path(tables_dir, "transactions"), f"{root}/valid", f"{root}/quarantine")
    LOG.info("ingested %d valid and %d quarantined sales into %s", counts.valid, counts.quarantined, root)
    return spark.read.parquet(f"{root}/valid")


def by_period(sales: DataFrame) -> DataFrame:
    """Valid sales with the year and month of the sale."""
    return st.with_period(st.valid_sales(sales))


def write_by_period(sales: DataFrame, path: str) -> None:
    """Write valid sales partitioned by sale year and month, replacing earlier output.

    Rows are rebalanced by period first: without it every task would write a
    small file for each month its rows touch (late arrivals make that most
    months). Adaptive execution splits a large month over several tasks and
    merges small ones, so files come out near the advisory partition size.
    """
    periods = by_period(sales).hint("rebalance", "year", "month")
    write_parquet(periods, path, partition_by=["year", "month"])


def period_partitioned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write valid sales partitioned by year and month to a new folder and read them back."""
    target = new_work_dir(spark, "sales-by-period")
    sales = read_transactions(spark, tables_dir)
    write_by_period(sales, target)
    return spark.read.schema(by_period(sales).schema).parquet(target)


def deduplicated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction id: the latest arrival, ties to the greatest values."""
    return st.latest_per_transaction(read_transactions(spark, tables_dir))


def versioned_sales_table(spark: SparkSession, table_root: str) -> SnapshotTable:
    """The stored sales table of versioned rows, resolved to one winning version per id."""
    return SnapshotTable(spark, table_root, resolve=st.merge_versions, keys=["transaction_id"])


def merge_change_feed(spark: SparkSession, table_root: str, sales: DataFrame, changes: DataFrame,
                      compact_every: int = 8) -> DataFrame:
    """Merge a change feed into the stored sales table at ``table_root`` and return its live rows.

    A new table starts from the de-duplicated sales. The changes not yet merged
    are written as one delta of winning versions; the log marker holds the
    greatest change id merged, so a rerun with the same feed finds nothing
    newer to do. The feed is expected in change id order, as it is produced.
    """
    table = versioned_sales_table(spark, table_root)
    if table.last_commit() is None:
        table.commit(st.as_versioned_base(st.latest_per_transaction(sales)), marker="")
    last = table.last_commit()
    newest = changes.agg(F.max("change_id")).first()[0]
    if newest is not None and (last.marker == "" or int(last.marker) < newest):
        fresh = changes if last.marker == "" else changes.where(F.col("change_id") > int(last.marker))
        table.append(st.merge_versions(st.as_versioned_changes(fresh)), marker=str(newest))
        if table.worth_compacting(compact_every):
            table.compact(marker=str(newest))
    return st.current_rows(table.read())


def upserted_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into a new stored copy of the sales table."""
    return merge_change_feed(spark, new_work_dir(spark, "sales-upsert"), read_transactions(spark, tables_dir),
                             read_transaction_changes(spark, tables_dir))


DAY_MICROS = 86_400_000_000


def load_in_arrival_batches(spark: SparkSession, sales: DataFrame, table_root: str, batch_days: int = 365,
                            compact_every: int = 4) -> DataFrame:
    """Load sales into a de-duplicated stored table in batches of ``batch_days`` of arrival time.

    Each batch, de-duplicated on its own, is committed as a delta together with
    the arrival time reached and how many rows had exactly that time. A restarted
    load goes on from there. If more rows with that time have come since, it reads
    that instant again; de-duplication absorbs the repeats. Returns the stored table.
    """
    table = SnapshotTable(spark, table_root, resolve=st.latest_per_transaction, keys=["transaction_id"])
    arrival = F.unix_micros("ingested_at")
    first, final = sales.agg(F.min(arrival), F.max(arrival)).first()
    if first is not None:
        lower = first - 1
        last = table.last_commit()
        if last is not None:
            reached, known = map(int, last.marker.split(":"))
            lower = reached - int(sales.where(arrival == reached).count() > known)
        while lower < final:
            upper = min(lower + batch_days * DAY_MICROS, final)
            batch = sales.where((F.col("ingested_at") > F.timestamp_micros(F.lit(lower)))
                                & (F.col("ingested_at") <= F.timestamp_micros(F.lit(upper))))
            marker = f"{upper}:{batch.where(arrival == upper).count()}"
            table.append(st.latest_per_transaction(batch), marker=marker)
            if table.worth_compacting(compact_every):
                table.compact(marker=marker)
            lower = upper
    stored = table.read()
    return stored if stored is not None else sales.limit(0)


def incrementally_loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales table in yearly arrival batches into a new stored table."""
    return load_in_arrival_batches(spark, read_transactions(spark, tables_dir), new_work_dir(spark, "sales-load"))
