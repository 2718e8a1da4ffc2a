"""A Parquet table folder with snapshots, small delta folders and a commit log.

Each batch of changes is written as its own delta folder and then recorded in
the commit log, so a batch costs time in proportion to its own size, not the
table's. Readers take the latest snapshot plus the deltas committed after it
and resolve them with the caller's rule (for sales: one winning row per id).
Once a few deltas add up to a fixed share of the snapshot, the resolved table
is written as a new snapshot (compaction). Reading a table writes nothing.

A job that stops half way leaves an unrecorded folder, which the next run
overwrites, so a batch is never applied twice. The log also records how far
the input has been consumed (a ``marker``), so a restarted job resumes after
the last committed batch. Everything goes through Spark's own readers and
writers, so the folder can live on any file system the cluster shares.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version BIGINT, marker STRING, kind STRING, rows BIGINT"
SNAPSHOT, DELTA = "snapshot", "delta"


class Commit(NamedTuple):
    version: int
    marker: str
    kind: str
    rows: int


class SnapshotTable:
    """A stored table; ``resolve`` turns candidate rows into the table's rows (one per key).

    With ``keys``, reads resolve only the snapshot rows whose key occurs in a
    pending delta: the other snapshot rows are kept as they are (an anti join
    on the deltas' keys), so a read scans the snapshot but shuffles only in
    proportion to the deltas when their key set is small enough to broadcast.
    """

    def __init__(self, spark: SparkSession, root: str, resolve: Callable[[DataFrame], DataFrame] | None = None,
                 keys: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.resolve = resolve or (lambda df: df)
        self.keys = keys
        # Commits from the latest snapshot on, read once; a table has a single
        # writer, which keeps this list current as it commits.
        self._commits: list[Commit] | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def path(self, version: int, kind: str) -> str:
        return f"{self.root}/{kind}={version:08d}"

    def _live_commits(self) -> list[Commit]:
        if self._commits is None:
            try:
                log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                log = self.spark.createDataFrame([], LOG_SCHEMA)
            snapshot = log.where(F.col("kind") == SNAPSHOT).agg(F.max("version")).first()[0]
            if snapshot is not None:
                log = log.where(F.col("version") >= snapshot)
            self._commits = sorted(Commit(r.version, r.marker, r.kind, r.rows) for r in log.collect())
        return self._commits

    def last_commit(self) -> Commit | None:
        """The latest commit record (``version``, ``marker``, ``kind``), or None for a new table."""
        commits = self._live_commits()
        return commits[-1] if commits else None

    def live_versions(self) -> tuple[int | None, list[int]]:
        """The latest snapshot version and the delta versions committed after it."""
        commits = self._live_commits()
        snapshot = commits[0].version if commits and commits[0].kind == SNAPSHOT else None
        return snapshot, [c.version for c in commits if c.kind == DELTA]

    def read(self) -> DataFrame | None:
        """The resolved table: latest snapshot plus later deltas, or None for a new table."""
        snapshot, deltas = self.live_versions()
        base = self.spark.read.parquet(self.path(snapshot, SNAPSHOT)) if snapshot is not None else None
        if not deltas:
            return base
        pending = self.spark.read.parquet(*[self.path(v, DELTA) for v in deltas])
        if base is None:
            return self.resolve(pending)
        if not self.keys:
            return self.resolve(base.unionByName(pending))
        touched = pending.select(*self.keys).distinct()
        same_key = [base[k].eqNullSafe(touched[k]) for k in self.keys]
        kept = base.join(touched, same_key, "left_anti")
        revised = base.join(touched, same_key, "left_semi")
        return kept.unionByName(self.resolve(revised.unionByName(pending)))

    def _write(self, df: DataFrame, version: int, marker: str, kind: str) -> None:
        """Write the rows of a commit, then record it with their number."""
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(version, kind))
        self._record(version, marker, kind, seen.get["rows"])

    def _record(self, version: int, marker: str, kind: str, rows: int) -> None:
        record = self.spark.range(1, numPartitions=1).select(
            F.lit(version).cast("bigint").alias("version"), F.lit(marker).alias("marker"), F.lit(kind).alias("kind"),
            F.lit(rows).cast("bigint").alias("rows"))
        record.write.mode("append").json(self.log_path)
        commit = Commit(version, marker, kind, rows)
        self._commits = [commit] if kind == SNAPSHOT else self._live_commits() + [commit]

    def _next_version(self) -> int:
        last = self.last_commit()
        return 0 if last is None else last.version + 1

    def commit(self, df: DataFrame, marker: str) -> int:
        """Write ``df`` as a full snapshot, then record it; returns its version."""
        version = self._next_version()
        self._write(df, version, marker, SNAPSHOT)
        return version

    def append(self, df: DataFrame, marker: str) -> int:
        """Write ``df`` as a delta, then record it; returns its version."""
        version = self._next_version()
        self._write(df, version, marker, DELTA)
        return version

    def compact(self, marker: str) -> int | None:
        """Write the resolved table as a new snapshot when deltas are pending."""
        _, deltas = self.live_versions()
        if not deltas:
            return None
        return self.commit(self.read(), marker)

    def worth_compacting(self, least_deltas: int, share: float = 0.25) -> bool:
        """Whether so many deltas are pending, and they add up to ``share`` of the snapshot's rows.

        The second test keeps small batches from rewriting a large table each time.
        """
        commits = self._live_commits()
        rows = {kind: sum(c.rows for c in commits if c.kind == kind) for kind in (SNAPSHOT, DELTA)}
        return self.pending_deltas() >= least_deltas and rows[DELTA] >= share * rows[SNAPSHOT]

    def pending_deltas(self) -> int:
        return len(self.live_versions()[1])
