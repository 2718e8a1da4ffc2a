"""What multi-step jobs need from the cluster: stored intermediate tables, and this package on the executors."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.session import new_work_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet and return the written table.

    The copy cuts the lineage, survives lost executors and tells Spark its true
    size when it plans the next join. The folder is left to the retention rules
    of ``spark.checkpoint.dir``.
    """
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Needed where executors don't have it installed; harmless where they do.
    """
    context = spark.sparkContext
    if _shared_with.get("application") == context.applicationId:
        return
    package = Path(__file__).resolve().parents[1]
    archive = Path(tempfile.mkdtemp(prefix="ledgerlens-code-")) / f"{package.name}.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shared_with["application"] = context.applicationId


_shared_with: dict[str, str] = {}
