"""Session-level helpers: shipping the package, shared folders and checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PKG_DIR = os.path.dirname(os.path.abspath(__file__))
_SHIPPED: set[str] = set()

# A side is broadcast only when a measured bound says it fits.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Spark hands pages to Python in Arrow batches, by default of 10,000 rows. What a worker makes of a batch takes many times its size.
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
PYTHON_BATCH_BYTES = 4 * 1024 * 1024


def ship_package(spark: SparkSession) -> None:
    """Make ``versemill`` importable on executors (once per SparkContext)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    build_dir = tempfile.mkdtemp(prefix="versemill-pyfiles-")
    archive = os.path.join(build_dir, "versemill.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(_PKG_DIR):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(_PKG_DIR)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def bound_python_batches(spark: SparkSession) -> None:
    """Have Python workers parse pages a few MB at a time. A bound that the session has set already stays."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(PYTHON_BATCH_BYTES))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode (one machine, so any local
    folder is shared), a fresh folder is created and made the checkpoint
    folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="versemill-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written under the shared folder and read back, so that later steps neither repeat its work nor lose it."""
    path = new_run_dir(df.sparkSession, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured_size(df: DataFrame, columns: list[str] | None = None) -> tuple[int, int]:
    """(rows, approximate bytes) of a DataFrame, measured by one aggregate pass."""
    cols = columns or df.columns
    size = sum(
        (F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + F.lit(8) for c in cols),
        F.lit(0),
    )
    row = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast only when the measured size is under ``max_bytes``.

    Above the bound the plain DataFrame is returned, so the join falls back to
    a shuffle join (which adaptive execution may still convert at run time).
    """
    _, nbytes = measured_size(df)
    return F.broadcast(df) if nbytes <= max_bytes else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a freshly read table over the cluster when it has fewer splits than cores.

    Small tables are read as one partition; heavy per-row Python work on them
    would otherwise run in a single task. Tables already split are returned
    unchanged, so large inputs take no extra shuffle. Use it on scans only:
    counting the partitions of a plan with shuffles would run those shuffles.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df if have >= want else df.repartition(want)
