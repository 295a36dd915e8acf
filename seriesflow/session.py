"""Session helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, models and stream checkpoints below it, so every
    executor can read them back after a task or executor is lost.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/seriesflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, not local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_PER_TASK = 200_000


def tasks_for(table: DataFrame) -> int:
    """Number of partitions for shuffles of a stored table's rows that bounds the rows of each.

    Adaptive execution merges partitions by their compressed size, so tasks over narrow rows
    would hold millions of them; a number given to ``repartition`` is kept. Counting a stored
    table reads file footers only. Fewer partitions than the session's default would make
    later joins deal the rows again.
    """
    default = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(default, 1 + table.count() // ROWS_PER_TASK)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``seriesflow`` importable in Python workers (like ``--py-files``).

    Jobs that run Python on executors call this once per application; Spark
    serves the archive to every executor.
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import seriesflow

    pkg = os.path.dirname(os.path.abspath(seriesflow.__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="seriesflow-pkg-"), "seriesflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def spread_for_fits(df: DataFrame, keys) -> DataFrame:
    """Hash-partition by ``keys`` into twice as many partitions as cores before per-series fits.

    Series fits are heavy in compute but light in bytes, so adaptive execution
    would otherwise coalesce them into a few tasks; an explicit partition count
    is never coalesced, and two partitions per core even out uneven fit costs.
    The count is kept different from ``spark.sql.shuffle.partitions`` so the
    planner cannot fold this exchange into an earlier one on the same key.
    """
    spark = df.sparkSession
    n = max(2, 2 * spark.sparkContext.defaultParallelism)
    if str(n) == spark.conf.get("spark.sql.shuffle.partitions"):
        n += 1
    return df.repartition(n, *keys)
