"""Writing reports, snapshots and decision tables.

Every write adds a new version under the target folder, in a folder of its own
named ``run_id=<id>``, so a write never deletes what a folder already holds.
Readers take the newest finished version: run ids sort by time, and a
half-written version has no mark of success.

Outputs go to a folder the caller names, or else under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``). A session without one gets a
fresh local folder only when it runs in local mode.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

RUN_COLUMN = "run_id"

#: Text comes back as it was: padded, empty, or with quotes and line breaks; null is written \\N.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "multiLine": True,
    "nullValue": "\\N",
}
_LOCAL_ROOT: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and stream checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="crosstally-")
    return _LOCAL_ROOT[key]


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """The job's own folder, under ``out_dir`` when given, else under the shared root."""
    return os.path.join(out_dir or os.path.join(shared_root(spark), "crosstally"), job)


def new_run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def version_path(folder: str, run_id: str) -> str:
    return f"{folder.rstrip('/')}/{RUN_COLUMN}={run_id}"


def write_version(df: DataFrame, folder: str, fmt: str = "parquet", run_id: str | None = None) -> str:
    """Write ``df`` as a new version of ``folder`` and return its run id.

    Spark adds a ``_SUCCESS`` file to a version once all its files are in place; readers see no version without one.
    """
    run_id = run_id or new_run_id()
    path = version_path(folder, run_id)
    if fmt == "parquet":
        df.write.parquet(path)
    elif fmt == "csv":
        df.write.options(header=True, **CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return run_id


def read_version(spark: SparkSession, folder: str, schema: StructType, run_id: str, fmt: str = "parquet") -> DataFrame:
    """Read one version of a folder back with its declared schema."""
    reader, path = spark.read.schema(schema), version_path(folder, run_id)
    return reader.options(header=True, **CSV_OPTIONS).csv(path) if fmt == "csv" else reader.parquet(path)


def run_ids(spark: SparkSession, folder: str) -> list[str]:
    """Run ids of the finished versions in ``folder``, oldest first (directory listing only)."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{RUN_COLUMN}="
    if not fs.exists(hpath):
        return []
    paths = [status.getPath() for status in fs.listStatus(hpath) if status.getPath().getName().startswith(prefix)]
    finished = [p for p in paths if fs.exists(p.suffix("/_SUCCESS"))]
    return sorted(p.getName().removeprefix(prefix) for p in finished)


def latest_version(
    spark: SparkSession, folder: str, schema: StructType, fmt: str = "parquet", below: str | None = None
) -> DataFrame:
    """The newest version of a folder, or the newest with a run id below ``below``."""
    ids = [run_id for run_id in run_ids(spark, folder) if below is None or run_id < below]
    if not ids:
        raise FileNotFoundError(folder)
    return read_version(spark, folder, schema, ids[-1], fmt)


def write_report(df: DataFrame, folder: str, fmt: str = "parquet", order: tuple[str, ...] = ()) -> DataFrame:
    """Save a report as a new version of ``folder`` and return it as read back from storage.

    With ``order``, its files, read by name, hold the rows in the order of these columns.
    """
    run_id = write_version(df.orderBy(*order) if order else df, folder, fmt)
    return read_version(df.sparkSession, folder, df.schema, run_id, fmt)


def write_observed(df: DataFrame, folder: str, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like :func:`write_report`, with aggregates of the rows that the write itself has told: the plan runs once."""
    told = Observation()
    stored = write_report(df.observe(told, *(value.alias(name) for name, value in metrics.items())), folder)
    return stored, told.get
