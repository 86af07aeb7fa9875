"""Landed order files, read from their day folders.

Files lie under ``processed/<merchant>/<year>/<month>/<day>`` and, when they were fetched again later, under
``processedupdated/...``. They hold only what the API gave, so merchant, day and source come from where a file lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crosstally.sources import sinks
from crosstally.sources.schemas import LANDING_FILE_COLUMNS

TOP_FOLDERS = {"processed": "initial", "processedupdated": "updates"}
FILE_SCHEMA = StructType([StructField(c, StringType()) for c in LANDING_FILE_COLUMNS])
_PLACE = r"/(\d+)/(\d{4}/\d{2}/\d{2})/[^/]+$"


def existing(spark: SparkSession, patterns: list[str]) -> list[str]:
    """Those of some patterns that any folder fits; only names are read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return [p for p in patterns if len(hpath(p).getFileSystem(conf).globStatus(hpath(p)) or [])]


def _is_damaged(content: pa.Buffer) -> bool:
    """Whether a Parquet file cannot be read to its end."""
    try:
        for _ in pq.ParquetFile(pa.BufferReader(content)).iter_batches():
            pass
    except (pa.ArrowException, OSError, EOFError):
        return True
    return False


def damaged_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``file`` of every file in ``folders``, or below them, that cannot be read in full."""
    if not folders:
        return spark.createDataFrame([], "file string")

    def damaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_is_damaged(content.as_buffer()) for content in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("file").filter(pa.array(found, pa.bool_()))], ["file"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders)
    return files.select(F.col("path").alias("file"), "content").mapInArrow(damaged, "file string")


def _tops(spark: SparkSession, root: str) -> dict[str, str]:
    """The top folders that exist, with the source that each stands for."""
    paths = {f"{root.rstrip('/')}/{top}": source for top, source in TOP_FOLDERS.items()}
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return {p: source for p, source in paths.items() if hpath(p).getFileSystem(conf).exists(hpath(p))}


def read_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every landed file with its ``client_id``, ``folder_day``, ``source`` and ``file``.

    Columns are matched by name, and one that a file lacks is null. Unreadable files end early or give no rows, and stop
    nothing; :func:`load_landing_folder` lists them.
    """
    schema = "client_id bigint, folder_day date, source string, file string, " + ", ".join(f"{c} string" for c in LANDING_FILE_COLUMNS)
    out = spark.createDataFrame([], schema)
    for path, source in _tops(spark, root).items():
        reader = spark.read.schema(FILE_SCHEMA).options(recursiveFileLookup=True, ignoreCorruptFiles=True, pathGlobFilter="*.parquet")
        file = F.col("_metadata.file_path")
        out = out.unionByName(
            reader.parquet(path).select(
                F.regexp_extract(file, _PLACE, 1).cast("bigint").alias("client_id"),
                F.to_date(F.regexp_extract(file, _PLACE, 2), "yyyy/MM/dd").alias("folder_day"),
                F.lit(source).alias("source"),
                file.alias("file"),
                *LANDING_FILE_COLUMNS,
            )
        )
    return out


def load_landing_folder(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Load the day folders into one table, write it, and write the list of files that can't be read in full beside it."""
    loaded = sinks.write_report(read_landing_files(spark, root), sinks.output_folder(spark, "landing_rows", out_dir))
    sinks.write_report(damaged_files(spark, list(_tops(spark, root))), sinks.output_folder(spark, "damaged_landing_files", out_dir))
    return loaded.drop("file")
