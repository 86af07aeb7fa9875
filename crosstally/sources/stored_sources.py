"""Inputs read straight from where they are stored: landed files in day folders, and one table for each merchant.

Only the folders that the asked days need are opened. A source that cannot be read in full is left out and reported, so
that it harms its own merchant alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crosstally.config import RunConfig
from crosstally.operators.landing import assign_sale_day
from crosstally.sources import sinks
from crosstally.sources.landing_files import TOP_FOLDERS, damaged_files, existing
from crosstally.sources.schemas import LANDING_SNAPSHOTS, TABLES, TENANT_TABLES

_DAY_FOLDER = r"/([^/]+)/(\d+)/(\d{4}/\d{2}/\d{2})/[^/]+$"
_TABLE = r"/(\d+)/[^/]+$"


@dataclass
class StoredRows:
    """Rows of the sources that could be read, and the files that could not: ``client_id``, ``source``, ``folder_day``, ``file``."""

    rows: DataFrame
    damaged: DataFrame


def _rows(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    """Rows of all files with their ``file``; files that cannot be read end early or give none."""
    if not folders:
        return spark.createDataFrame([], schema).withColumn("file", F.lit(""))
    return spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*folders).select("*", F.col("_metadata.file_path").alias("file"))


def _damage(spark: SparkSession, folders: list[str], name: str, client: Column, source: Column, day: Column) -> DataFrame:
    """The damaged files in ``folders`` and what they hold. The list is stored, as finding it takes reading every file."""
    found = damaged_files(spark, folders).select(client.alias("client_id"), source.alias("source"), day.alias("folder_day"), "file")
    return sinks.write_report(found, sinks.output_folder(spark, f"damaged_sources/{name}"))


def landing_folders(spark: SparkSession, root: str, cfg: RunConfig) -> list[str]:
    """The day folders that the days of ``cfg`` need: their own initial ones, and those of updates up to the run date."""
    start, end = cfg.window
    last = max(cfg.as_of, end)
    days = [start + dt.timedelta(days=k) for k in range((last - start).days + 1)]
    needed = {"initial": [d for d in days if d <= end], "updates": days}
    patterns = [f"{root.rstrip('/')}/{top}/*/{day:%Y/%m/%d}" for top, source in TOP_FOLDERS.items() for day in needed[source]]
    return existing(spark, patterns)


def read_landing(spark: SparkSession, root: str, cfg: RunConfig) -> StoredRows:
    """Landing rows of the days of ``cfg``, without those of merchant-days that need a damaged file.

    A damaged initial file concerns its own day, a damaged update file every day up to its own. ``file_path`` and
    ``row_index`` come from the file if it has them, else from where a row lies.
    """
    start, end = cfg.window
    folders = landing_folders(spark, root, cfg)
    sources = F.create_map(*(F.lit(x) for pair in TOP_FOLDERS.items() for x in pair))
    place = lambda n: F.regexp_extract("file", _DAY_FOLDER, n)
    located = {"client_id": place(2).cast("bigint"), "source": sources[place(1)], "folder_day": F.to_date(place(3), "yyyy/MM/dd")}
    damaged = _damage(spark, folders, "landing", *located.values())
    in_files = StructType([f for f in LANDING_SNAPSHOTS if f.name not in located])
    rows = _rows(spark, folders, in_files).withColumns(located)
    rows = rows.withColumn("file_path", F.coalesce("file_path", "file")).select(*LANDING_SNAPSHOTS.names)
    days = F.when(F.col("source") == "initial", F.array("folder_day")).otherwise(F.sequence(F.lit(start), F.greatest(F.lit(start), F.least("folder_day", F.lit(end)))))
    harmed = damaged.select("client_id", F.explode(days).alias("day")).distinct()
    kept = assign_sale_day(rows, start, end, cfg.as_of).join(harmed, ["client_id", "day"], "left_anti")
    return StoredRows(kept.select(*LANDING_SNAPSHOTS.names), damaged)


def read_merchant_tables(spark: SparkSession, root: str, name: str) -> StoredRows:
    """The tables ``<root>/<name>/<merchant>`` as one. A merchant with a damaged file has no rows, like one without a table."""
    folders = existing(spark, [f"{root.rstrip('/')}/{name}/*"])
    merchant = F.regexp_extract("file", _TABLE, 1).cast("bigint")
    damaged = _damage(spark, folders, name, merchant, F.lit(name), F.lit(None).cast("date"))
    in_files = StructType([f for f in TABLES[name] if f.name != "client_id"])
    rows = _rows(spark, folders, in_files).withColumn("client_id", merchant)
    return StoredRows(rows.join(damaged.select("client_id").distinct(), "client_id", "left_anti").select(*TABLES[name].names), damaged)


def read_all(spark: SparkSession, root: str, cfg: RunConfig) -> dict[str, StoredRows]:
    """Landing rows from ``<root>/landing``, and the copy tables from ``<root>/<table>``, by table name."""
    tables = {name: read_merchant_tables(spark, root, name) for name in TENANT_TABLES}
    return tables | {"landing_snapshots": read_landing(spark, f"{root.rstrip('/')}/landing", cfg)}
