"""Bringing the analytic mirror in line with the warehouse, one order version at a time.

Daily counts can agree while both copies hold different orders. Here the current rows themselves are compared: an order
with its sale day and its flags is one version, however many rows repeat it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.config import CURRENT_END_DATE, DEFAULT, RunConfig
from crosstally.operators.warehouse import is_current
from crosstally.plans.runs import RunOutputs
from crosstally.sources import sinks
from crosstally.sources.tables import tables_of

FLAGS = ["is_test", "is_exclude"]
VERSION = ["client_id", "order_id", "date_of_sale", *FLAGS]
WAREHOUSE, MIRROR, BOTH = 1, 2, 3


def _versions() -> list[Column]:
    """The columns of a version; a flag without a value is not set."""
    return [*VERSION[:3], *(F.coalesce(F.col(name).cast("int") != 0, F.lit(False)).alias(name) for name in FLAGS)]


def _held_by(warehouse: DataFrame, mirror: DataFrame, keys: list[str]) -> DataFrame:
    """Which of the two copies hold each combination of ``keys``, nulls being equal."""
    both = warehouse.withColumn("held", F.lit(WAREHOUSE)).unionByName(mirror.withColumn("held", F.lit(MIRROR)))
    return both.groupBy(*keys).agg(F.bit_or("held").alias("held"))


def merchants_held(warehouse: DataFrame, mirror: DataFrame) -> DataFrame:
    """``client_id`` and ``held``: a merchant without any row in one copy, closed ones included, could not be read there."""
    return _held_by(warehouse.select("client_id"), mirror.select("client_id"), ["client_id"])


def version_differences(warehouse: DataFrame, mirror: DataFrame) -> DataFrame:
    """The versions that only one copy holds, each with the ``action`` that the mirror needs: insert or delete.

    Merchants that could not be read in either copy give no rows: an unreadable copy doesn't mean that all orders are gone.
    """
    current = [rows.filter(is_current()).select(*_versions()) for rows in (warehouse, mirror)]
    apart = _held_by(*current, VERSION).filter(F.col("held") != BOTH)
    readable = merchants_held(warehouse, mirror).filter(F.col("held") == BOTH)
    action = F.when(F.col("held") == WAREHOUSE, "insert").otherwise("delete")
    return apart.join(readable.select("client_id"), "client_id", "left_semi").select(*VERSION, action.alias("action"))


def repaired_mirror(mirror: DataFrame, differences: DataFrame) -> DataFrame:
    """``mirror`` after the ``differences`` are applied. Closed rows stay as they are."""
    gone = differences.filter(F.col("action") == "delete").select(*(F.col(c).alias(f"gone_{c}") for c in VERSION))
    same = [F.coalesce(mirror[c].cast("int") != 0, F.lit(False)) if c in FLAGS else mirror[c] for c in VERSION]
    matches = mirror["end_date"] == F.lit(CURRENT_END_DATE)
    for column, name in zip(same, VERSION, strict=True):
        matches &= column.eqNullSafe(F.col(f"gone_{name}"))
    new = differences.filter(F.col("action") == "insert").select(
        *(F.col(c).cast(mirror.schema[c].dataType).alias(c) for c in VERSION), F.lit(CURRENT_END_DATE).alias("end_date")
    )
    return mirror.join(gone, matches, "left_anti").unionByName(new, allowMissingColumns=True)


def run_mirror_repair(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> RunOutputs:
    """Store the differences and a repaired mirror, and compare that one with the warehouse again.

    ``unreadable`` lists the merchants left out. In a dry run no mirror is written. A repaired mirror that still differs is
    a ``RuntimeError``.
    """
    t = tables_of(source, path)
    folder = sinks.output_folder(t.spark, "mirror_differences", out_dir)
    rows = sinks.write_report(version_differences(t.order_versions, t.mirror_orders), folder)
    out = RunOutputs(rows, written={"differences": folder})
    held = merchants_held(t.order_versions, t.mirror_orders).filter(F.col("held") != BOTH)
    missing_in = F.when(F.col("held") == WAREHOUSE, "mirror_orders").otherwise("order_versions")
    folder = sinks.output_folder(t.spark, "mirror_unreadable", out_dir)
    out.outputs["unreadable"] = sinks.write_report(held.select("client_id", missing_in.alias("table_name")), folder)
    out.written["unreadable"] = folder
    if not cfg.dry_run:
        folder = sinks.output_folder(t.spark, "mirror_orders", out_dir)
        mirror = sinks.write_report(repaired_mirror(t.mirror_orders, rows), folder)
        if not version_differences(t.order_versions, mirror).isEmpty():
            raise RuntimeError(f"the repaired mirror in {folder} still differs from the warehouse")
        out.outputs["mirror"], out.written["mirror"] = mirror, folder
    return out


def mirror_repair(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every order version that the mirror lacks or holds in excess, after repairing it."""
    return run_mirror_repair(source, path, cfg).rows
