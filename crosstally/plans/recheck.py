"""Checking chosen days again, from stored sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from crosstally.config import RunConfig
from crosstally.plans import reconcile
from crosstally.plans.runs import RunOutputs, store_shared_checks
from crosstally.sources import sinks, stored_sources
from crosstally.sources.tables import Tables


def recheck_days(tables: Tables, root: str, cfg: RunConfig, out_dir: str | None = None) -> RunOutputs:
    """Verify the days of ``cfg`` for all feeds from the sources under ``root``, see :func:`stored_sources.read_all`.

    Merchants, credentials and CRM responses come from ``tables``. An unreadable table is an unavailable copy, and a
    merchant-day that needs an unreadable landing file has no landing. The output ``damaged`` lists all such files with
    their merchants. Other merchants' rows are those of a run over sound sources.

    The sources lie in many small files, and the checks read each table several times. So every file is read once, and
    the checks start from what it gave, stored as one table.
    """
    spark = tables.spark
    cfg.window  # rejects wrong dates before any file is read
    stored = stored_sources.read_all(spark, root, cfg)
    damaged = reduce(DataFrame.unionByName, (found.damaged for found in stored.values()))
    folder = sinks.output_folder(spark, "recheck/damaged", out_dir)
    sound = {name: sinks.write_report(found.rows, sinks.output_folder(spark, f"recheck/{name}", out_dir)) for name, found in stored.items()}
    read = tables.replace(**sound)
    store_shared_checks(read, cfg, out_dir)
    out = RunOutputs(reconcile.verify_all_feeds(read, cfg=cfg))
    out.outputs["damaged"] = sinks.write_report(damaged, folder, order=("client_id", "source", "file"))
    out.written["damaged"] = folder
    return out
