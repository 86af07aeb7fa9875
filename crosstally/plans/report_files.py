"""The daily run's full report for people: one sorted file set a feed, with all layers' counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEEDS, RunConfig
from crosstally.functions.expressions import match_pct
from crosstally.plans import reconcile, runs
from crosstally.sources import sinks
from crosstally.sources.tables import Tables, tables_of

KEYS = ["client_id", "day"]
LANDING = ("landing_total", "landing_test", "landing_non_test")
MIRRORS = ("warehouse_distinct", "mirror_distinct", "sync_pct", "enriched_distinct", "enriched_pct")


def missing_counts(t: Tables, cfg: RunConfig, feed: str) -> DataFrame:
    """For each merchant-day of a feed, ``missing``: the first count that its core check found unavailable, if any."""
    if feed == "Sticky":
        rows = reconcile.sticky_inputs(t, cfg=cfg)
        checks = {"feed": F.col("feed_count").isNull(), "landing": ~F.coalesce("available", F.lit(False)), "warehouse": F.col("matched_rows").isNull()}
    elif feed == "Paysight":
        rows = reconcile.paysight_inputs(t, cfg=cfg)
        checks = {"feed": F.col("feed_total").isNull() | F.col("feed_count").isNull(), "warehouse": F.lit(True)}
    else:
        rows = reconcile.two_way_inputs(t, cfg=cfg, feed=feed)
        checks = {"feed": F.col("feed_count").isNull(), "warehouse": F.lit(True)}
    return rows.select(*KEYS, F.coalesce(*(F.when(gone, F.lit(name)) for name, gone in checks.items())).alias("missing"))


def numbered_by_merchant(rows: DataFrame) -> DataFrame:
    """``rows`` with ``line``, their place in their feed by merchant and day. Only one row a merchant meets the others."""
    sizes = rows.groupBy("feed", "client_id").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("feed").orderBy("client_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("feed", "client_id").orderBy("day"))
    return rows.join(sizes.select("feed", "client_id", before.alias("before")), ["feed", "client_id"]).withColumn("line", F.col("before") + own).drop("before")


def full_report(t: Tables, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every merchant-day of the daily run with the counts of all layers and the percentages between them.

    ERROR rows have no counts but tell in ``error`` which one was missing. Dates are written ``MM/DD/YYYY``.
    """
    daily = runs.run_all_feeds(t, cfg=cfg).rows
    landing = reconcile.sticky_three_way(t, cfg=cfg).select(*KEYS, *LANDING, F.lit("Sticky").alias("feed"))
    missing = reduce(DataFrame.unionByName, (missing_counts(t, cfg, feed).withColumn("feed", F.lit(feed)) for feed in FEEDS))
    mirrors = t.derived(reconcile.mirror_key(cfg), lambda: reconcile.mirror_reconciliation(t, cfg=cfg))
    rows = daily.join(landing, ["feed", *KEYS], "left").join(missing, ["feed", *KEYS], "left").join(mirrors.select(*KEYS, *MIRRORS), KEYS, "left")
    known = F.col("status") != "ERROR"
    total, non_test, feed_count, warehouse = (F.col(c) for c in ("landing_total", "landing_non_test", "feed_count", "warehouse_count"))
    either = F.greatest(non_test, warehouse) > 0
    out = {
        "client_name": F.col("client_name"),
        "date": F.date_format("day", "MM/dd/yyyy"),
        **{c: F.when(known, F.col(c)) for c in ("feed_count", *LANDING, "warehouse_count")},
        "feed_landing_pct": F.when(known, F.try_divide(total * 100.0, feed_count)),
        "landing_warehouse_pct": F.when(known & either, match_pct(non_test, warehouse)),
        "feed_warehouse_pct": F.when(known, match_pct(feed_count, warehouse)),
        **{c: F.when(known, F.col(c)) for c in MIRRORS},
        "status": F.col("status"),
        "error": F.when(~known, F.col("missing")),
    }
    return numbered_by_merchant(rows).select("feed", F.col("line").cast("bigint").alias("line"), "client_id", *(v.alias(k) for k, v in out.items()))


def full_report_files(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Write the full report of each feed as CSV with a header row, in the order of its lines, and read all of them back."""
    t = tables_of(source, path)
    report = full_report(t, cfg)
    stored = sinks.write_report(report, sinks.output_folder(t.spark, "full_report/rows", out_dir))  # one run for all files
    files = (
        sinks.write_report(stored.filter(F.col("feed") == feed), sinks.output_folder(t.spark, f"full_report/{feed}", out_dir), "csv", order=("line",))
        for feed in FEEDS
    )
    return reduce(DataFrame.unionByName, files)
