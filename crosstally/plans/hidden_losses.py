"""Merchants that pass day by day and still lose too many orders over the whole window.

The daily tolerance lets a few orders go missing each day. Chance loses some on one day and none on the next; a fault that
loses the same few every day stays below the tolerance forever. The tolerance grows more slowly than the number of orders, so
applied once to the sum of all days it tells the two apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.functions.expressions import allowed_mismatches
from crosstally.plans.reconcile import core_check
from crosstally.sources import sinks
from crosstally.sources.tables import tables_of

#: Feeds checked by counts. Paysight is checked by a share, which days that pass can't miss together.
COUNTED_FEEDS = ("Sticky", "Konnektive", "VRIO")


def losses_over_window(days: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per feed and merchant from the core checks of its ``days``; only those that passed count.

    A surplus on one day offsets a loss on another. Sticky's orders are those landed without tests, since its feed counts
    tests too.
    """
    expected = F.when(F.col("feed") == "Sticky", F.col("landing_non_test")).otherwise(F.col("feed_count"))
    sums = days.filter(F.col("core_status") == "PASS").groupBy("feed", "client_id").agg(
        F.count("*").alias("days"), F.sum(expected).alias("expected"), F.sum("warehouse_count").alias("warehouse")
    )
    missing = F.col("expected") - F.col("warehouse")
    allowed = allowed_mismatches(F.col("expected"), cfg.tolerance_rate, cfg.tolerance_z, cfg.tolerance_floor)
    return sums.select("*", missing.alias("missing"), allowed.alias("allowed"), (missing > allowed).alias("hidden_loss"))


def hidden_loss_run(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Report of what each merchant lost on days that passed, and whether that is more than chance explains."""
    t = tables_of(source, path)
    days = [core_check(t, cfg=cfg, feed=feed).withColumn("feed", F.lit(feed)) for feed in COUNTED_FEEDS]
    losses = losses_over_window(reduce(DataFrame.unionByName, days), cfg)
    return sinks.write_report(losses, sinks.output_folder(t.spark, "hidden_losses", out_dir))
