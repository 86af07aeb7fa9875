"""How far the revenue behind each price decision rests on days whose orders were verified.

Reviewers read this table before prices change. It changes no decision and no subscription.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.operators import billing
from crosstally.plans import reconcile
from crosstally.plans.runs import KEYS, RunOutputs, store_shared_checks
from crosstally.sources import sinks
from crosstally.sources.tables import tables_of


def _bands_with(old: str, new: str) -> list[tuple[Decimal | None, int]]:
    """The default bands with one upper bound replaced."""
    return [(Decimal(new) if upper == Decimal(old) else upper, tier) for upper, tier in billing.DEFAULT_BANDS]


#: Merchants that agreed on bands of their own.
OWN_BANDS = {10777: _bands_with("500000.00", "1000000.00"), 11000: _bands_with("50000.00", "100000.00")}


def checked_days(verdicts: DataFrame) -> DataFrame:
    """Verdicts of each merchant-day over all its feeds, and how many of them passed."""
    return verdicts.groupBy(*KEYS).agg(F.count("*").alias("checked"), F.count_if(F.col("status") == "PASS").alias("passed"))


def with_evidence(decisions: DataFrame, sales: DataFrame, days: DataFrame) -> DataFrame:
    """``decisions`` with the merchant's verdicts and the part of its revenue from days that aren't verified.

    ``sales`` are the rows that make up the revenue, ``days`` comes from :func:`checked_days`. A day is verified if it has
    verdicts and all passed; sales without a day never are.
    """
    verdicts = days.groupBy("client_id").agg(F.sum("checked").alias("days_checked"), F.sum("passed").alias("days_passed"))
    by_day = sales.groupBy("client_id", F.col("date_of_sale").alias("day")).agg(F.sum("order_total").alias("total"))
    unverified = by_day.join(days.filter("checked = passed"), KEYS, "left_anti").groupBy("client_id").agg(F.sum("total").alias("unverified"))
    found = decisions.join(verdicts, "client_id", "left").join(unverified, "client_id", "left")
    part = F.when(F.col("revenue").isNotNull(), F.coalesce("unverified", F.lit(0)))
    return found.select(
        "client_id", "subscription_id", "revenue", "current_price", "new_tier", "decision",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("days_checked", "days_passed")),
        part.cast("decimal(18,2)").alias("unverified_revenue"),
    )


def run_tier_evidence(
    source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None, client_bands: dict | None = None,
    price_ids: dict[int, str] | None = None,
) -> RunOutputs:
    """Verify all feeds over the window once, decide the tiers, and write the review table."""
    t = tables_of(source, path)
    folders = {name: sinks.output_folder(t.spark, name, out_dir) for name in ("tier_evidence_days", "tier_evidence")}
    store_shared_checks(t, cfg, out_dir)
    days = sinks.write_report(checked_days(reconcile.verify_all_feeds(t, cfg=cfg)), folders["tier_evidence_days"])
    decisions = billing.tier_decisions(t, cfg=cfg, client_bands=client_bands, price_ids=price_ids)
    rows = with_evidence(decisions, billing.trailing_revenue_rows(t, cfg=cfg), days)
    return RunOutputs(sinks.write_report(rows, folders["tier_evidence"]), {"days": days}, folders)


def tier_evidence_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The review table, with the bands agreed with single merchants."""
    return run_tier_evidence(source, path, cfg, client_bands=OWN_BANDS).rows
