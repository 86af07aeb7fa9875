"""Summaries of a verification run: roll-up, gate, failure digest, report,
worst merchants, and the settling of retried attempts.

All of them take the result rows of a run as a DataFrame, so they work the
same for one feed, for all feeds, and for a streamed run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.functions.expressions import match_pct, ratio_pct_or_null
from crosstally.plans.reconcile import verify_client_days, verify_details
from crosstally.sources.tables import tables_of

BAD = ("FAIL", "ERROR")


def rollup_statuses(rows: DataFrame) -> DataFrame:
    """PASS, FAIL and ERROR counts per merchant, plus an overall row whose client_id is null."""
    names = {"PASS": "passed", "FAIL": "failed", "ERROR": "errored"}
    per = rows.groupBy("client_id").agg(
        F.count("*").alias("days"), *[F.count_if(F.col("status") == s).alias(name) for s, name in names.items()]
    )
    # a sum over no merchants still gives the overall row
    overall = per.agg(F.count("*").alias("merchants"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per.columns[1:]])
    null = F.lit(None).cast("bigint")
    return per.select("client_id", null.alias("merchants"), *per.columns[1:]).unionByName(
        overall.select(null.alias("client_id"), *overall.columns)
    )


def status_rollup(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    return rollup_statuses(verify_client_days(source, path, cfg, feed))


def gate(rows: DataFrame) -> DataFrame:
    """Exactly one row: ``failed`` is true when any row is FAIL or ERROR."""
    return rows.agg(F.coalesce(F.bool_or(F.col("status").isin(*BAD)), F.lit(False)).alias("failed"))


def run_gate(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    return gate(verify_client_days(source, path, cfg, feed))


def digest(rows: DataFrame) -> DataFrame:
    """FAIL and ERROR days per merchant in date order, or one all-clear row when there are none."""
    step = (
        F.when(F.col("status") == "ERROR", F.lit("ERROR"))
        .when(F.col("step_failed").isNotNull(), F.col("step_failed"))
        .when(F.col("core_status") == "FAIL", F.lit("core"))
        .otherwise(F.lit("mirror"))
    )
    bad = rows.filter(F.col("status").isin(*BAD))
    per = bad.groupBy("client_id").agg(
        F.max("client_name").alias("client_name"),
        F.count_if(F.col("status") == "FAIL").alias("n_fail"),
        F.count_if(F.col("status") == "ERROR").alias("n_error"),
        F.array_sort(F.collect_list(F.struct(F.col("day"), F.col("status"), step.alias("step")))).alias("days"),
    )
    clear = rows.agg(F.count_if(F.col("status").isin(*BAD)).alias("n_bad")).filter(F.col("n_bad") == 0).select(
        F.lit(None).cast("bigint").alias("client_id"),
        F.lit(None).cast("string").alias("client_name"),
        F.lit(0).cast("bigint").alias("n_fail"),
        F.lit(0).cast("bigint").alias("n_error"),
        F.array().cast("array<struct<day:date,status:string,step:string>>").alias("days"),
    )
    per = per.select(
        "client_id", "client_name", F.col("n_fail").cast("bigint"), F.col("n_error").cast("bigint"), "days"
    )
    return per.unionByName(clear)


def failure_digest(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    return digest(verify_client_days(source, path, cfg, feed))


def digest_lines(digest_rows: DataFrame) -> DataFrame:
    """One text line per digest row, for notification channels."""
    day_text = F.transform(
        F.col("days"),
        lambda d: F.format_string("%s %s (%s)", F.date_format(d["day"], "yyyy-MM-dd"), d["status"], d["step"]),
    )
    line = F.when(
        F.col("client_id").isNull(), F.lit("All clear: every merchant-day passed.")
    ).otherwise(
        F.format_string(
            "%s [%d]: %d FAIL, %d ERROR - %s",
            F.coalesce(F.col("client_name"), F.lit("")),
            F.col("client_id"),
            F.col("n_fail"),
            F.col("n_error"),
            F.array_join(day_text, "; "),
        )
    )
    return digest_rows.select("client_id", line.alias("line"))


REPORT_COLUMNS = [
    "client_id", "client_name", "day", "status", "feed_count", "landing_total", "landing_non_test",
    "warehouse_count", "feed_landing_pct", "landing_warehouse_pct", "feed_warehouse_pct", "step_failed",
]


def report_rows(details: DataFrame) -> DataFrame:
    """Tabular report: counts and unrounded percentages between layers."""
    fc, wh = F.col("feed_count"), F.col("warehouse_count")
    return details.select(
        "client_id",
        "client_name",
        "day",
        "status",
        "feed_count",
        "landing_total",
        "landing_non_test",
        "warehouse_count",
        ratio_pct_or_null(F.col("landing_total"), fc).alias("feed_landing_pct"),
        ratio_pct_or_null(wh, F.col("landing_non_test")).alias("landing_warehouse_pct"),
        match_pct(fc, wh).alias("feed_warehouse_pct"),
        "step_failed",
    )


def verification_report(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    return report_rows(verify_details(source, path, cfg, feed))


def worst_gaps(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k merchants that lost the most orders between feed and warehouse; ties by smaller client_id."""
    fc, wh = F.col("feed_count"), F.col("warehouse_count")
    gap = F.when(fc.isNotNull() & wh.isNotNull(), F.greatest(F.lit(0), fc - wh))
    per = rows.groupBy("client_id").agg(
        F.coalesce(F.sum(gap), F.lit(0)).cast("bigint").alias("missing"),
        F.count_if(F.col("status") == "FAIL").cast("bigint").alias("days_failed"),
        F.count_if(F.col("status") == "ERROR").cast("bigint").alias("days_error"),
    )
    top = per.orderBy(F.col("missing").desc(), F.col("client_id").asc()).limit(k)
    # At most k rows reach this window, so ranking them in one partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("missing").desc(), F.col("client_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "client_id", "missing", "days_failed", "days_error")


def worst_gap_merchants(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky", k: int = 20) -> DataFrame:
    return worst_gaps(verify_client_days(tables_of(source, path), cfg=cfg, feed=feed), k)


def settle_attempts(attempts: DataFrame, retries: int = 2, keys=("client_id", "day")) -> DataFrame:
    """Settle repeated attempts per key: the first non-ERROR result within ``retries + 1`` attempts, else the last ERROR.

    ``attempts`` holds one row per attempt with an ``attempt`` number (1 first)
    and a ``status``. The winner is a ``max`` over an ordering struct, so the
    settle is one aggregation with map-side combine.
    """
    within = attempts.filter(F.col("attempt") <= retries + 1)
    is_error = F.col("status") == "ERROR"
    # Non-errors rank above errors; among non-errors the earliest wins, among errors the latest.
    order = F.struct(
        (~is_error).alias("ok"),
        F.when(~is_error, -F.col("attempt")).otherwise(F.col("attempt")).alias("pos"),
    )
    others = [c for c in attempts.columns if c not in keys]
    g = within.groupBy(*keys).agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in others])).alias("w"))
    return g.select(*keys, *[F.col(f"w.{c}").alias(c) for c in others])
