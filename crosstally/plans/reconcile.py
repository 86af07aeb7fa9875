"""Verdicts per merchant-day: each feed's core check, the mirror checks, and
the combined PASS / FAIL / ERROR.

Every check is one plan over the whole window: the spine supplies one row per
merchant-day, each layer contributes one grouped count, and the verdict ladder
is a single ``when`` chain. A short-circuit in the ladder never skips work
that other rows need; it only nulls the columns that the ladder says are not
reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEEDS, RunConfig
from crosstally.functions.expressions import (
    allowed_mismatches,
    coverage_pct,
    larger,
    match_pct,
    shortfall,
    smaller,
    symmetric_diff,
)
from crosstally.operators import feeds, landing
from crosstally.operators.roster import check_spine
from crosstally.operators.warehouse import availability_wide, distinct_order_counts, warehouse_daily_counts
from crosstally.sources.tables import tables_of

KEYS = ["client_id", "day"]


def _allowed(cfg: RunConfig, ref) -> Column:
    return allowed_mismatches(ref, cfg.tolerance_rate, cfg.tolerance_z, cfg.tolerance_floor)


def _null_unless(cond: Column, value: Column, dtype: str) -> Column:
    return F.when(cond, value).cast(dtype)


# ---------------------------------------------------------------- Sticky


def sticky_inputs(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Sticky spine with the feed count, landing counts and matched warehouse rows on each row."""
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="Sticky")
    deduped = landing.deduped_rows(t, cfg=cfg)
    counts = landing.landing_counts_from(spine, deduped)
    matches = landing.id_matches_from(spine, deduped, t.order_versions, availability_wide(t, cfg=cfg, names=("order_versions",)))
    feed = feeds.sticky_feed_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("count").alias("feed_count"))
    return (
        spine.join(feed, KEYS, "left")
        .join(counts, KEYS, "left")
        .join(matches.select(*KEYS, F.col("matched_rows").alias("matched_rows")), KEYS, "left")
    )


def three_way_verdict(rows: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Apply the Sticky ladder to rows holding feed_count, total, non_test, test, available, matched_rows."""
    feed, total = F.col("feed_count"), F.col("total")
    non_test, wh = F.col("non_test"), F.col("matched_rows")
    feed_err = feed.isNull()
    landing_err = ~F.coalesce(F.col("available"), F.lit(False))
    blob_fail = shortfall(feed, total) > _allowed(cfg, feed)
    wh_err = wh.isNull()
    ref = larger(non_test, wh)
    db_pass = (ref - smaller(non_test, wh)) <= _allowed(cfg, ref)
    status = (
        F.when(feed_err | landing_err, F.lit("ERROR"))
        .when(blob_fail, F.lit("FAIL"))
        .when(wh_err, F.lit("ERROR"))
        .when(db_pass, F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    reached_blob = ~(feed_err | landing_err) & (blob_fail | ~wh_err)
    reached_db = reached_blob & ~blob_fail
    return rows.select(
        *KEYS,
        status.alias("core_status"),
        F.when(reached_blob & blob_fail, F.lit("API vs Blob")).alias("step_failed"),
        _null_unless(reached_blob, feed, "bigint").alias("feed_count"),
        _null_unless(reached_blob, total, "bigint").alias("landing_total"),
        _null_unless(reached_db, non_test, "bigint").alias("landing_non_test"),
        _null_unless(reached_db, F.col("test"), "bigint").alias("landing_test"),
        _null_unless(reached_db, wh, "bigint").alias("warehouse_count"),
        _null_unless(reached_blob, coverage_pct(feed, total), "double").alias("feed_landing_pct"),
        _null_unless(reached_db, match_pct(non_test, wh), "double").alias("landing_warehouse_pct"),
    )


def sticky_three_way(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Sticky core verdict: feed against deduplicated landing, then non-test landing against the warehouse."""
    return three_way_verdict(sticky_inputs(source, path, cfg), cfg)


# ---------------------------------------------------------------- Konnektive and VRIO


def two_way_inputs(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Konnektive") -> DataFrame:
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed=feed)
    wh = warehouse_daily_counts(t, cfg=cfg)
    if feed == "Konnektive":
        fc = feeds.konnektive_feed_totals(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("count").alias("feed_count"))
        wc = wh.select(*KEYS, F.col("raw_konnektive").alias("warehouse_count"))
    elif feed == "VRIO":
        fc = feeds.vrio_line_item_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("non_test_items").alias("feed_count"))
        wc = wh.select(*KEYS, F.col("vrio_orders").alias("warehouse_count"))
    else:
        raise ValueError(f"two-way reconciliation covers Konnektive and VRIO, not {feed!r}")
    return spine.join(fc, KEYS, "left").join(wc, KEYS, "left")


def two_way_verdict(rows: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    a, b = F.col("feed_count"), F.col("warehouse_count")
    ok = a.isNotNull() & b.isNotNull()
    ref = larger(a, b)
    diff = symmetric_diff(a, b)
    allowed = _allowed(cfg, ref)
    status = F.when(~ok, F.lit("ERROR")).when(diff <= allowed, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return rows.select(
        *KEYS,
        status.alias("core_status"),
        _null_unless(ok, a, "bigint").alias("feed_count"),
        _null_unless(ok, b, "bigint").alias("warehouse_count"),
        _null_unless(ok, diff, "bigint").alias("diff"),
        _null_unless(ok, allowed, "double").alias("allowed"),
        _null_unless(ok, match_pct(a, b), "double").alias("match_pct"),
    )


def two_way_reconciliation(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Konnektive") -> DataFrame:
    """Konnektive or VRIO core verdict: feed count against the warehouse under a symmetric tolerance."""
    return two_way_verdict(two_way_inputs(source, path, cfg, feed), cfg)


# ---------------------------------------------------------------- Paysight


def paysight_inputs(source, path=None, cfg: RunConfig = DEFAULT, profile: str = "unified") -> DataFrame:
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="Paysight")
    fc = feeds.paysight_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg, profile=profile).select(
        *KEYS, F.col("total_rows").alias("feed_total"), F.col("order_rows").alias("feed_count")
    )
    wh = warehouse_daily_counts(t, cfg=cfg).select(
        *KEYS, F.col("raw_paysight").alias("raw_count"), F.col("orders_rows").alias("warehouse_count")
    )
    return spine.join(fc, KEYS, "left").join(wh, KEYS, "left")


def dual_coverage_verdict(rows: DataFrame, cfg: RunConfig = DEFAULT, status_col: str = "core_status") -> DataFrame:
    ft, fc = F.col("feed_total"), F.col("feed_count")
    raw, wh = F.col("raw_count"), F.col("warehouse_count")
    ok = ft.isNotNull() & fc.isNotNull() & raw.isNotNull() & wh.isNotNull()
    raw_pct = coverage_pct(ft, raw)
    orders_pct = coverage_pct(fc, wh)
    bar = cfg.coverage_threshold * 100.0
    status = (
        F.when(~ok, F.lit("ERROR"))
        .when((raw_pct >= bar) & (orders_pct >= bar), F.lit("PASS"))
        .otherwise(F.lit("FAIL"))
    )
    return rows.select(
        *KEYS,
        status.alias(status_col),
        *[_null_unless(ok, F.col(c), "bigint").alias(c) for c in ("feed_total", "feed_count", "raw_count", "warehouse_count")],
        _null_unless(ok, raw_pct, "double").alias("raw_pct"),
        _null_unless(ok, orders_pct, "double").alias("orders_pct"),
    )


def paysight_dual_coverage(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Paysight core verdict: all feed rows against the raw table and order rows against the warehouse, both at 90%."""
    return dual_coverage_verdict(paysight_inputs(source, path, cfg, "unified"), cfg)


# ---------------------------------------------------------------- mirrors


def mirror_verdict(counts: DataFrame, cfg: RunConfig = DEFAULT) -> DataFrame:
    w, m, e = F.col("warehouse_distinct"), F.col("mirror_distinct"), F.col("enriched_distinct")

    def check(a, b):
        ref = larger(a, b)
        return F.coalesce(symmetric_diff(a, b) <= _allowed(cfg, ref), F.lit(False))

    sync_pass, enriched_pass = check(w, m), check(m, e)
    return counts.select(
        *KEYS,
        "warehouse_distinct",
        "mirror_distinct",
        "enriched_distinct",
        match_pct(w, m).alias("sync_pct"),
        match_pct(m, e).alias("enriched_pct"),
        sync_pass.alias("sync_pass"),
        enriched_pass.alias("enriched_pass"),
        (sync_pass & enriched_pass).alias("mirrors_pass"),
    )


def mirror_reconciliation(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Warehouse against the mirror, and mirror against the enriched table; an unreadable copy fails."""
    return mirror_verdict(distinct_order_counts(source, path, cfg), cfg)


# ---------------------------------------------------------------- final verdict

VERIFY_COLUMNS = [
    "client_id", "client_name", "day", "feed", "status", "core_status", "step_failed",
    "feed_count", "warehouse_count", "mirrors_pass", "is_verified",
]


def core_check(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """The feed's core check with a common shape: keys, core_status, step_failed, feed_count, warehouse_count."""
    if feed == "Sticky":
        core = sticky_three_way(source, path, cfg)
        return core.select(
            *KEYS, "core_status", "step_failed", "feed_count", "warehouse_count", "landing_total", "landing_non_test"
        )
    if feed in ("Konnektive", "VRIO"):
        core = two_way_reconciliation(source, path, cfg, feed)
    elif feed == "Paysight":
        core = paysight_dual_coverage(source, path, cfg)
    else:
        raise ValueError(f"unknown feed {feed!r}")
    return core.select(
        *KEYS,
        "core_status",
        F.lit(None).cast("string").alias("step_failed"),
        "feed_count",
        "warehouse_count",
        F.lit(None).cast("bigint").alias("landing_total"),
        F.lit(None).cast("bigint").alias("landing_non_test"),
    )


def combine(spine: DataFrame, core: DataFrame, mirrors: DataFrame, feed: str) -> DataFrame:
    """Final status: core ERROR stays ERROR; otherwise PASS only when the core and both mirror checks pass."""
    j = spine.join(core, KEYS, "left").join(mirrors.select(*KEYS, "mirrors_pass"), KEYS, "left")
    core_status = F.coalesce(F.col("core_status"), F.lit("ERROR"))
    is_error = core_status == "ERROR"
    passed = (core_status == "PASS") & F.coalesce(F.col("mirrors_pass"), F.lit(False))
    status = F.when(is_error, F.lit("ERROR")).when(passed, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return j.select(
        "client_id",
        "client_name",
        "day",
        F.lit(feed).alias("feed"),
        status.alias("status"),
        core_status.alias("core_status"),
        "step_failed",
        F.col("feed_count").cast("bigint").alias("feed_count"),
        F.col("warehouse_count").cast("bigint").alias("warehouse_count"),
        F.when(~is_error, F.col("mirrors_pass")).alias("mirrors_pass"),
        (status == "PASS").alias("is_verified"),
        F.col("landing_total").cast("bigint").alias("landing_total"),
        F.col("landing_non_test").cast("bigint").alias("landing_non_test"),
    )


def mirror_key(cfg: RunConfig) -> str:
    """Under this name a set of tables keeps the mirror checks of a window that several feeds share."""
    return "mirrors {} {}".format(*cfg.window)


def verify_details(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """verify_client_days plus the landing counts of the Sticky core check (null for other feeds)."""
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed=feed)
    mirrors = t.derived(mirror_key(cfg), lambda: mirror_reconciliation(t, cfg=cfg))
    return combine(spine, core_check(t, cfg=cfg, feed=feed), mirrors, feed)


def verify_client_days(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """Final PASS, FAIL or ERROR per merchant-day of one feed."""
    return verify_details(source, path, cfg, feed).select(*VERIFY_COLUMNS)


def verify_all_feeds(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """verify_client_days for every feed, told apart by the ``feed`` column."""
    t = tables_of(source, path)
    out = None
    for feed in FEEDS:
        part = verify_client_days(t, cfg=cfg, feed=feed)
        out = part if out is None else out.unionByName(part)
    return out


def layer_counts_aligned(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """Every layer's count for each merchant-day of one feed, zero kept apart from unavailable."""
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed=feed).select(*KEYS)
    if feed == "Sticky":
        fc = feeds.sticky_feed_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("count").alias("feed_count"))
        lt = landing.landing_counts_from(spine, landing.deduped_rows(t, cfg=cfg)).select(
            *KEYS, F.col("total").alias("landing_total")
        )
    else:
        if feed == "Konnektive":
            fc = feeds.konnektive_feed_totals(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("count").alias("feed_count"))
        elif feed == "VRIO":
            fc = feeds.vrio_line_item_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("non_test_items").alias("feed_count"))
        elif feed == "Paysight":
            fc = feeds.paysight_feed_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("order_rows").alias("feed_count"))
        else:
            raise ValueError(f"unknown feed {feed!r}")
        lt = spine.select(*KEYS, F.lit(None).cast("bigint").alias("landing_total"))
    wh = warehouse_daily_counts(t, cfg=cfg).select(*KEYS, F.col("orders_rows").alias("warehouse_rows"))
    dc = distinct_order_counts(t, cfg=cfg)
    j = spine.join(fc, KEYS, "left").join(lt, KEYS, "left").join(wh, KEYS, "left").join(dc, KEYS, "left")
    return j.select(
        *KEYS,
        F.col("feed_count").cast("bigint").alias("feed_count"),
        F.col("landing_total").cast("bigint").alias("landing_total"),
        "warehouse_rows",
        "warehouse_distinct",
        "mirror_distinct",
        "enriched_distinct",
    )
