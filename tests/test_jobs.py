"""What jobs leave behind: finished versions, flags that add up, feeds that fail alone, and verdicts over time."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crosstally.config import RunConfig
from crosstally.operators import feeds
from crosstally.plans import reconcile, reports, runs
from crosstally.sources import sinks
from crosstally.sources.schemas import FEED_RESPONSES, MERCHANT_STATUS
from crosstally.sources.tables import Tables

DAY = dt.date(2026, 4, 1)
VERDICTS = "feed string, client_id bigint, day date, status string, feed_count bigint, warehouse_count bigint"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


def _pages(spark, feed, rows):
    """Made-up response pages: (slice, page, http status, body)."""
    full = [(1, feed, DAY, s, p, status, body, dt.datetime(2026, 5, 1)) for s, p, status, body in rows]
    return Tables.from_frames(spark, feed_responses=spark.createDataFrame(full, FEED_RESPONSES))


def test_csv_report_keeps_padding_and_tells_empty_from_null(spark, tmp_path):
    df = spark.createDataFrame([(1, "  padded "), (2, ""), (3, None), (4, 'a "b", c')], "k bigint, name string")
    back = sinks.write_report(df, str(tmp_path / "report"), "csv")
    assert {r["k"]: r["name"] for r in back.collect()} == {1: "  padded ", 2: "", 3: None, 4: 'a "b", c'}


def test_two_jobs_of_one_folder_keep_both_sets_of_flags(spark, tables, tmp_path):
    cfg, out = RunConfig(as_of="2026-05-01"), str(tmp_path)
    first = runs.run_konnektive_coverage(tables, cfg=cfg, out_dir=out).outputs["status_change"]
    runs.run_vrio_coverage(tables, cfg=cfg, out_dir=out)
    newest = sinks.latest_version(spark, sinks.output_folder(spark, "merchant_status", out), MERCHANT_STATUS)
    vrio = {r.client_id for r in feeds.responses(tables, feed="VRIO").select("client_id").distinct().collect()}
    set_first = {r.client_id: r.data_verified for r in first.filter("changed").collect() if r.client_id not in vrio}
    now = {r.client_id: r.data_verified for r in newest.collect()}
    assert set_first and all(now[c] == flag for c, flag in set_first.items())


def test_feed_that_fails_while_running_leaves_the_others(spark, tables, tmp_path, monkeypatch):
    whole = reconcile.core_check

    def broken(t, cfg, feed):
        rows = whole(t, cfg=cfg, feed=feed)
        fail = F.raise_error(F.lit("unreadable page")).cast("bigint")
        return rows.withColumn("feed_count", fail) if feed == "VRIO" else rows

    monkeypatch.setattr(reconcile, "core_check", broken)
    cfg = RunConfig(start="2026-04-01", end="2026-04-02")
    out = runs.run_all_feeds(tables, cfg=cfg, out_dir=str(tmp_path))
    assert {r.feed for r in out.rows.select("feed").distinct().collect()} == {"Sticky", "Konnektive", "Paysight"}
    assert [r.feed for r in out.outputs["feed_errors"].collect()] == ["VRIO"]
    assert out.outputs["unstable"].first()["unstable"] is True


def test_page_without_a_body_is_not_a_failed_page(spark):
    txn = '{"result": "OK", "transactions": [{"id": 1}, {"id": 2}]}'
    vrio = feeds.vrio_line_item_counts(_pages(spark, "VRIO", [("1", 1, 200, txn), ("1", 2, 200, None)])).first()
    assert (vrio.all_items, vrio.available) == (2, True)
    failed = feeds.vrio_line_item_counts(_pages(spark, "VRIO", [("1", 1, 200, txn), ("1", 2, 500, None)])).first()
    assert (failed.all_items, failed.available) == (None, False)
    txn = '{"success": true, "moreResults": true, "transactions": [{"success": true}]}'
    paysight = feeds.paysight_feed_counts(_pages(spark, "Paysight", [("all", 1, 200, txn), ("all", 2, 200, None)])).first()
    assert (paysight.total_rows, paysight.available) == (1, True)


def test_capped_half_is_told_even_if_the_other_failed(spark):
    ids = '{"order_id": [1.0, 2, 3]}'
    t = _pages(spark, "Sticky", [("full", 1, 200, ids), ("am", 1, 200, ids), ("pm", 1, 500, None)])
    row = feeds.sticky_feed_counts(t, cfg=RunConfig(sticky_cap=3)).first()
    assert (row["count"], row.maybe_truncated) == (None, True)
    assert feeds.sticky_id_lists(t).filter("slice = 'full'").first().ids == ["1.0", "2", "3"]


def test_error_rows_have_no_counts(spark):
    columns = "client_id bigint, day date, feed_count bigint, total bigint, non_test bigint, test bigint, available boolean, matched_rows bigint"
    rows = spark.createDataFrame([(1, DAY, 10, 10, 10, 0, True, None), (2, DAY, 90, 10, 10, 0, True, None)], columns)
    error, fail = reconcile.three_way_verdict(rows).orderBy("client_id").collect()
    assert error.core_status == "ERROR" and not any(v is not None for v in error[3:])
    assert (fail.core_status, fail.feed_count, fail.landing_total) == ("FAIL", 90, 10)


def test_empty_run_still_has_its_overall_row(spark):
    only = reports.rollup_statuses(spark.createDataFrame([], VERDICTS)).collect()
    assert [tuple(r) for r in only] == [(None, 0, 0, 0, 0, 0)]


def test_own_bands_reach_the_price_changes(tables, tmp_path):
    cfg = RunConfig(as_of="2026-05-01", dry_run=True)
    decided = runs.run_tier_change(tables, cfg=cfg, out_dir=str(tmp_path)).rows.filter("revenue is not null")
    merchant = decided.orderBy("client_id").first().client_id
    own = runs.run_tier_change(tables, cfg=cfg, out_dir=str(tmp_path), client_bands={merchant: [(None, 7)]}).rows
    tiers = {r.client_id: r.new_tier for r in own.filter("revenue is not null").collect()}
    before = {r.client_id: r.new_tier for r in decided.collect()}
    assert tiers[merchant] == 7 and all(before[c] == tier for c, tier in tiers.items() if c != merchant)
