"""Hand-built edge cases for the counting, matching and ranking rules."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from crosstally.config import RunConfig
from crosstally.functions import expressions as X
from crosstally.operators import billing, feeds, landing, roster
from crosstally.plans import reports
from crosstally.sources.schemas import FEED_RESPONSES, LANDING_SNAPSHOTS, MERCHANT_STATUS, MERCHANTS
from crosstally.sources.tables import Tables, exact_names_session


def one(spark, expr, schema="a bigint, b bigint", row=(None, None)):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "ref,expected", [(0, 5.0), (242, 5.0), (243, 5.0021), (310, 6.0051), (1000, 15.2178), (10000, 116.5)]
)
def test_allowed_mismatches(spark, ref, expected):
    assert one(spark, X.allowed_mismatches(F.col("a")), row=(ref, None)) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("a,b,ok", [(5, 0, True), (6, 0, False), (1000, 985, True), (1000, 984, False)])
def test_symmetric_check_commutes(spark, a, b, ok):
    assert one(spark, X.symmetric_pass("a", "b"), row=(a, b)) is ok
    assert one(spark, X.symmetric_pass("a", "b"), row=(b, a)) is ok


@pytest.mark.parametrize("ref,other,ok", [(1000, 1300, True), (0, 7, True), (1000, 984, False)])
def test_one_sided_check(spark, ref, other, ok):
    expr = X.shortfall("a", "b") <= X.allowed_mismatches("a")
    assert one(spark, expr, row=(ref, other)) is ok


def test_unavailable_count_never_passes(spark):
    assert one(spark, F.coalesce(X.symmetric_pass("a", "b"), F.lit(False)), row=(None, 5)) is False


@pytest.mark.parametrize("a,b,pct", [(0, 0, 100.0), (50, 100, 50.0), (None, 5, None)])
def test_match_pct(spark, a, b, pct):
    assert one(spark, X.match_pct("a", "b"), row=(a, b)) == pct


@pytest.mark.parametrize("ref,other,ok", [(100, 90, True), (100, 89, False), (100, 500, True), (0, 0, True), (0, 1, False)])
def test_coverage(spark, ref, other, ok):
    assert (one(spark, X.coverage_pct("a", "b"), row=(ref, other)) >= 90.0) is ok


def test_epoch_and_price_rules(spark):
    row = spark.createDataFrame([(0, 49850, 49950)], "e bigint, p1 bigint, p2 bigint").first()
    df = spark.createDataFrame([row])
    out = df.select(
        X.epoch_day("e").alias("d"),
        F.bround(X.cents_to_amount("p1"), 0).alias("r1"),
        F.bround(X.cents_to_amount("p2"), 0).alias("r2"),
    ).first()
    assert out["d"] is None and out["r1"] == 498 and out["r2"] == 500


def test_local_day_bounds(spark):
    m = spark.createDataFrame([(1, "a", True, False), (2, "b", True, False)], MERCHANTS)
    st = spark.createDataFrame([(1, "ICT", None, None), (2, "UTC", None, None)], MERCHANT_STATUS)
    t = Tables.from_frames(spark, merchants=m, merchant_status=st)
    cfg = RunConfig(start=dt.date(2024, 1, 15), end=dt.date(2024, 3, 10))
    rows = {(r.client_id, r.day): r for r in roster.local_day_bounds(t, cfg=cfg).collect()}
    bkk = rows[(1, dt.date(2024, 1, 15))]
    assert (bkk.start_ny, bkk.end_ny) == (dt.datetime(2024, 1, 14, 12), dt.datetime(2024, 1, 15, 11, 59, 59))
    utc = rows[(2, dt.date(2024, 3, 10))]
    assert (utc.start_ny, utc.end_ny) == (dt.datetime(2024, 3, 9, 19), dt.datetime(2024, 3, 10, 19, 59, 59))


def test_reversed_window_is_rejected():
    with pytest.raises(ValueError):
        RunConfig(start=dt.date(2026, 4, 2), end=dt.date(2026, 4, 1)).window


def _landing(spark, rows):
    full = [
        (1, dt.date.fromisoformat(fd), src, fp, ri, oid, tid, "2026-04-01", it, em)
        for (fd, src, fp, ri, oid, tid, it, em) in rows
    ]
    return spark.createDataFrame(full, LANDING_SNAPSHOTS)


CFG = RunConfig(start=dt.date(2026, 4, 1), end=dt.date(2026, 4, 1), as_of=dt.date(2026, 4, 5))


@pytest.mark.parametrize(
    "initial_tid,update_tid,winner",
    [("111", "", "initial"), ("111", "222", "updates"), ("0", " nan ", "updates")],
)
def test_dedup_preference(spark, initial_tid, update_tid, winner):
    rows = [
        ("2026-04-01", "initial", "p/i.parquet", 0, "A", initial_tid, "false", "x@example.com"),
        ("2026-04-03", "updates", "p/u.parquet", 0, "A", update_tid, "false", "x@example.com"),
    ]
    t = Tables.from_frames(spark, landing_snapshots=_landing(spark, rows))
    out = landing.deduped_landing_orders(t, cfg=CFG).collect()
    assert len(out) == 1 and out[0]["source"] == winner


def test_null_ids_form_one_group_and_losing_test_row_does_not_count(spark):
    rows = [
        ("2026-04-01", "initial", "p/i.parquet", 0, None, "1", "false", "a@example.com"),
        ("2026-04-01", "initial", "p/i.parquet", 1, None, "2", "false", "b@example.com"),
        ("2026-04-01", "initial", "p/i.parquet", 2, "B", "0", "TRUE", "c@example.com"),
        ("2026-04-02", "updates", "p/u.parquet", 0, "B", "77", "false", "c@example.com"),
    ]
    t = Tables.from_frames(spark, landing_snapshots=_landing(spark, rows))
    out = {r["ORDER_ID"]: r for r in landing.deduped_landing_orders(t, cfg=CFG).collect()}
    assert len(out) == 2
    assert out["B"]["is_test"] is False


def test_deduped_orders_can_be_saved(spark, tmp_path):
    rows = [("2026-04-01", "initial", "p/i.parquet", 0, "A", "1", "TRUE", "x@example.com")]
    _landing(spark, rows).write.parquet(f"{tmp_path}/landing_snapshots.parquet")
    landing.deduped_landing_orders(spark, str(tmp_path), cfg=CFG).write.parquet(f"{tmp_path}/out")
    (saved,) = exact_names_session(spark).read.parquet(f"{tmp_path}/out").collect()
    assert saved["IS_TEST"] == "TRUE" and saved["is_test"] is True
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_dedup_independent_of_partitioning(spark):
    rows = [
        ("2026-04-01", "initial", f"p/{i % 3}.parquet", i, f"O{i % 5}", str(i % 2), "false", "a@example.com")
        for i in range(40)
    ]
    df = _landing(spark, rows)
    a = landing.deduped_landing_orders(Tables.from_frames(spark, landing_snapshots=df), cfg=CFG)
    b = landing.deduped_landing_orders(Tables.from_frames(spark, landing_snapshots=df.repartition(7)), cfg=CFG)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize(
    "flag,email,test",
    [("TRUE", "a@example.com", True), ("1", "a@example.com", False), (None, "latest@example.com", True), (None, None, False)],
)
def test_landing_test_flag(spark, flag, email, test):
    df = spark.createDataFrame([(flag, email)], "IS_TEST string, BILL_EMAIL string")
    assert df.select(landing.is_test_order().alias("t")).first()["t"] is test


def _responses(spark, rows):
    return spark.createDataFrame(
        [(1, feed, dt.date(2026, 4, 1), sl, page, status, body, dt.datetime(2026, 5, 1)) for feed, sl, page, status, body in rows],
        FEED_RESPONSES,
    )


def ids(xs):
    return json.dumps({"order_id": xs})


def test_sticky_cap_split(spark):
    cfg = RunConfig(sticky_cap=4)
    t = Tables.from_frames(spark, feed_responses=_responses(spark, [("Sticky", "full", 1, 200, ids(["1", "1", "2"]))]))
    assert feeds.sticky_feed_counts(t, cfg=cfg).first()["count"] == 3
    rows = [
        ("Sticky", "full", 1, 200, ids(["1", "2", "3", "4"])),
        ("Sticky", "am", 1, 200, ids(["1", "2", "3"])),
        ("Sticky", "pm", 1, 200, ids(["3", "4", "5"])),
    ]
    t = Tables.from_frames(spark, feed_responses=_responses(spark, rows))
    assert feeds.sticky_feed_counts(t, cfg=cfg).first()["count"] == 5
    rows[2] = ("Sticky", "pm", 1, None, None)
    t = Tables.from_frames(spark, feed_responses=_responses(spark, rows))
    assert feeds.sticky_feed_counts(t, cfg=cfg).first()["count"] is None


def test_vrio_test_flags_and_weights(spark):
    txns = [
        {"customer": {"email": "a@example.com"}, "line_items": []},
        {"customer": {"email": "a@example.com"}, "line_items": [{"is_test": "TRUE"}]},
        {"customer": {"email": "a@example.com"}, "line_items": [{"is_test": 0}, {"is_test": "1"}, {"is_test": None}]},
    ]
    body = json.dumps({"result": "success", "total": 3, "transactions": txns})
    t = Tables.from_frames(spark, feed_responses=_responses(spark, [("VRIO", "1", 1, 200, body)]))
    flags = sorted((r.pos, r.weight, r.is_test) for r in feeds.vrio_test_transactions(t).collect())
    assert flags == [(1, 1, False), (2, 1, False), (3, 3, True)]
    counts = feeds.vrio_line_item_counts(t).first()
    assert (counts.all_items, counts.non_test_items) == (5, 2)


def test_paysight_classes(spark):
    # Made-up transactions covering each classification rule.
    txns = [
        {"alertSource": "Unassigned"},
        {"alertSource": ""},
        {"originalTransactionId": "9", "refunded": True, "success": True},
        {"refunded": True},
        {"chargedBack": True, "success": True},
        {"chargedBack": True},
        {},
        {"application": "Visa Fraud (TC40)"},
        {"originalTransactionId": 0, "refunded": True},
        {"originalTransactionId": "0", "refunded": True},
    ]
    body = json.dumps({"success": True, "moreResults": False, "transactions": txns})
    t = Tables.from_frames(spark, feed_responses=_responses(spark, [("Paysight", "all", 1, 200, body)]))
    got = [r["class"] for r in sorted(feeds.paysight_order_classes(t).collect(), key=lambda r: r.pos)]
    assert got == [
        "order", "alert", "refund_child", "order", "order", "chargeback", "order", "fraud_notice", "order", "refund_child",
    ]


@pytest.mark.parametrize(
    "revenue,tier",
    [("-1", 99), ("10000.00", 99), ("10000.01", 499), ("3000000.00", 2499), ("3000000.01", 3999), (None, None)],
)
def test_tier_bands(spark, revenue, tier):
    df = spark.createDataFrame([(1, Decimal(revenue) if revenue else None)], "client_id bigint, revenue decimal(18,2)")
    assert billing.assign_tier(df).first()["tier"] == tier


def test_own_bands_replace_default(spark):
    df = spark.createDataFrame([(7, Decimal("600000.00"))], "client_id bigint, revenue decimal(18,2)")
    own = {7: [(Decimal("10000.00"), 99), (Decimal("100000.00"), 499), (Decimal("1000000.00"), 1299), (None, 3999)]}
    assert billing.assign_tier(df, client_bands=own).first()["tier"] == 1299


@pytest.mark.parametrize(
    "statuses,expected",
    [(["ERROR", "PASS"], ("PASS", 2)), (["FAIL", "PASS"], ("FAIL", 1)), (["ERROR", "ERROR", "ERROR", "PASS"], ("ERROR", 3))],
)
def test_settle_attempts(spark, statuses, expected):
    rows = [(1, dt.date(2026, 4, 1), i + 1, s) for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, "client_id bigint, day date, attempt int, status string")
    r = reports.settle_attempts(df, retries=2).first()
    assert (r.status, r.attempt) == expected


def test_gate_and_digest_on_all_clear(spark):
    rows = spark.createDataFrame(
        [(1, "m", dt.date(2026, 4, 1), "PASS", "PASS", None)],
        "client_id bigint, client_name string, day date, status string, core_status string, step_failed string",
    )
    assert reports.gate(rows).first()["failed"] is False
    d = reports.digest(rows).collect()
    assert len(d) == 1 and d[0]["client_id"] is None and d[0]["days"] == []
    assert reports.gate(rows.limit(0)).first()["failed"] is False
