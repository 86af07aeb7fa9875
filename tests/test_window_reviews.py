"""Mirror repair, losses hidden by daily tolerances, and the evidence behind price tiers, on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from crosstally.config import CURRENT_END_DATE, RunConfig
from crosstally.plans import hidden_losses, mirror_repair, tier_evidence
from crosstally.sources.schemas import ENRICHED_ORDERS, MIRROR_ORDERS, ORDER_VERSIONS
from crosstally.sources.tables import Tables

DAY, NEXT, CLOSED = dt.date(2026, 4, 1), dt.date(2026, 4, 2), dt.date(2026, 4, 9)


def _copies(spark):
    order = lambda c, o, day=DAY, test=None, exclude=None, end=CURRENT_END_DATE: (c, o, day, end, test, exclude, None, None)
    mirrored = lambda c, o, day=DAY, test=0, exclude=None, end=CURRENT_END_DATE: (c, o, day, end, test, exclude)
    warehouse = [
        order(1, "same"), order(1, "same"), order(1, "moved", NEXT), order(1, "flag", test=True), order(1, "new"), order(1, "new"),
        order(1, None, None), order(1, "closed", end=CLOSED), order(1, "01"), order(2, "only here"), order(4, "a"),
    ]
    mirror = [
        mirrored(1, "same"), mirrored(1, "moved"), mirrored(1, "moved"), mirrored(1, "flag", test=0), mirrored(1, None, None),
        mirrored(1, "closed"), mirrored(1, "old", end=CLOSED), mirrored(1, "1"), mirrored(3, "only there"), mirrored(4, "b", end=CLOSED),
    ]
    return Tables.from_frames(
        spark, order_versions=spark.createDataFrame(warehouse, ORDER_VERSIONS), mirror_orders=spark.createDataFrame(mirror, MIRROR_ORDERS)
    )


def test_mirror_is_repaired_version_by_version(spark, tmp_path):
    t = _copies(spark)
    run = mirror_repair.run_mirror_repair(t, out_dir=str(tmp_path))
    assert sorted((r.client_id, r.order_id, r.date_of_sale, r.is_test, r.action) for r in run.rows.collect()) == [
        (1, "01", DAY, False, "insert"), (1, "1", DAY, False, "delete"), (1, "closed", DAY, False, "delete"),
        (1, "flag", DAY, False, "delete"), (1, "flag", DAY, True, "insert"), (1, "moved", DAY, False, "delete"),
        (1, "moved", NEXT, False, "insert"), (1, "new", DAY, False, "insert"), (4, "a", DAY, False, "insert"),
    ]
    assert {tuple(r) for r in run.outputs["unreadable"].collect()} == {(2, "mirror_orders"), (3, "order_versions")}
    mirror = run.outputs["mirror"]
    assert mirror.schema == t.mirror_orders.schema
    assert mirror.filter("end_date = '2026-04-09'").count() == 2 and mirror.filter("client_id = 3").count() == 1
    again = mirror_repair.run_mirror_repair(t.replace(mirror_orders=mirror), out_dir=str(tmp_path))
    assert again.rows.isEmpty()


def test_dry_run_repairs_no_mirror(spark, tmp_path):
    run = mirror_repair.run_mirror_repair(_copies(spark), cfg=RunConfig(dry_run=True), out_dir=str(tmp_path))
    assert run.rows.count() == 9 and "mirror" not in run.written and not (tmp_path / "mirror_orders").exists()


def test_small_daily_losses_add_up(spark):
    rows = [("VRIO", 1, "PASS", 100, 95, None)] * 30  # five of a hundred orders lost each day
    rows += [("VRIO", 2, "PASS", 100, 95, None), ("VRIO", 2, "PASS", 100, 103, None), ("VRIO", 2, "FAIL", 100, 0, None)]
    rows += [("Sticky", 1, "PASS", 900, 100, 100), ("Konnektive", 3, "ERROR", None, None, None)]
    days = spark.createDataFrame(rows, "feed string, client_id bigint, core_status string, feed_count bigint, warehouse_count bigint, landing_non_test bigint")
    found = {(r.feed, r.client_id): r for r in hidden_losses.losses_over_window(days).collect()}
    assert {k: (r.days, r.expected, r.warehouse, r.missing, r.hidden_loss) for k, r in found.items()} == {
        ("VRIO", 1): (30, 3000, 2850, 150, True), ("VRIO", 2): (2, 200, 198, 2, False), ("Sticky", 1): (1, 100, 100, 0, False),
    }
    assert abs(found["VRIO", 1].allowed - (30 + 1.65 * 30**0.5)) < 1e-9 and found["VRIO", 2].allowed == 5


def test_evidence_tells_verified_revenue_from_the_rest(spark):
    verdicts = [(1, DAY, "PASS"), (1, DAY, "PASS"), (1, NEXT, "PASS"), (1, NEXT, "ERROR"), (2, DAY, "PASS")]
    days = tier_evidence.checked_days(spark.createDataFrame(verdicts, "client_id bigint, day date, status string"))
    sale = lambda c, day, total: (c, "o", "sale", "order", None, day, DAY, True, Decimal(total), 0, 0)
    sales = [sale(1, DAY, 10), sale(1, NEXT, 20), sale(1, None, 3), sale(1, CLOSED, 4), sale(2, DAY, 5), sale(3, DAY, 6)]
    decided = [(1, "a", Decimal(37)), (1, "b", Decimal(37)), (2, "c", Decimal(5)), (3, "d", Decimal(6)), (4, "e", None)]
    decisions = spark.createDataFrame(decided, "client_id bigint, subscription_id string, revenue decimal(18,2)").select(
        "*", F.lit(99).cast("decimal(18,2)").alias("current_price"), F.lit(99).alias("new_tier"), F.lit("unchanged").alias("decision")
    )
    rows = tier_evidence.with_evidence(decisions, spark.createDataFrame(sales, ENRICHED_ORDERS), days).collect()
    assert {r.subscription_id: (r.days_checked, r.days_passed, r.unverified_revenue) for r in rows} == {
        "a": (4, 3, 27), "b": (4, 3, 27), "c": (1, 1, 0), "d": (0, 0, 6), "e": (0, 0, None),
    }
