"""Whole-run properties over the sf0.01 tables, for every feed."""

import os

import pytest
from pyspark.sql import functions as F

from crosstally.config import DEFAULT
from crosstally.operators.roster import check_spine
from crosstally.plans import reconcile, reports
from crosstally.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


@pytest.mark.parametrize("feed", ["Sticky", "Konnektive", "VRIO", "Paysight"])
def test_one_verdict_per_spine_row(tables, feed):
    rows = reconcile.verify_client_days(tables, cfg=DEFAULT, feed=feed)
    spine = check_spine(tables, cfg=DEFAULT, feed=feed)
    assert rows.count() == spine.count() == rows.select("client_id", "day").distinct().count()
    assert rows.filter(F.col("status").isNull() | F.col("core_status").isNull()).count() == 0
    # A core ERROR is final and carries no mirror result; a core FAIL is never upgraded.
    assert rows.filter((F.col("core_status") == "ERROR") & (F.col("status") != "ERROR")).count() == 0
    assert rows.filter((F.col("core_status") == "ERROR") & F.col("mirrors_pass").isNotNull()).count() == 0
    assert rows.filter((F.col("core_status") == "FAIL") & (F.col("status") != "FAIL")).count() == 0
    assert rows.filter(F.col("is_verified") != (F.col("status") == "PASS")).count() == 0


@pytest.mark.parametrize("feed", ["Sticky", "Paysight"])
def test_rollup_adds_up_and_gate_agrees(tables, feed):
    rows = reconcile.verify_client_days(tables, cfg=DEFAULT, feed=feed)
    roll = reports.rollup_statuses(rows).collect()
    for r in roll:
        assert r.passed + r.failed + r.errored == r.days
    overall = [r for r in roll if r.client_id is None][0]
    assert overall.days == rows.count()
    assert overall.merchants == rows.select("client_id").distinct().count()
    bad = rows.filter(F.col("status") != "PASS").count()
    assert reports.gate(rows).first()["failed"] is (bad > 0)
    digest = reports.digest(rows).collect()
    assert sum(r.n_fail + r.n_error for r in digest) == bad


def test_two_way_is_symmetric(tables):
    rows = reconcile.two_way_inputs(tables, cfg=DEFAULT, feed="Konnektive")
    swapped = rows.select(
        "client_id", "day", F.col("warehouse_count").alias("feed_count"), F.col("feed_count").alias("warehouse_count")
    )
    a = reconcile.two_way_verdict(rows).select("client_id", "day", "core_status")
    b = reconcile.two_way_verdict(swapped).select("client_id", "day", "core_status")
    assert a.exceptAll(b).count() == 0
