"""Flag log, messages and report files, on verdicts made up for the test."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from crosstally.config import RunConfig, as_date
from crosstally.plans import flags, messages, reconcile, report_files, runs
from crosstally.sources import sinks
from crosstally.sources.tables import Tables

CFG = RunConfig(start="2026-04-10", end="2026-04-14")
DAY = dt.date(2026, 4, 1)
VERDICTS = "feed string, client_id long, client_name string, day date, status string, feed_count long, warehouse_count long"


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.01"))


def test_dates_are_read_in_both_forms():
    assert as_date("04/01/2026") == as_date("4/1/2026") == as_date("2026-04-01") == DAY
    for text in ("13/01/2026", "04-01-2026", "", "yesterday"):
        with pytest.raises(ValueError):
            as_date(text)


def test_log_keeps_runs_that_finish_together(spark, tmp_path):
    status = spark.createDataFrame([(1, True), (2, None), (3, False), (4, None)], "client_id long, data_verified boolean")
    entry = lambda *rows: spark.createDataFrame(list(rows), flags.LOG)
    folder = str(tmp_path / "log")
    flags.append(entry(("b", 1, DAY, "VRIO", True), ("b", 9, DAY, "VRIO", True), ("b", 2, DAY, "VRIO", False)), folder)
    before = sorted(os.listdir(folder))
    flags.append(entry(("a", 1, DAY, "Sticky", False), ("a", 3, DAY, "Sticky", False)), folder)  # started first, logged last
    assert set(before) < set(os.listdir(folder))
    log = flags.read_log(spark, folder)
    assert sorted(map(tuple, flags.flag_changes(status, log).collect())) == [
        (1, DAY, "Sticky", True, False), (1, DAY, "VRIO", False, True), (2, DAY, "VRIO", None, False)
    ]
    assert {tuple(r) for r in flags.with_logged_flags(status, log).collect()} == {(1, True), (2, False), (3, False), (4, None)}
    assert flags.read_log(spark, str(tmp_path / "none")).count() == 0


def test_flag_changes_follow_the_daily_verdicts(tables):
    expected, now = set(), {r.client_id: r.data_verified for r in tables.merchant_status.collect()}
    rows = reconcile.verify_all_feeds(tables, cfg=CFG).collect()
    for r in sorted(rows, key=lambda r: (r.day, ["Sticky", "Konnektive", "VRIO", "Paysight"].index(r.feed))):
        if r.client_id in now and now[r.client_id] is not r.is_verified:
            expected.add((r.client_id, r.day, r.feed, now[r.client_id], r.is_verified))
            now[r.client_id] = r.is_verified
    assert {tuple(r) for r in flags.verified_flag_log(tables, cfg=CFG).collect()} == expected and expected


def test_messages_hold_every_line_and_fit(spark):
    rnd = random.Random(1)
    rows = [("Sticky", c, f"<{'n' * rnd.randint(0, 30)}&é", DAY + dt.timedelta(k), rnd.choice(["FAIL", "ERROR", "PASS"]), 10_000 * c, rnd.choice([None, k])) for c in range(1, 40) for k in range(12)]
    rows += [("VRIO", 1, None, DAY, "FAIL", 12, 5), ("VRIO", 2, "", DAY, "ERROR", None, None), ("VRIO", 2, "", DAY, "PASS", 1, 1), ("Paysight", 1, "x", DAY, "PASS", 1, 1)]
    lines = messages.failure_lines(spark.createDataFrame(rows, VERDICTS))
    found = messages.fill_messages(lines).orderBy("feed", "message_no").collect()
    of = lambda feed: [r for r in found if r.feed == feed]
    assert [r.text for r in of("VRIO")] == [
        "Failures: 1 | Errors: 1 | Clients affected: 2\n<b>?</b> (1):\n• 04/01/2026 — API 12 vs DB 5 (Δ7)\n<b>?</b> (2):\n• 04/01/2026 — ERROR"
    ]
    assert [r.text for r in of("Paysight")] == [r.text for r in of("Konnektive")] == ["All clear"]
    sticky = of("Sticky")
    assert [r.message_no for r in sticky] == list(range(1, len(sticky) + 1)) and len(sticky) > 1
    texts = [r.text.split("\n") for r in sticky]
    assert [r.n_lines for r in sticky] == [len(t) for t in texts] and max(len(r.text) for r in sticky) <= 4000
    for this, following in zip(sticky, texts[1:], strict=False):
        assert len(this.text) + 1 + len(following[0]) > 4000  # nothing more would have fitted
    expected = []
    for c in range(1, 40):
        bad = [r for r in rows if r[:2] == ("Sticky", c) and r[4] != "PASS"]
        if bad:
            name = max(r[2] for r in bad)[:20].replace("&", "&amp;").replace("<", "&lt;")
            expected.append(f"<b>{name}</b> ({c}):")
        for r in bad:
            what = "ERROR" if r[4] == "ERROR" else f"API {r[5]} — FAIL" if r[6] is None else f"API {r[5]} vs DB {r[6]} (Δ{abs(r[5] - r[6])})"
            expected.append(f"• {r[3]:%m/%d/%Y} — {what}")
    assert [line for t in texts for line in t][1:] == expected


def test_a_report_read_by_file_name_is_in_order(spark, tables, tmp_path):
    rows = report_files.full_report_files(tables, cfg=CFG, out_dir=str(tmp_path)).collect()
    daily = {(r.feed, r.client_id, f"{r.day:%m/%d/%Y}"): r for r in reconcile.verify_all_feeds(tables, cfg=CFG).collect()}
    assert {(r.feed, r.client_id, r.date) for r in rows} == set(daily) and len(rows) == len(daily)
    for r in rows:
        assert (r.error in ("feed", "landing", "warehouse")) == (r.status == "ERROR") == (r.feed_warehouse_pct is None and r.sync_pct is None and r.feed_count is None)
        assert r.status == daily[r.feed, r.client_id, r.date].status
    for feed in {r.feed for r in rows}:
        folder = sinks.output_folder(spark, f"full_report/{feed}", str(tmp_path))
        path = sinks.version_path(folder, sinks.run_ids(spark, folder)[-1])
        text = [open(f"{path}/{name}", encoding="utf-8").read().splitlines() for name in sorted(os.listdir(path)) if name.endswith(".csv")]
        assert all(t[0].startswith("feed,line,client_id") for t in text)
        lines = [line.split(",")[1] for t in text for line in t[1:]]
        assert lines == [str(k + 1) for k in range(len(lines))] and lines
        of_feed = sorted((r for r in rows if r.feed == feed), key=lambda r: r.line)
        assert [(r.client_id, r.date) for r in of_feed] == sorted((r.client_id, r.date) for r in of_feed)


def test_sorted_sink_keeps_order_over_many_files(spark, tmp_path):
    frame = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.write_report(frame, str(tmp_path), "csv", order=("k",))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    path = sinks.version_path(str(tmp_path), sinks.run_ids(spark, str(tmp_path))[-1])
    names = sorted(n for n in os.listdir(path) if n.endswith(".csv"))
    found = [int(x) for n in names for x in open(f"{path}/{n}", encoding="utf-8").read().splitlines()[1:]]
    assert found == list(range(5000)) and len(names) > 1


def test_gate_and_totals_come_from_the_stored_rows(tables, tmp_path):
    out = runs.run_feed_verification(tables, cfg=CFG, feed="VRIO", export=True, out_dir=str(tmp_path))
    statuses = [r.status for r in reconcile.verify_client_days(tables, cfg=CFG, feed="VRIO").collect()]
    assert tuple(out.outputs["totals"].first()) == (len(statuses), statuses.count("FAIL"), statuses.count("ERROR"))
    assert out.outputs["gate"].first().failed == any(s != "PASS" for s in statuses)
    for frame in (out.rows, out.outputs["digest"]):  # nothing is checked again
        assert frame.inputFiles() and all(str(tmp_path) in f for f in frame.inputFiles())
