"""The ladder of tier decisions, the billing report and the account sheet, on rows made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from crosstally.config import RunConfig
from crosstally.operators import billing, feeds
from crosstally.plans import runs
from crosstally.sources.schemas import TABLES
from crosstally.sources.tables import Tables

CFG = RunConfig(as_of="2026-05-01")
#: (client, opted in, days to the next payment, status, price in cents, revenue, expected decision)
LADDER = [
    (1, False, 2, "active", 9900, 20_000, "not_enrolled"),
    (2, True, None, "active", 9900, 20_000, "no_due_date"),
    (3, True, 0, "active", 9900, 20_000, "not_due"),
    (4, True, 4, "active", 9900, 20_000, "not_due"),
    (5, True, 1, "trialing", 9900, 20_000, "held"),
    (6, True, 3, None, 9900, 20_000, "held"),
    (7, True, 3, "active", 9900, None, "revenue_unavailable"),
    (8, True, 2, "active", None, 20_000, "missing_price"),
    (9, True, 2, "active", 49_949, 20_000, "unchanged"),
    (10, True, 2, "active", 9900, 600_000, "unpriced_tier"),
    (11, True, 3, "active", 9900, 10_001, "upgrade"),
    (12, True, 3, "active", 49_900, 10_000, "downgrade"),
]


def _epoch(days):
    return None if days is None else int(dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc).timestamp()) + days * 86400


@pytest.fixture(scope="module")
def tables(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, TABLES[name])
    paid = {"id": "in", "status_transitions": {"paid_at": _epoch(-20)}}
    body = lambda c, due, status, cents: json.dumps(
        {"id": f"s{c}", "status": status, "latest_invoice": paid if c % 2 else None, "items": {"data": [{"id": f"i{c}", "current_period_end": _epoch(due), "price": {"id": "p", "unit_amount": cents}}]}}
    )
    subs = [(c, "ref", f"s{c}", body(c, due, status, cents)) for c, _, due, status, cents, _, _ in LADDER]
    subs += [(20, "ref", "s20", None), (21, "ref", "s21", None), (22, "ref", "s22", None)]
    merchants = [(c, f"shop {c}", True, False) for c in range(1, 13)] + [(20, "failed lookup", True, False), (21, "", True, False), (22, "gone", False, False)]
    record = lambda c, opted, **more: json.dumps({"Client ID": c, "New Pricing model": opted} | more)
    accounts = [(f"r{c}", c, record(c, opted)) for c, opted, *_ in LADDER if c != 12]
    accounts += [("r12a", 50, record("12", False, Notes="x")), ("r12b", 51, record(" 12 ", True, **{"Last Payment Date": "2026-01-01"})), ("none", 52, "{}")]
    sale = lambda c, total: (c, f"o{c}", "sale", "order", None, dt.date(2026, 4, 20), dt.date(2026, 4, 20), True, Decimal(total), 0, 0)
    return Tables.from_frames(
        spark,
        merchants=frame("merchants", merchants),
        billing_subscriptions=frame("billing_subscriptions", subs),
        account_records=frame("account_records", accounts),
        enriched_orders=frame("enriched_orders", [sale(c, revenue) for c, *_, revenue, _ in LADDER if revenue is not None]),
    )


def test_every_rung_of_the_ladder(tables):
    prices = {99: "p99", 499: "p499"}
    rows = billing.tier_decisions(tables, cfg=CFG, price_ids=prices)
    found = {r.client_id: (r.decision, r.due) for r in rows.collect()}
    first_due = [d for *_, d in LADDER].index("held")
    assert {c: found[c] for c, *_ in LADDER} == {row[0]: (row[-1], k >= first_due) for k, row in enumerate(LADDER)}
    assert found[20] == ("not_enrolled", False) and not {21, 22} & set(found)  # no name, and not active
    digest = {r.decision: r for r in billing.tier_digest(rows, dry_run=True).collect()}
    assert digest["held"].clients == [5, 6] and digest["held"].n == 2 and digest["held"].headline is None and digest["held"].dry_run
    none_due = billing.tier_digest(rows.filter("not due")).collect()
    assert {r.headline for r in none_due} == {"none due"}
    assert {r.headline for r in billing.tier_digest(rows.filter("decision = 'held'")).collect()} == {"2 due, no change"}


def test_report_shows_unknown_dates_and_the_sheet_keeps_old_ones(tables, tmp_path):
    out = runs.run_revenue_report(tables, cfg=CFG, out_dir=str(tmp_path))
    report = {r.client_id: r for r in out.rows.collect()}
    assert (report[1].last_payment, report[1].next_payment) == ("2026-04-11", "2026-05-03") and report[1].link.endswith("/s1")
    assert (report[2].last_payment, report[2].next_payment) == ("N/A", "N/A") and report[20].status is None
    assert out.outputs["grand_total"].first()[0] == sum(row[5] or 0 for row in LADDER)
    sheet = {r.record_id: r for r in out.outputs["account_sheet"].collect()}
    assert sheet["r12b"].updated and not sheet["r12a"].updated  # the last of a merchant's records
    assert sheet["r12b"].last_payment == "2026-01-01" and sheet["r12b"].tier == 99 and sheet["r1"].last_payment == "2026-04-11"
    assert not sheet["r7"].updated  # its revenue is unavailable
    assert {r.client_id for r in out.outputs["unmatched"].collect()} == {20}


def test_transactions_count_on_the_merchants_own_day(spark):
    """Times are New York wall clock: 23:30 there is the next day in UTC, and 02:30 the day before in Los Angeles."""
    days = [dt.date(2026, 4, d) for d in (9, 10, 11)]
    times = {days[0]: ["2026-04-09 23:30:00"], days[1]: ["2026-04-10 02:30:00", "2026-04-10 12:00:00", "2026-04-10 12:00:00"], days[2]: []}
    body = lambda rows: json.dumps({"result": "SUCCESS", "message": {"totalResults": len(rows), "data": [{"orderId": "1", "txnType": "SALE", "dateCreated": x} for x in rows]}})
    pages = [(c, "Konnektive", day, "SALE", 1, 200, body(times[day]), dt.datetime(2026, 5, 1)) for c in (1, 2) for day in days]
    tables = Tables.from_frames(
        spark,
        merchants=spark.createDataFrame([(1, "utc", True, False), (2, "west", True, False)], TABLES["merchants"]),
        merchant_status=spark.createDataFrame([(1, "UTC", None, None), (2, "America/Los_Angeles", None, None)], TABLES["merchant_status"]),
        feed_responses=spark.createDataFrame(pages, TABLES["feed_responses"]),
    )
    counts = feeds.konnektive_local_day_counts(tables, cfg=RunConfig(start="2026-04-10", end="2026-04-10"))
    assert {r.client_id: r["count"] for r in counts.collect()} == {1: 4, 2: 2}


def test_coverage_passes_at_nine_tenths(spark):
    day = dt.date(2026, 4, 1)
    rows = [(1, day, 10, 9), (2, day, 100, 89), (3, day, 0, 0), (4, day, 0, 1), (5, day, None, 3), (6, day, 3, None), (7, day, 5, 50)]
    found = runs.coverage_verdict(spark.createDataFrame(rows, "client_id long, day date, feed_count long, warehouse_count long"), CFG).collect()
    assert {r.client_id: r.status for r in found} == {1: "PASS", 2: "FAIL", 3: "PASS", 4: "FAIL", 5: "ERROR", 6: "ERROR", 7: "PASS"}
    assert all(r.coverage is None and r.feed_count is None for r in found if r.status == "ERROR")
