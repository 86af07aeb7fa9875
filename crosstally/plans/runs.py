"""Scheduled jobs: a check, its side outputs, and the rows it returns.

Each ``*_run`` function computes its result rows and performs the job's steps:
reports and snapshots are appended as new versions under an output folder
(see :mod:`crosstally.sources.sinks`), digests and gates are produced as
DataFrames. The full set of artefacts is returned by the matching ``run_*``
function; the ``*_run`` form returns just the result rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEEDS, RunConfig
from crosstally.functions.expressions import coverage_pct, day_text
from crosstally.operators import billing, feeds, presence
from crosstally.operators.roster import check_spine, skipped_merchants
from crosstally.operators.warehouse import counts_key, shared_counts, warehouse_daily_counts
from crosstally.plans import flags, reconcile, reports
from crosstally.sources import sinks
from crosstally.sources.schemas import MERCHANT_STATUS
from crosstally.sources.tables import Tables, tables_of

KEYS = ["client_id", "day"]


@dataclass
class RunOutputs:
    """Everything a job produced: result rows plus named side outputs and where they were written."""

    rows: DataFrame
    outputs: dict[str, DataFrame] = field(default_factory=dict)
    written: dict[str, str] = field(default_factory=dict)


# ---------------------------------------------------------------- verification


def run_feed_verification(
    source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky", export: bool = False,
    out_dir: str | None = None, refetch=None, job: str = "feed_run",
) -> RunOutputs:
    """Verify one feed over the window with retries, report, digest and gate; never writes the verified flag.

    ``refetch(attempt, error_keys)`` may return a fresh :class:`Tables` for a
    retry of the ERROR merchant-days (for example with re-fetched responses).
    Without it a retry would re-read unchanged inputs and give the same
    result, so no retry plan is built.

    The checks are carried out once, while their rows are stored under the name
    of the ``job``. The write tells the totals and the gate; digest and report
    start from the stored rows.
    """
    t = tables_of(source, path)
    cfg.window  # rejects a reversed window before any plan is built
    rows = first = reconcile.verify_details(t, cfg=cfg, feed=feed)
    if refetch is not None and cfg.retries > 0:
        attempts = first.withColumn("attempt", F.lit(1))
        current = first
        for attempt in range(2, cfg.retries + 2):
            errors = current.filter(F.col("status") == "ERROR").select(*KEYS)
            fresh: Tables = refetch(attempt, errors)
            current = reconcile.verify_details(fresh, cfg=cfg, feed=feed).join(errors, KEYS, "left_semi")
            attempts = attempts.unionByName(current.withColumn("attempt", F.lit(attempt)))
        rows = reports.settle_attempts(attempts, cfg.retries)
    folder = sinks.output_folder(t.spark, f"{job}/{feed}", out_dir)
    is_status = lambda name: F.count_if(F.col("status") == name)
    details, told = sinks.write_observed(rows, folder, days=F.count("*"), failed=is_status("FAIL"), errors=is_status("ERROR"))
    rows = details.select(*reconcile.VERIFY_COLUMNS)
    out = RunOutputs(rows, written={"rows": folder})
    out.outputs["skipped"] = skipped_merchants(t, cfg=cfg, feed=feed)
    out.outputs["digest"] = reports.digest(rows)
    out.outputs["totals"] = t.spark.createDataFrame([(told["days"], told["failed"], told["errors"])], "days bigint, failed bigint, errors bigint")
    out.outputs["gate"] = out.outputs["totals"].select((F.col("failed") + F.col("errors") > 0).alias("failed"))
    if export:
        folder = sinks.output_folder(t.spark, f"verification_report/{feed}", out_dir)
        out.outputs["report"] = sinks.write_report(reports.report_rows(details), folder, order=("client_id", "day"))
        out.written["report"] = folder
    return out


def feed_verification_run(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """Daily verification of one feed over the trailing window, after retries."""
    return run_feed_verification(source, path, cfg, feed).rows


def store_shared_checks(t: Tables, cfg: RunConfig, out_dir: str | None = None) -> None:
    """Store the table counts and mirror checks of the window, which all feeds share, so that they are carried out once.

    A step that fails is left out: the feeds that need it meet the same failure one by one, and report it.
    """
    steps = {
        "counts": (counts_key(cfg), lambda: shared_counts(t, cfg=cfg)),
        "mirrors": (reconcile.mirror_key(cfg), lambda: reconcile.mirror_reconciliation(t, cfg=cfg)),
    }
    for name, (key, build) in steps.items():
        if t.known(key) is None:
            try:
                stored = sinks.write_report(build(), sinks.output_folder(t.spark, f"shared_checks/{name}", out_dir))
            except Exception:
                continue
            t.derived(key, lambda stored=stored: stored)


def run_all_feeds(source, path=None, cfg: RunConfig = DEFAULT, archive: bool = True, out_dir: str | None = None) -> RunOutputs:
    """All four feeds in sequence; a feed that fails is reported and the others still run.

    With ``archive`` each feed is carried out in its turn, and its report stored. Without it the plans run later, as one, so that
    only a feed whose plan cannot be built is set apart. The mirror checks do not depend on the feed and run once.
    """
    t = tables_of(source, path)
    if archive:
        store_shared_checks(t, cfg, out_dir)
    parts, gates, errors = [], [], {}
    written = {}
    for feed in FEEDS:
        try:
            if archive:
                run = run_feed_verification(t, cfg=cfg, feed=feed, export=True, out_dir=out_dir, job="daily_run")
                rows, gate = run.rows, run.outputs["gate"]
                written[feed] = run.written["report"]
            else:
                rows = reconcile.verify_client_days(t, cfg=cfg, feed=feed)
                gate = reports.gate(rows)
        except Exception as exc:  # one broken feed must not stop the others
            errors[feed] = repr(exc)
            continue
        parts.append(rows)
        gates.append(gate.withColumn("feed", F.lit(feed)))
    if not parts:
        raise RuntimeError(f"no feed could be verified: {errors}")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    gate_rows = gates[0]
    for g in gates[1:]:
        gate_rows = gate_rows.unionByName(g)
    unstable = gate_rows.agg(
        (F.coalesce(F.bool_or("failed"), F.lit(False)) | F.lit(bool(errors))).alias("unstable")
    )
    out = RunOutputs(union, {"gates": gate_rows, "unstable": unstable}, written)
    out.outputs["feed_errors"] = t.spark.createDataFrame(list(errors.items()) or [], "feed string, error string")
    return out


def all_feeds_daily_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The scheduled daily run: all four feeds, combined into one result."""
    return run_all_feeds(source, path, cfg).rows


# ---------------------------------------------------------------- verified flag


def merge_verified_flag(status: DataFrame, results: DataFrame, profile: str = "unified", dry_run: bool = False) -> DataFrame:
    """New merchant_status state: each merchant's flag from its latest checked day; never inserts merchants.

    ``unified`` counts an ERROR day as not verified; ``standalone`` skips ERROR days.
    """
    days = results if profile == "unified" else results.filter(F.col("status") != "ERROR")
    latest = days.groupBy("client_id").agg(F.max_by(F.col("is_verified"), F.col("day")).alias("new_value"))
    j = status.join(latest, "client_id", "left")
    apply = F.lit(not dry_run) & F.col("new_value").isNotNull()
    value = F.when(apply, F.col("new_value")).otherwise(F.col("data_verified"))
    changed = ~value.eqNullSafe(F.col("data_verified"))
    return j.select(*[value.alias(c) if c == "data_verified" else F.col(c) for c in status.columns], changed.alias("changed"))


def current_status(t: Tables, out_dir: str | None) -> DataFrame:
    """The merchant_status that a job starts from: the input table with all flags that jobs have logged under ``out_dir``.

    Jobs that share an output folder thus build on each other's flags; a job without one judges its input alone.
    """
    return flags.with_logged_flags(t.merchant_status, flags.read_log(t.spark, flags.log_folder(t.spark, out_dir))) if out_dir else t.merchant_status


def update_flags(t: Tables, results: DataFrame, profile: str, dry_run: bool, out_dir: str | None, out: RunOutputs) -> DataFrame:
    """Merge the flags of a run and, unless it is a dry run, log them and write the new snapshot. Returns the merged rows."""
    merged = merge_verified_flag(current_status(t, out_dir), results, profile, dry_run)
    merged = sinks.write_report(merged, sinks.output_folder(t.spark, "flag_changes", out_dir))
    out.outputs["status_change"] = merged
    if not dry_run:
        if out_dir:
            flags.append_run(merged.filter("changed").select("client_id", "data_verified"), flags.log_folder(t.spark, out_dir))
        folder = sinks.output_folder(t.spark, "merchant_status", out_dir)
        status = current_status(t, out_dir) if out_dir else merged  # with what other jobs have logged meanwhile
        out.outputs["status"] = sinks.write_report(status.select(*MERCHANT_STATUS.fieldNames()), folder)
        out.written["status"] = folder
    return merged


def verified_flag_merge(
    source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky", out_dir: str | None = None
) -> DataFrame:
    """New merchant_status snapshot from one feed's verification results, written as a new version."""
    t = tables_of(source, path)
    results = reconcile.verify_client_days(t, cfg=cfg, feed=feed)
    merged = update_flags(t, results, cfg.profile, cfg.dry_run, out_dir, RunOutputs(results))
    return merged.select("client_id", "timezone", "data_verified", "changed")


def run_verification_with_flag(
    source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky", out_dir: str | None = None
) -> RunOutputs:
    t = tables_of(source, path)
    results = reconcile.verify_client_days(t, cfg=cfg, feed=feed)
    results_folder = sinks.output_folder(t.spark, f"verification_results/{feed}", out_dir)
    results = sinks.write_report(results, results_folder)
    out = RunOutputs(results, written={"results": results_folder})
    merged = update_flags(t, results, "unified", cfg.dry_run, out_dir, out)
    out.rows = merged.select("client_id", "data_verified", "changed")
    out.outputs["gate"] = reports.gate(results)
    return out


def verification_with_flag_update(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """One-pass verification of one feed that also records each merchant's data-verified flag."""
    return run_verification_with_flag(source, path, cfg, feed).rows


# ---------------------------------------------------------------- standalone coverage checks


def coverage_verdict(rows: DataFrame, cfg: RunConfig) -> DataFrame:
    fc, wh = F.col("feed_count"), F.col("warehouse_count")
    ok = fc.isNotNull() & wh.isNotNull()
    cov = coverage_pct(fc, wh)
    status = F.when(~ok, F.lit("ERROR")).when(cov >= cfg.coverage_threshold * 100.0, F.lit("PASS")).otherwise(F.lit("FAIL"))
    return rows.select(
        *KEYS,
        status.alias("status"),
        F.when(ok, fc).cast("bigint").alias("feed_count"),
        F.when(ok, wh).cast("bigint").alias("warehouse_count"),
        F.when(ok, cov).cast("double").alias("coverage"),
    )


def _standalone_steps(t: Tables, rows: DataFrame, cfg: RunConfig, job: str, out_dir: str | None) -> RunOutputs:
    """Write the report, update data_verified from the latest non-ERROR day unless dry run, and gate."""
    folder = sinks.output_folder(t.spark, f"{job}/report", out_dir)
    rows = sinks.write_report(rows, folder)
    out = RunOutputs(rows, {"report": rows}, {"report": folder})
    verdicts = rows.select(*KEYS, "status", (F.col("status") == "PASS").alias("is_verified"))
    update_flags(t, verdicts, "standalone", cfg.dry_run, out_dir, out)
    out.outputs["gate"] = reports.gate(rows)
    return out


def run_konnektive_coverage(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> RunOutputs:
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="Konnektive").select(*KEYS)
    fc = feeds.konnektive_local_day_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg).select(*KEYS, F.col("count").alias("feed_count"))
    wh = warehouse_daily_counts(t, cfg=cfg).select(*KEYS, F.col("orders_rows").alias("warehouse_count"))
    rows = coverage_verdict(spine.join(fc, KEYS, "left").join(wh, KEYS, "left"), cfg)
    return _standalone_steps(t, rows, cfg, "konnektive_coverage_run", out_dir)


def konnektive_coverage_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Standalone Konnektive check: transactions by merchant-local day against warehouse orders at 90%."""
    return run_konnektive_coverage(source, path, cfg).rows


def run_vrio_coverage(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> RunOutputs:
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="VRIO").select(*KEYS)
    fc = feeds.vrio_counts(feeds.responses_near(t, cfg=cfg), cfg=cfg, profile="standalone").select(*KEYS, F.col("non_test_items").alias("feed_count"))
    wh = warehouse_daily_counts(t, cfg=cfg).select(*KEYS, F.col("vrio_orders").alias("warehouse_count"))
    rows = coverage_verdict(spine.join(fc, KEYS, "left").join(wh, KEYS, "left"), cfg)
    return _standalone_steps(t, rows, cfg, "vrio_coverage_run", out_dir)


def vrio_coverage_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Standalone VRIO check: non-test line items against warehouse orders at 90%."""
    return run_vrio_coverage(source, path, cfg).rows


def run_paysight_coverage(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> RunOutputs:
    t = tables_of(source, path)
    rows = reconcile.dual_coverage_verdict(reconcile.paysight_inputs(t, cfg=cfg, profile="standalone"), cfg, "status")
    return _standalone_steps(t, rows, cfg, "paysight_coverage_run", out_dir)


def paysight_coverage_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Standalone Paysight check: all rows against the raw table and order rows against the warehouse."""
    return run_paysight_coverage(source, path, cfg).rows


# ---------------------------------------------------------------- presence monitors


def run_presence(source, path=None, cfg: RunConfig = DEFAULT, kind: str = "alert") -> RunOutputs:
    t = tables_of(source, path)
    summary = presence.presence_summary(t, cfg=cfg, kind=kind)
    out = RunOutputs(summary)
    out.outputs["grid"] = presence.presence_grid(t, cfg=cfg, kind=kind)
    widest = max(cfg.presence_windows)
    out.outputs["digest"] = presence.silent_merchants(t, cfg=cfg, kind=kind).filter(F.col("window_days") == widest)
    out.outputs["gate"] = summary.filter(F.col("failed").isNotNull()).select("failed")
    return out


def alert_presence_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily alert monitor: merchants silent for 3 and 7 days, failing when any is silent for 3."""
    return run_presence(source, path, cfg, "alert").rows


def chargeback_presence_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Daily chargeback monitor: merchants silent for 3 and 7 days, failing when any is silent for 3."""
    return run_presence(source, path, cfg, "chargeback").rows


# ---------------------------------------------------------------- billing


def merge_account_sheet(records: DataFrame, parsed: DataFrame, subs: DataFrame, tiers: DataFrame) -> DataFrame:
    """New account sheet: revenue, tier and last payment written onto each billed merchant's last record."""
    v = F.try_parse_json("fields")
    old = records.select(
        "record_id",
        "position",
        F.try_variant_get(v, "$['Revenue (last 30 days)']", "decimal(18,2)").alias("old_revenue"),
        F.try_variant_get(v, "$['Price Tier']", "int").alias("old_tier"),
        F.try_variant_get(v, "$['Last Payment Date']", "string").alias("old_last_payment"),
    ).join(parsed.select("record_id", "client_id"), "record_id", "left")
    target = parsed.groupBy("client_id").agg(F.max_by("record_id", "position").alias("record_id"))
    billed = subs.groupBy("client_id").agg(F.max("last_paid").alias("last_paid"))
    new = (
        target.join(billed, "client_id", "inner")
        .join(tiers, "client_id", "left")
        .select(
            "record_id",
            F.col("revenue").alias("new_revenue"),
            F.col("tier").alias("new_tier"),
            day_text(F.col("last_paid")).alias("new_last_payment"),
        )
    )
    j = old.join(new, "record_id", "left")
    write = F.col("new_revenue").isNotNull()
    return j.select(
        "record_id",
        "client_id",
        F.coalesce(write, F.lit(False)).alias("updated"),
        F.when(write, F.col("new_revenue")).otherwise(F.col("old_revenue")).cast("decimal(18,2)").alias("revenue"),
        F.when(write, F.col("new_tier")).otherwise(F.col("old_tier")).cast("int").alias("tier"),
        F.when(write, F.coalesce(F.col("new_last_payment"), F.col("old_last_payment")))
        .otherwise(F.col("old_last_payment"))
        .alias("last_payment"),
    )


def run_account_sheet(
    source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None, client_bands: dict | None = None
) -> RunOutputs:
    """Write the new account sheet, and list the billed merchants that have no record on it."""
    t = tables_of(source, path)
    records, subs = billing.account_sheet_records(t, cfg=cfg), billing.billable_subscriptions(t, cfg=cfg)
    sheet = merge_account_sheet(t.account_records, records, subs, billing.revenue_tiers(t, cfg=cfg, client_bands=client_bands))
    folder = sinks.output_folder(t.spark, "account_sheet", out_dir)
    missing = sinks.output_folder(t.spark, "merchants_without_record", out_dir)
    out = RunOutputs(sinks.write_report(sheet, folder), written={"account_sheet": folder, "unmatched": missing})
    out.outputs["unmatched"] = sinks.write_report(unmatched_report_merchants(subs, records), missing)
    return out


def account_sheet_merge(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """New account sheet state after writing revenue, tier and last payment date."""
    return run_account_sheet(source, path, cfg).rows


def unmatched_report_merchants(report: DataFrame, parsed_records: DataFrame) -> DataFrame:
    """Merchants on the revenue report with no account record."""
    return report.select("client_id").distinct().join(parsed_records.select("client_id"), "client_id", "left_anti")


def revenue_report_rows(t: Tables, cfg: RunConfig) -> DataFrame:
    subs = billing.billable_subscriptions(t, cfg=cfg)
    rev = billing.trailing_revenue(t, cfg=cfg)
    na = F.lit("N/A")
    return subs.join(rev, "client_id", "left").select(
        "client_id",
        "client_name",
        "subscription_id",
        F.concat(F.lit(cfg.subscription_base_url), F.col("subscription_id")).alias("link"),
        F.coalesce(day_text(F.col("last_paid")), na).alias("last_payment"),
        F.coalesce(day_text(F.col("next_payment")), na).alias("next_payment"),
        "revenue",
        "status",
    )


def run_revenue_report(
    source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None, client_bands: dict | None = None
) -> RunOutputs:
    t = tables_of(source, path)
    folder = sinks.output_folder(t.spark, "revenue_report", out_dir)
    rows = sinks.write_report(revenue_report_rows(t, cfg), folder)
    out = RunOutputs(rows, {"report": rows}, {"report": folder})
    out.outputs["grand_total"] = rows.select("client_id", "revenue").distinct().agg(
        F.sum("revenue").cast("decimal(18,2)").alias("grand_total")
    )
    # The account sheet is written in dry runs too; only billing changes are held back.
    sheet = run_account_sheet(t, cfg=cfg, out_dir=out_dir, client_bands=client_bands)
    out.outputs |= {"account_sheet": sheet.rows, "unmatched": sheet.outputs["unmatched"]}
    out.written |= sheet.written
    return out


def revenue_report_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Monthly billing report with trailing revenue; also writes the account sheet."""
    return run_revenue_report(source, path, cfg).rows


def price_changes(decision_rows: DataFrame) -> DataFrame:
    """Item price changes for upgrades and downgrades, effective from the next renewal, without proration."""
    moves = decision_rows.filter(F.col("decision").isin("upgrade", "downgrade"))
    return moves.select(
        "client_id",
        "subscription_id",
        "item_id",
        F.col("new_price_id").alias("price_id"),
        F.col("next_payment").alias("effective_from"),
        F.lit("none").alias("proration"),
    )


def run_tier_change(
    source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None, price_ids=None, client_bands: dict | None = None
) -> RunOutputs:
    """Decide all tiers, merchants in ``client_bands`` by their own bands, and write the price changes unless dry run."""
    t = tables_of(source, path)
    dfolder = sinks.output_folder(t.spark, "tier_decisions", out_dir)
    detail = sinks.write_report(billing.tier_decision_rows(t, cfg=cfg, price_ids=price_ids, client_bands=client_bands), dfolder)
    decisions = detail.select(*billing.TIER_DECISION_COLUMNS)
    out = RunOutputs(decisions, {"decisions": decisions}, {"decisions": dfolder})
    out.outputs["digest"] = billing.tier_digest(decisions, cfg.dry_run)
    changes = price_changes(detail)
    out.outputs["price_changes"] = changes
    if not cfg.dry_run:
        cfolder = sinks.output_folder(t.spark, "price_changes", out_dir)
        out.outputs["price_changes"] = sinks.write_report(changes, cfolder)
        out.written["price_changes"] = cfolder
    return out


def tier_change_run(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Apply due tier changes (unless dry run) and return the decisions."""
    return run_tier_change(source, path, cfg).rows


def tier_digest(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    return billing.tier_digest(billing.tier_decisions(source, path, cfg), cfg.dry_run)


# ---------------------------------------------------------------- export


def report_export(
    source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky", folder: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Save the verification report to a folder and return it as read back."""
    t = tables_of(source, path)
    folder = sinks.output_folder(t.spark, f"report_export/{feed}/{fmt}", folder)
    return sinks.write_report(reports.verification_report(t, cfg=cfg, feed=feed), folder, fmt)

