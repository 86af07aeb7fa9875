"""Alert and chargeback feed monitoring: which active merchants have gone silent.

Both event kinds share one code path; only the label rule differs (alert
sources are listed, chargebacks only show presence). Windows end at the same
day, so each merchant's last event date decides its silence for every window
with one aggregate instead of a join per window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.operators.roster import is_active
from crosstally.sources.tables import tables_of

KINDS = ("alert", "chargeback")


def _check_kind(kind: str) -> None:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")


def events_of(source, path=None, kind: str = "alert") -> DataFrame:
    _check_kind(kind)
    return tables_of(source, path).dispute_events.filter(F.col("kind") == kind)


def _sources_agg(kind: str) -> F.Column:
    if kind == "alert":
        return F.array_sort(F.collect_set("source")).alias("sources")
    return F.lit(None).cast("array<string>").alias("sources")


def daily_dispute_counts(
    source, path=None, cfg: RunConfig = DEFAULT, kind: str = "alert", days: int = 7,
    start: dt.date | None = None, end: dt.date | None = None,
) -> DataFrame:
    """Events per merchant and day in an inclusive range, with the distinct alert sources seen."""
    end = end or cfg.monitor_end
    start = start or end - dt.timedelta(days=days - 1)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    ev = events_of(source, path, kind).filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    return ev.groupBy("client_id", "event_date").agg(F.count(F.lit(1)).alias("n_events"), _sources_agg(kind))


def active_named(source, path=None) -> DataFrame:
    m = tables_of(source, path).merchants
    return m.filter(is_active(m)).select(F.col("id").alias("client_id"), "name")


def _last_event(source, path, kind: str, end: dt.date, days: int) -> DataFrame:
    """Each merchant's latest event of the last ``days`` days."""
    start = end - dt.timedelta(days=days - 1)
    ev = events_of(source, path, kind).filter(F.col("event_date").between(F.lit(start), F.lit(end)))
    return ev.groupBy("client_id").agg(F.max("event_date").alias("last_event"))


def silent_merchants(source, path=None, cfg: RunConfig = DEFAULT, kind: str = "alert") -> DataFrame:
    """Active merchants with no event of the kind on any day of each trailing window."""
    t = tables_of(source, path)
    end = cfg.monitor_end
    active = active_named(t).join(_last_event(t, None, kind, end, max(cfg.presence_windows)), "client_id", "left")
    windows = F.explode(F.array(*[F.lit(w) for w in cfg.presence_windows])).alias("window_days")
    per_window = active.select("client_id", "name", "last_event", windows)
    first_day = F.date_sub(F.lit(end), F.col("window_days") - 1)
    silent = F.col("last_event").isNull() | (F.col("last_event") < first_day)
    return per_window.filter(silent).select(F.col("window_days").cast("int"), "client_id", "name")


def presence_grid(source, path=None, cfg: RunConfig = DEFAULT, kind: str = "alert") -> DataFrame:
    """Per window and active merchant: daily counts in date order, a label, and whether any event fell in it."""
    t = tables_of(source, path)
    end = cfg.monitor_end
    widest = max(cfg.presence_windows)
    daily = daily_dispute_counts(t, cfg=cfg, kind=kind, days=widest, end=end)
    per_merchant = daily.groupBy("client_id").agg(
        F.map_from_entries(F.collect_list(F.struct("event_date", F.struct("n_events", "sources")))).alias("by_day")
    )
    windows = F.explode(F.array(*[F.lit(w) for w in cfg.presence_windows])).alias("window_days")
    grid = active_named(t).join(per_merchant, "client_id", "left").select("client_id", "name", "by_day", windows)
    days = F.sequence(F.date_sub(F.lit(end), F.col("window_days") - 1), F.lit(end), F.expr("interval 1 day"))
    cells = F.transform(days, lambda d: F.element_at(F.col("by_day"), d))
    g = grid.withColumn("cells", F.when(F.col("by_day").isNotNull(), cells))
    counts = F.transform(
        F.coalesce(F.col("cells"), F.array_repeat(F.lit(None).cast("struct<n_events:bigint,sources:array<string>>"), F.col("window_days"))),
        lambda c: c["n_events"],
    )
    has_data = F.coalesce(F.exists(F.col("cells"), lambda c: c.isNotNull()), F.lit(False))
    if kind == "alert":
        srcs = F.array_sort(
            F.array_distinct(F.flatten(F.transform(F.filter(F.col("cells"), lambda c: c.isNotNull()), lambda c: c["sources"])))
        )
        label = (
            F.when(~has_data, F.lit("NO DATA"))
            .when(F.size(srcs) == 0, F.lit("None"))
            .otherwise(F.array_join(srcs, ", "))
        )
    else:
        label = F.when(has_data, F.lit("OK")).otherwise(F.lit("NO DATA"))
    return g.select(
        F.col("window_days").cast("int"),
        "client_id",
        "name",
        counts.alias("counts"),
        label.alias("label"),
        has_data.alias("has_data"),
    )


def presence_summary(source, path=None, cfg: RunConfig = DEFAULT, kind: str = "alert") -> DataFrame:
    """Per window: active merchants, those with data, those missing, and all events of the kind."""
    t = tables_of(source, path)
    end = cfg.monitor_end
    windows = sorted(cfg.presence_windows)
    active = active_named(t).join(_last_event(t, None, kind, end, max(cfg.presence_windows)), "client_id", "left")

    def first(w: int) -> dt.date:
        return end - dt.timedelta(days=w - 1)

    # Merchants and events go through one global aggregate, tagged by origin.
    ev = events_of(t, None, kind).filter(F.col("event_date").between(F.lit(first(max(windows))), F.lit(end)))
    tagged = active.select(F.lit(True).alias("is_merchant"), F.col("last_event").alias("d")).unionByName(
        ev.select(F.lit(False).alias("is_merchant"), F.col("event_date").alias("d"))
    )
    is_m = F.col("is_merchant")
    both = tagged.agg(
        F.count_if(is_m).alias("active"),
        *[F.count_if(is_m & (F.col("d") >= F.lit(first(w)))).alias(f"with_{w}") for w in windows],
        *[F.count_if(~is_m & (F.col("d") >= F.lit(first(w)))).alias(f"events_{w}") for w in windows],
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(w).alias("window_days"),
                    F.col(f"with_{w}").alias("with_data"),
                    F.col(f"events_{w}").alias("total_events"),
                )
                for w in windows
            ]
        )
    ).alias("r")
    out = both.select("active", rows).select(
        F.col("r.window_days").cast("int").alias("window_days"),
        F.col("active").cast("bigint").alias("active"),
        F.col("r.with_data").cast("bigint").alias("with_data"),
        (F.col("active") - F.col("r.with_data")).cast("bigint").alias("missing"),
        F.col("r.total_events").cast("bigint").alias("total_events"),
    )
    failed = F.when(F.col("window_days") == windows[0], F.col("missing") > 0)
    return out.withColumn("failed", failed)
