"""Counts over the versioned warehouse, its analytic mirror, the enriched fact
table and the raw staging rows.

A count has three states: positive, zero and unavailable. ``groupBy`` yields no
row for the last two, so every count here is completed against a merchant x
day grid and is null only when the merchant's copy of the table is missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.config import CURRENT_END_DATE, DEFAULT, RunConfig
from crosstally.functions.expressions import day_sequence
from crosstally.sources.schemas import TENANT_TABLES
from crosstally.sources.tables import tables_of


def is_current(col: str = "end_date") -> Column:
    return F.col(col) == F.lit(CURRENT_END_DATE)


def not_flagged_bool(col: str) -> Column:
    """A boolean flag that is not true; null is kept."""
    return ~F.coalesce(F.col(col), F.lit(False))


def not_flagged_tiny(col: str) -> Column:
    """A 0/1 flag that is 0 or null."""
    return F.coalesce(F.col(col).cast("int"), F.lit(0)) == 0


def tenant_table_availability(source, path=None, cfg: RunConfig = DEFAULT, names: tuple[str, ...] = TENANT_TABLES) -> DataFrame:
    """Per merchant and copy table: is the copy readable (any row, any version), and its row count. Only ``names`` are read."""
    t = tables_of(source, path)
    counts = None
    for name in names:
        c = t.table(name).groupBy("client_id").agg(F.count(F.lit(1)).alias("n_rows"))
        c = c.withColumn("table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = t.merchants.select(F.col("id").alias("client_id"), F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    out = grid.join(counts, ["client_id", "table_name"], "left")
    return out.select(
        "client_id",
        "table_name",
        F.col("n_rows").isNotNull().alias("available"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def availability_wide(source, path=None, cfg: RunConfig = DEFAULT, names: tuple[str, ...] = TENANT_TABLES) -> DataFrame:
    """One row per merchant with an ``<table>_available`` flag for each of ``names`` (built once per table set)."""
    t = tables_of(source, path)

    def build() -> DataFrame:
        a = tenant_table_availability(t, cfg=cfg, names=names)
        return a.groupBy("client_id").agg(
            *[F.bool_or(F.when(F.col("table_name") == n, F.col("available"))).alias(f"{n}_available") for n in names]
        )

    return t.derived(f"availability of {', '.join(names)}", build)


def merchant_day_grid(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Every merchant id times every window day."""
    start, end = cfg.window
    return tables_of(source, path).merchants.select(
        F.col("id").alias("client_id"), F.explode(day_sequence(start, end)).alias("day")
    )


def complete(grid: DataFrame, counts: DataFrame, available: dict[str, str], keys=("client_id", "day")) -> DataFrame:
    """Left-join counts onto the grid: 0 when the source is available and silent, null when unavailable."""
    joined = grid.join(counts, list(keys), "left")
    cols = [F.col(c) for c in grid.columns]
    for count_col, flag_col in available.items():
        cols.append(F.when(F.col(flag_col), F.coalesce(F.col(count_col), F.lit(0))).cast("bigint").alias(count_col))
    return joined.select(*cols)


def counts_key(cfg: RunConfig) -> str:
    """Under this name a set of tables keeps the stored :func:`shared_counts` of a window."""
    return "counts {} {}".format(*cfg.window)


def _one_scan(rows: DataFrame, table: str, day: Column, counts: dict[str, Column], distinct: tuple[str, Column] | None = None) -> DataFrame:
    """Counts of a table by merchant and ``day``, and with ``distinct`` of the order ids in rows that meet its condition.

    Rows are first counted for each order id, so that a merchant with very many orders is spread over all tasks. Rows
    without a day, and those whose order id doesn't matter, meet in one group before anything is shuffled; they still tell
    that the merchant has a copy of the table.
    """
    name, wanted = distinct or (None, F.lit(False))
    order = F.when(day.isNotNull() & wanted, F.col("order_id")) if distinct else F.lit(None)
    by_order = rows.groupBy("client_id", day.alias("day"), order.cast("string").alias("order_id")).agg(
        F.lit(table).alias("table_name"), *(F.count_if(condition).alias(c) for c, condition in counts.items())
    )
    sums = [F.sum(c).alias(c) for c in counts] + ([F.count("order_id").alias(name)] if distinct else [])
    return by_order.groupBy("client_id", "day", "table_name").agg(*sums)


def shared_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Everything that :func:`warehouse_daily_counts` and :func:`distinct_order_counts` return, from one scan a table.

    Jobs that check several feeds store this once; both functions then start from the stored rows.
    """
    t = tables_of(source, path)
    start, end = cfg.window
    within = lambda day, *conditions: F.when(reduce(Column.__and__, conditions, day.between(F.lit(start), F.lit(end))), day)
    sold, counted = F.col("date_of_sale"), {}
    reportable = not_flagged_tiny("is_test") & not_flagged_tiny("is_exclude")
    order_rows = {"orders_rows": F.lit(True), "vrio_orders": F.col("is_test_actual") != "Yes"}
    staged = {
        "raw_konnektive": (F.col("feed") == "Konnektive") & F.col("txn_type").isin("SALE", "AUTHORIZE"),
        "raw_paysight": F.col("feed") == "Paysight",
    }
    is_order = (F.col("kind") == "sale") & (F.col("row_kind") == "order")
    scans = {
        "order_versions": (within(sold, is_current()), order_rows, ("warehouse_distinct", reportable)),
        "mirror_orders": (within(sold, is_current()), {}, ("mirror_distinct", reportable)),
        "enriched_orders": (within(sold, is_order), {}, ("enriched_distinct", reportable)),
        "staging_rows": (within(F.to_date("created_at"), is_current()), staged, None),
    }
    parts = []
    for table, (day, counts, distinct) in scans.items():
        parts.append(_one_scan(t.table(table), table, day, counts, distinct))
        counted |= dict.fromkeys([*counts, *(distinct or ())[:1]], table)
    grid = merchant_day_grid(t, cfg=cfg).withColumn("table_name", F.lit("merchants"))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, grid)
    held = {table: F.bool_or(F.col("table_name") == table).alias(table) for table in [*scans, "merchants"]}
    days = rows.groupBy("client_id", "day").agg(*held.values(), *(F.sum(c).alias(c) for c in counted))
    # a merchant has one row for each day of the window here, whatever the size of its tables
    merchant = Window.partitionBy("client_id")
    values = [F.when(F.bool_or(table).over(merchant), F.coalesce(c, F.lit(0))).cast("bigint").alias(c) for c, table in counted.items()]
    return days.select("client_id", "day", "merchants", *values).filter("merchants and day is not null").drop("merchants")


def warehouse_daily_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Current warehouse and staging rows per merchant-day in the five compared forms."""
    t = tables_of(source, path)
    if (stored := t.known(counts_key(cfg))) is not None:
        return stored.select("client_id", "day", "orders_rows", "vrio_orders", "raw_konnektive", "raw_paysight")
    start, end = cfg.window
    ov = t.order_versions.filter(is_current() & F.col("date_of_sale").between(F.lit(start), F.lit(end)))
    orders = ov.groupBy("client_id", F.col("date_of_sale").alias("day")).agg(
        F.count(F.lit(1)).alias("orders_rows"),
        F.count_if(F.col("is_test_actual") != "Yes").alias("vrio_orders"),
    )
    st = t.staging_rows.filter(is_current()).withColumn("day", F.to_date("created_at"))
    st = st.filter(F.col("day").between(F.lit(start), F.lit(end)) & F.col("feed").isin("Konnektive", "Paysight"))
    staging = st.groupBy("client_id", "day").agg(
        F.count_if((F.col("feed") == "Konnektive") & F.col("txn_type").isin("SALE", "AUTHORIZE")).alias("raw_konnektive"),
        F.count_if(F.col("feed") == "Paysight").alias("raw_paysight"),
    )
    readable = availability_wide(t, cfg=cfg, names=("order_versions", "staging_rows"))
    grid = merchant_day_grid(t, cfg=cfg).join(readable, "client_id", "left")
    out = complete(
        grid,
        orders.join(staging, ["client_id", "day"], "full"),
        {
            "orders_rows": "order_versions_available",
            "vrio_orders": "order_versions_available",
            "raw_konnektive": "staging_rows_available",
            "raw_paysight": "staging_rows_available",
        },
    )
    return out.select("client_id", "day", "orders_rows", "vrio_orders", "raw_konnektive", "raw_paysight")


def _distinct_per_day(df: DataFrame, start, end, name: str) -> DataFrame:
    df = df.filter(F.col("order_id").isNotNull() & F.col("date_of_sale").between(F.lit(start), F.lit(end)))
    return df.groupBy("client_id", F.col("date_of_sale").alias("day")).agg(F.count_distinct("order_id").alias(name))


def distinct_order_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Distinct reportable order ids per merchant-day in the warehouse, the mirror and the enriched table."""
    t = tables_of(source, path)
    if (stored := t.known(counts_key(cfg))) is not None:
        return stored.select("client_id", "day", "warehouse_distinct", "mirror_distinct", "enriched_distinct")
    start, end = cfg.window
    w = t.order_versions.filter(is_current() & not_flagged_bool("is_test") & not_flagged_bool("is_exclude"))
    m = t.mirror_orders.filter(is_current() & not_flagged_tiny("is_test") & not_flagged_tiny("is_exclude"))
    e = t.enriched_orders.filter(
        (F.col("kind") == "sale")
        & (F.col("row_kind") == "order")
        & not_flagged_tiny("is_test")
        & not_flagged_tiny("is_exclude")
    )
    counts = (
        _distinct_per_day(w, start, end, "warehouse_distinct")
        .join(_distinct_per_day(m, start, end, "mirror_distinct"), ["client_id", "day"], "full")
        .join(_distinct_per_day(e, start, end, "enriched_distinct"), ["client_id", "day"], "full")
    )
    readable = availability_wide(t, cfg=cfg, names=("order_versions", "mirror_orders", "enriched_orders"))
    grid = merchant_day_grid(t, cfg=cfg).join(readable, "client_id", "left")
    out = complete(
        grid,
        counts,
        {
            "warehouse_distinct": "order_versions_available",
            "mirror_distinct": "mirror_orders_available",
            "enriched_distinct": "enriched_orders_available",
        },
    )
    return out.select("client_id", "day", "warehouse_distinct", "mirror_distinct", "enriched_distinct")


def current_order_snapshot(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The current version of every order, flagged where current versions repeat or disagree."""
    ov = tables_of(source, path).order_versions
    cur = ov.filter(is_current() & F.col("order_id").isNotNull())
    dos = F.col("date_of_sale")
    g = cur.groupBy("client_id", "order_id").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.max(dos).alias("date_of_sale"),
        F.min(dos).alias("_lo"),
        F.bool_or(dos.isNull()).alias("_has_null"),
    )
    conflicting = (F.col("_lo") != F.col("date_of_sale")) | (F.col("_has_null") & F.col("date_of_sale").isNotNull())
    return g.select(
        "client_id", "order_id", "date_of_sale", "n_current", F.coalesce(conflicting, F.lit(False)).alias("conflicting")
    )


def shifted_sale_days(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Orders whose current sale day differs from the sale day of a closed version."""
    ov = tables_of(source, path).order_versions.filter(F.col("order_id").isNotNull())
    dos = F.col("date_of_sale")
    cur = is_current()
    closed = F.col("end_date").isNotNull() & ~cur
    g = ov.groupBy("client_id", "order_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_if(cur).alias("_n_cur"),
        F.count_if(closed).alias("_n_closed"),
        F.max(F.when(cur, dos)).alias("current_day"),
        F.min(F.when(closed, dos)).alias("earliest_day"),
        F.max(F.when(closed, dos)).alias("_closed_hi"),
        F.bool_or(closed & dos.isNull()).alias("_closed_null"),
    )
    cd = F.col("current_day")
    all_same = F.when(
        cd.isNull(), F.col("earliest_day").isNull()
    ).otherwise(
        ~F.col("_closed_null") & (F.col("earliest_day") == cd) & (F.col("_closed_hi") == cd)
    )
    return g.filter((F.col("_n_cur") > 0) & (F.col("_n_closed") > 0) & ~F.coalesce(all_same, F.lit(False))).select(
        "client_id", "order_id", "current_day", "earliest_day", "versions"
    )


def mirror_unmerged_duplicates(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Merchant-days where the mirror holds more current rows than distinct order ids."""
    m = tables_of(source, path).mirror_orders
    cur = m.filter(is_current() & F.col("order_id").isNotNull() & F.col("date_of_sale").isNotNull())
    per_id = cur.groupBy("client_id", "date_of_sale", "order_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_id.groupBy("client_id", "date_of_sale").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("n") > 1).alias("dup_ids"),
    )
    return g.filter(F.col("rows") > F.col("distinct_ids")).select(
        "client_id",
        "date_of_sale",
        F.col("rows").cast("bigint").alias("rows"),
        "distinct_ids",
        (F.col("rows") - F.col("distinct_ids")).cast("bigint").alias("extra"),
        "dup_ids",
    )


def approx_daily_distinct_orders(source, path=None, cfg: RunConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct current orders per merchant and sale day, over all history."""
    ov = tables_of(source, path).order_versions
    cur = ov.filter(is_current() & F.col("order_id").isNotNull() & F.col("date_of_sale").isNotNull())
    return cur.groupBy("client_id", "date_of_sale").agg(
        F.approx_count_distinct("order_id", rsd).cast("bigint").alias("approx_orders")
    )
