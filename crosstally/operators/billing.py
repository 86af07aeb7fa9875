"""Monthly billing: decoded subscriptions, trailing revenue, price tiers and
the tier decision for each billable subscription.

Revenue bands are a short ordered list supplied by the caller. Each revenue
row carries its band list as an array (a merchant's own list replaces the
default), and the tier is the first element whose inclusive upper bound covers
the revenue, so no range join is needed.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.functions.expressions import cents_to_amount, epoch_day, json_type, strip_ws
from crosstally.operators.roster import is_active
from crosstally.operators.warehouse import availability_wide
from crosstally.sources.tables import tables_of

# Default revenue bands: inclusive upper bound of trailing revenue -> monthly tier (None = unbounded).
DEFAULT_BANDS: tuple[tuple[Decimal | None, int], ...] = (
    (Decimal("10000.00"), 99),
    (Decimal("50000.00"), 499),
    (Decimal("500000.00"), 1299),
    (Decimal("3000000.00"), 2499),
    (None, 3999),
)

REVENUE_ROW_KINDS = ("order", "alert_orphan", "alert_event")


def default_price_ids(bands=DEFAULT_BANDS) -> dict[int, str]:
    """A price id per tier, named after the tier; deployments pass their billing system's ids instead."""
    return {tier: f"price_tier_{tier}" for _, tier in bands}


# ---------------------------------------------------------------- decoding


def decode_subscription(body: Column, zone: str = "UTC") -> list[Column]:
    v = F.try_parse_json(body)
    item = F.try_variant_get(v, "$.items.data[0]", "variant")
    unit = F.try_variant_get(item, "$.price.unit_amount", "bigint")
    plan = F.try_variant_get(item, "$.plan.amount", "bigint")
    return [
        F.try_variant_get(v, "$.status", "string").alias("status"),
        F.try_variant_get(item, "$.id", "string").alias("item_id"),
        F.try_variant_get(item, "$.price.id", "string").alias("price_id"),
        cents_to_amount(F.coalesce(unit, plan)).alias("price"),
        epoch_day(F.try_variant_get(item, "$.current_period_end", "bigint"), zone).alias("next_payment"),
        epoch_day(F.try_variant_get(v, "$.latest_invoice.status_transitions.paid_at", "bigint"), zone).alias("last_paid"),
    ]


SUBSCRIPTION_COLUMNS = ["status", "item_id", "price_id", "price", "next_payment", "last_paid"]


def subscription_details(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Status, first item's price, next payment and last paid date of each looked-up subscription."""
    b = tables_of(source, path).billing_subscriptions
    ok = F.col("body").isNotNull()
    decoded = b.select("client_id", "subscription_id", ok.alias("lookup_ok"), *decode_subscription(F.col("body"), cfg.billing_zone))
    return decoded.select(
        "client_id", "subscription_id", "lookup_ok", *[F.when(F.col("lookup_ok"), F.col(c)).alias(c) for c in SUBSCRIPTION_COLUMNS]
    )


def billable_subscriptions(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Subscription links of active merchants with a non-empty name, with their decoded details."""
    t = tables_of(source, path)
    m = t.merchants
    named = m.filter(is_active(m) & m["name"].isNotNull() & (m["name"] != "")).select(
        F.col("id").alias("client_id"), F.col("name").alias("client_name")
    )
    details = subscription_details(t, cfg=cfg)
    return details.join(named, "client_id", "inner").select(
        "client_id", "client_name", "subscription_id", "lookup_ok", *SUBSCRIPTION_COLUMNS
    )


def account_sheet_records(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Account records with a usable merchant id and the new-pricing opt-in flag."""
    r = tables_of(source, path).account_records
    v = F.try_parse_json("fields")
    cid = F.try_variant_get(v, "$['Client ID']", "variant")
    tag = json_type(cid)
    text = strip_ws(F.try_variant_get(cid, "$", "string"))
    client = (
        F.when(tag.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(cid, "$", "bigint"))
        .when((tag == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    )
    opt = F.try_variant_get(v, "$['New Pricing model']", "variant")
    opted = F.coalesce((json_type(opt) == "BOOLEAN") & F.try_variant_get(opt, "$", "boolean"), F.lit(False))
    out = r.select("record_id", "position", client.alias("client_id"), opted.alias("opted_in"))
    return out.filter(F.col("client_id").isNotNull())


# ---------------------------------------------------------------- revenue


def revenue_rows(enriched: DataFrame) -> DataFrame:
    """Approved sale rows of the revenue row kinds."""
    return enriched.filter(
        F.col("row_kind").isin(*REVENUE_ROW_KINDS)
        & (F.col("kind") == "sale")
        & F.coalesce(F.col("is_approved"), F.lit(False))
    )


def trailing_revenue_rows(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The approved sales dated as_of - 30 .. as_of."""
    start = cfg.as_of - dt.timedelta(days=cfg.revenue_days)
    return revenue_rows(tables_of(source, path).enriched_orders).filter(F.col("date").between(F.lit(start), F.lit(cfg.as_of)))


def trailing_revenue(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approved sales revenue per merchant over the dates as_of - 30 .. as_of; null when the copy is unreadable."""
    t = tables_of(source, path)
    sums = trailing_revenue_rows(t, cfg=cfg).groupBy("client_id").agg(F.sum("order_total").alias("s"))
    ok = availability_wide(t, cfg=cfg, names=("enriched_orders",)).select("client_id", "enriched_orders_available")
    j = t.merchants.select(F.col("id").alias("client_id")).join(ok, "client_id", "left").join(sums, "client_id", "left")
    revenue = F.when(F.col("enriched_orders_available"), F.coalesce(F.col("s"), F.lit(Decimal("0.00"))))
    return j.select("client_id", revenue.cast("decimal(18,2)").alias("revenue"))


def daily_revenue_by_merchant(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Approved sales revenue and distinct orders per merchant and revenue day over the whole table."""
    rows = revenue_rows(tables_of(source, path).enriched_orders).filter(F.col("date").isNotNull())
    g = rows.groupBy("client_id", "date").agg(
        F.sum("order_total").alias("s"), F.count_distinct("order_id").alias("orders")
    )
    return g.select(
        "client_id", "date", F.coalesce(F.col("s"), F.lit(Decimal("0.00"))).cast("decimal(18,2)").alias("revenue"), "orders"
    )


def _band_array(bands) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(upper).cast("decimal(18,2)").alias("upper"),
                F.lit(tier).cast("int").alias("tier"),
            )
            for upper, tier in bands
        ]
    )


def assign_tier(revenue: DataFrame, bands=DEFAULT_BANDS, client_bands: dict | None = None) -> DataFrame:
    """Add ``tier``: the first band whose inclusive upper bound is at least the revenue (null revenue, null tier)."""
    spark = revenue.sparkSession
    default = _band_array(bands)
    if client_bands:
        own = spark.createDataFrame(
            [(int(cid), [(u, int(tr)) for u, tr in lst]) for cid, lst in client_bands.items()],
            "client_id bigint, own_bands array<struct<upper:decimal(18,2),tier:int>>",
        )
        revenue = revenue.join(F.broadcast(own), "client_id", "left")
        arr = F.coalesce(F.col("own_bands"), default)
    else:
        arr = default
    rev = F.col("revenue")
    covering = F.filter(arr, lambda b: b["upper"].isNull() | (b["upper"] >= rev))
    tier = F.when(rev.isNotNull(), F.try_element_at(covering, F.lit(1))["tier"])
    out = revenue.withColumn("tier", tier.cast("int"))
    return out.drop("own_bands") if client_bands else out


def revenue_tiers(source, path=None, cfg: RunConfig = DEFAULT, bands=DEFAULT_BANDS, client_bands: dict | None = None) -> DataFrame:
    """Price tier of each merchant's trailing revenue."""
    return assign_tier(trailing_revenue(source, path, cfg), bands, client_bands).select("client_id", "revenue", "tier")


# ---------------------------------------------------------------- decisions

DUE_DECISIONS = ("held", "revenue_unavailable", "missing_price", "unchanged", "unpriced_tier", "upgrade", "downgrade")


def tier_decision_rows(
    source, path=None, cfg: RunConfig = DEFAULT, bands=DEFAULT_BANDS, client_bands: dict | None = None,
    price_ids: dict[int, str] | None = None,
) -> DataFrame:
    """Tier decisions with the item, new price id and renewal date needed to apply them."""
    t = tables_of(source, path)
    spark = t.spark
    prices = price_ids if price_ids is not None else default_price_ids(bands)
    price_df = spark.createDataFrame([(int(k), v) for k, v in prices.items()], "new_tier int, new_price_id string")
    subs = billable_subscriptions(t, cfg=cfg)
    opted = account_sheet_records(t, cfg=cfg).filter(F.col("opted_in")).select("client_id").distinct()
    tiers = revenue_tiers(t, cfg=cfg, bands=bands, client_bands=client_bands).select(
        "client_id", "revenue", F.col("tier").alias("new_tier")
    )
    j = (
        subs.join(opted.withColumn("enrolled", F.lit(True)), "client_id", "left")
        .join(tiers, "client_id", "left")
        .join(F.broadcast(price_df), "new_tier", "left")
    )
    as_of = cfg.as_of
    nxt = F.col("next_payment")
    due_window = (nxt > F.lit(as_of)) & (nxt <= F.lit(as_of + dt.timedelta(days=cfg.days_ahead)))
    price = F.col("price")
    decision = (
        F.when(~F.coalesce(F.col("enrolled"), F.lit(False)), F.lit("not_enrolled"))
        .when(nxt.isNull(), F.lit("no_due_date"))
        .when(~due_window, F.lit("not_due"))
        .when(~F.coalesce(F.col("status") == "active", F.lit(False)), F.lit("held"))
        .when(F.col("revenue").isNull(), F.lit("revenue_unavailable"))
        .when(price.isNull() | F.col("item_id").isNull(), F.lit("missing_price"))
        .when(F.bround(price, 0) == F.col("new_tier"), F.lit("unchanged"))
        .when(F.col("new_price_id").isNull(), F.lit("unpriced_tier"))
        .when(F.col("new_tier") > price, F.lit("upgrade"))
        .otherwise(F.lit("downgrade"))
    )
    return j.select(
        "client_id",
        "subscription_id",
        F.col("revenue").cast("decimal(18,2)").alias("revenue"),
        price.cast("decimal(18,2)").alias("current_price"),
        F.col("new_tier").cast("int").alias("new_tier"),
        decision.alias("decision"),
        decision.isin(*DUE_DECISIONS).alias("due"),
        "item_id",
        "new_price_id",
        "next_payment",
    )


TIER_DECISION_COLUMNS = ["client_id", "subscription_id", "revenue", "current_price", "new_tier", "decision", "due"]


def tier_decisions(
    source, path=None, cfg: RunConfig = DEFAULT, bands=DEFAULT_BANDS, client_bands: dict | None = None,
    price_ids: dict[int, str] | None = None,
) -> DataFrame:
    """One decision per billable subscription: upgrade, downgrade, unchanged, or why nothing is done."""
    rows = tier_decision_rows(source, path, cfg, bands, client_bands, price_ids)
    return rows.select(*TIER_DECISION_COLUMNS)


def tier_digest(decisions: DataFrame, dry_run: bool = False) -> DataFrame:
    """Counts by decision with the sorted merchants of each, and one run-wide headline."""
    per = decisions.groupBy("decision").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("due")).alias("n_due"),
        F.array_sort(F.collect_set("client_id")).alias("clients"),
    )
    # One row per decision value, a short fixed set, so a window over all rows is cheap.
    everything = Window.partitionBy()
    n_due = F.sum("n_due").over(everything)
    n_moves = F.sum(F.when(F.col("decision").isin("upgrade", "downgrade"), F.col("n")).otherwise(0)).over(everything)
    headline = F.when(n_due == 0, F.lit("none due")).when(n_moves == 0, F.format_string("%d due, no change", n_due))
    return per.select(
        "decision", F.col("n").cast("bigint").alias("n"), "clients", headline.alias("headline"),
        F.lit(bool(dry_run)).alias("dry_run"),
    )
