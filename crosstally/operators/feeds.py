"""Feed-side counts from landed CRM API responses.

Every response page is a row of ``feed_responses`` with its JSON body. Bodies
are parsed once into VARIANT, so a value's JSON type (true vs "true", 0 vs "0")
survives for the rules that depend on it. Page walks are expressed as window
aggregates over (merchant, day, slice): the first page that stops a walk is a
``min`` over the partition, and a page is walked when it precedes that stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEED_ZONE, RunConfig
from crosstally.functions.expressions import (
    contains_test,
    day_sequence,
    json_field,
    json_is_number,
    json_is_object,
    json_text,
    json_truthy,
    json_type,
)
from crosstally.operators.roster import merchant_timezones
from crosstally.sources.tables import Tables, tables_of

TXN_PATHS = {"Konnektive": "$.message.data", "VRIO": "$.transactions", "Paysight": "$.transactions"}
KONNEKTIVE_SLICES = ("SALE", "AUTHORIZE")
VRIO_SLICES = ("1", "6", "7", "8")


def responses(source, path=None, feed: str | None = None) -> DataFrame:
    r = tables_of(source, path).feed_responses
    return r if feed is None else r.filter(F.col("feed") == feed)


def responses_near(source, path=None, cfg: RunConfig = DEFAULT) -> Tables:
    """The tables with only the responses that the window can need: its days, and one more on each side for local days."""
    t = tables_of(source, path)
    start, end = cfg.window
    day = dt.timedelta(days=1)
    return t.replace(feed_responses=t.feed_responses.filter(F.col("day").between(F.lit(start - day), F.lit(end + day))))


def with_json(pages: DataFrame) -> DataFrame:
    return pages.withColumn("v", F.try_parse_json("body"))


def failed(status: str = "http_status") -> Column:
    """A transport failure or a non-200 status."""
    return F.coalesce(F.col(status) != 200, F.lit(True))


def lowest_page(pages: DataFrame, keys: list[str]) -> DataFrame:
    """The lowest-numbered page of each request."""
    g = pages.groupBy(*keys).agg(F.min(F.struct("page", "http_status", "body")).alias("p"))
    return g.select(*keys, "p.page", "p.http_status", "p.body")


# ---------------------------------------------------------------- Sticky


def sticky_id_lists(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One order-id list per (merchant, day, slice) from the lowest page; unusable responses marked."""
    r = with_json(lowest_page(responses(source, path, "Sticky"), ["client_id", "day", "slice"]))
    ok = F.coalesce(F.col("http_status") == 200, F.lit(False)) & json_is_object(F.col("v"))
    # parsed as text, so that a number keeps the digits it was written with
    listed = F.from_json("body", "order_id array<string>")["order_id"]
    ids = F.coalesce(listed, F.array().cast("array<string>"))
    return r.select(
        "client_id",
        "day",
        "slice",
        ok.alias("available"),
        F.when(ok, ids).alias("ids"),
        F.when(ok, F.size(ids)).cast("bigint").alias("n_ids"),
    )


def sticky_feed_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Sticky order count per merchant-day, splitting into AM and PM when the full list reaches the cap."""
    cap = cfg.sticky_cap
    lists = sticky_id_lists(source, path, cfg)
    part = F.struct("available", "ids", "n_ids")
    g = lists.groupBy("client_id", "day").agg(
        *[F.max(F.when(F.col("slice") == s, part)).alias(s) for s in ("full", "am", "pm")]
    ).filter(F.col("full").isNotNull())
    halves_ok = F.coalesce(F.col("am.available") & F.col("pm.available"), F.lit(False))
    merged = F.size(F.array_distinct(F.concat(F.col("am.ids"), F.col("pm.ids"))))
    split = F.col("full.available") & (F.col("full.n_ids") >= cap)
    count = (
        F.when(~F.col("full.available"), F.lit(None))
        .when(F.col("full.n_ids") < cap, F.col("full.n_ids"))
        .when(halves_ok, merged)
    )
    capped = lambda half: F.coalesce(F.col(f"{half}.n_ids") >= cap, F.lit(False))
    truncated = split & (capped("am") | capped("pm"))
    return g.select(
        "client_id",
        "day",
        count.cast("bigint").alias("count"),
        count.isNotNull().alias("available"),
        F.coalesce(truncated, F.lit(False)).alias("maybe_truncated"),
    )


# ---------------------------------------------------------------- Konnektive


def konnektive_reported_totals(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Konnektive's reported total per (merchant, day, type) from the lowest page, or null when unusable."""
    r = responses(source, path, "Konnektive").filter(F.col("slice").isin(*KONNEKTIVE_SLICES))
    r = with_json(lowest_page(r, ["client_id", "day", "slice"]))
    v = F.col("v")
    msg = json_field(v, "$.message")
    total_field = F.try_variant_get(msg, "$.totalResults", "variant")
    ok = F.col("http_status") == 200
    has_total = json_is_object(msg) & json_type(total_field).isNotNull()
    empty = (json_text(v, "$.result") == "ERROR") | (json_text(v, "$.message") == "EMPTY")
    total = F.when(ok & has_total, F.try_variant_get(total_field, "$", "bigint")).when(
        ok & F.coalesce(empty, F.lit(False)), F.lit(0)
    )
    return r.select("client_id", "day", "slice", total.cast("bigint").alias("total"))


def konnektive_feed_totals(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """SALE plus AUTHORIZE reported totals per merchant-day; null when either is missing or unusable."""
    t = tables_of(source, path)
    days = responses(t, feed="Konnektive").select("client_id", "day").distinct()
    tot = konnektive_reported_totals(t, cfg=cfg).groupBy("client_id", "day").agg(
        F.bool_or(F.col("slice") == "SALE").alias("has_sale"),
        F.bool_or(F.col("slice") == "AUTHORIZE").alias("has_auth"),
        F.max(F.when(F.col("slice") == "SALE", F.col("total"))).alias("sale"),
        F.max(F.when(F.col("slice") == "AUTHORIZE", F.col("total"))).alias("auth"),
    )
    j = days.join(tot, ["client_id", "day"], "left")
    both = F.coalesce(F.col("has_sale") & F.col("has_auth"), F.lit(False))
    count = F.when(both, F.col("sale") + F.col("auth"))
    return j.select("client_id", "day", count.cast("bigint").alias("count"), count.isNotNull().alias("available"))


def walk_pages(pages: DataFrame, keys: list[str], stop: Column) -> DataFrame:
    """Mark each page with the first stopping page of its request and the request's lowest page.

    The bounds come from a body-free aggregate per request and are joined back,
    so page bodies are never shuffled and a request with many pages is not
    pinned to one task; the bounds table has one row per request, which
    adaptive execution broadcasts once it has measured it.
    """
    flagged = pages.withColumn("_stop", stop)
    bounds = flagged.groupBy(*keys).agg(
        F.min(F.when(F.col("_stop"), F.col("page"))).alias("stop_page"),
        F.min("page").alias("first_page"),
    )
    return flagged.join(bounds, keys, "left")


def before_stop() -> Column:
    return F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))


def konnektive_local_day_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Konnektive transactions of the page walk counted per merchant-local day, without dedup."""
    t = tables_of(source, path)
    start, end = cfg.window
    pages = with_json(responses(t, feed="Konnektive").filter(F.col("slice").isin(*KONNEKTIVE_SLICES)))
    bad = failed() | F.coalesce(json_text(F.col("v"), "$.result") == "ERROR", F.lit(False))
    walked = walk_pages(pages, ["client_id", "day", "slice"], bad)
    requested = walked.groupBy("client_id", "day").agg(
        F.bool_or(
            (F.col("slice") == "SALE") & (F.col("page") == F.col("first_page")) & F.col("_stop")
        ).alias("unavailable")
    )
    txns = walked.filter(before_stop()).select(
        "client_id",
        F.explode(F.try_variant_get(F.col("v"), "$.message.data", "array<variant>")).alias("txn"),
    )
    zones = merchant_timezones(t, cfg=cfg)
    ts = F.try_variant_get(F.col("txn"), "$.dateCreated", "string").try_cast("timestamp_ntz")
    placed = txns.join(zones, "client_id", "left").select(
        "client_id", F.to_date(F.convert_timezone(F.lit(FEED_ZONE), F.col("zone"), ts)).alias("day")
    )
    per_day = placed.filter(F.col("day").isNotNull()).groupBy("client_id", "day").agg(F.count(F.lit(1)).alias("n"))

    merchants = requested.select("client_id").distinct().join(zones, "client_id", "left")
    local = merchants.select("client_id", "zone", F.explode(day_sequence(start, end)).alias("day"))
    first = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(0), F.lit(0), F.lit(0))
    last = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(23), F.lit(59), F.lit(59))
    bounds = local.select(
        "client_id",
        "day",
        F.to_date(F.convert_timezone(F.col("zone"), F.lit(FEED_ZONE), first)).alias("lo"),
        F.to_date(F.convert_timezone(F.col("zone"), F.lit(FEED_ZONE), last)).alias("hi"),
    )
    req_lo = requested.select("client_id", F.col("day").alias("lo"), F.col("unavailable").alias("lo_bad"))
    req_hi = requested.select("client_id", F.col("day").alias("hi"), F.col("unavailable").alias("hi_bad"))
    b = bounds.join(req_lo, ["client_id", "lo"], "left").join(req_hi, ["client_id", "hi"], "left")
    b = b.filter(F.col("lo_bad").isNotNull() | F.col("hi_bad").isNotNull())
    usable = F.coalesce(~F.col("lo_bad"), F.lit(False)) & F.coalesce(~F.col("hi_bad"), F.lit(False))
    j = b.join(per_day, ["client_id", "day"], "left")
    count = F.when(usable, F.coalesce(F.col("n"), F.lit(0)))
    return j.select("client_id", "day", count.cast("bigint").alias("count"), count.isNotNull().alias("available"))


# ---------------------------------------------------------------- transactions


def feed_transactions(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One row per transaction element of every 200 page, with its 1-based position in the page."""
    r = with_json(responses(source, path).filter((F.col("http_status") == 200) & (F.col("feed") != "Sticky")))
    arr = F.when(
        F.col("feed") == "Konnektive", F.try_variant_get(F.col("v"), TXN_PATHS["Konnektive"], "array<variant>")
    ).otherwise(F.try_variant_get(F.col("v"), "$.transactions", "array<variant>"))
    return r.select("client_id", "feed", "day", "slice", "page", F.posexplode(arr).alias("pos0", "elem")).select(
        "client_id",
        "feed",
        "day",
        "slice",
        "page",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.to_json(F.col("elem")).alias("txn"),
    )


def _transactions(pages: DataFrame, feed: str) -> DataFrame:
    """Exploded transactions of already-parsed pages of one feed, keeping page columns."""
    arr = F.try_variant_get(F.col("v"), TXN_PATHS[feed], "array<variant>")
    return pages.select("*", F.posexplode(arr).alias("pos0", "txn")).withColumn(
        "pos", (F.col("pos0") + 1).cast("int")
    ).drop("pos0")


# ---------------------------------------------------------------- VRIO


def vrio_item_is_test(item: Column) -> Column:
    """A line item's is_test: JSON true, the number 1, or the text 'true', 'True' or '1'."""
    flag = F.try_variant_get(item, "$.is_test", "variant")
    tag = json_type(flag)
    return F.coalesce(
        F.when(tag == "BOOLEAN", F.try_variant_get(flag, "$", "boolean"))
        .when(json_is_number(flag), F.try_variant_get(flag, "$", "double") == 1.0)
        .when(tag == "STRING", F.try_variant_get(flag, "$", "string").isin("true", "True", "1"))
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def vrio_flags(txns: DataFrame) -> DataFrame:
    """Add items, weight and test_flag to exploded VRIO transactions (column ``txn``)."""
    items = F.try_variant_get(F.col("txn"), "$.line_items", "array<variant>")
    n_items = F.coalesce(F.size(items), F.lit(0))
    email = F.try_variant_get(F.col("txn"), "$.customer.email", "string")
    any_item = F.coalesce(F.exists(items, vrio_item_is_test), F.lit(False))
    return txns.select(
        "*",
        n_items.cast("int").alias("items"),
        F.greatest(n_items, F.lit(1)).cast("int").alias("weight"),
        (any_item | contains_test(email)).alias("test_flag"),
    )


def vrio_test_transactions(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Flag each VRIO transaction as a test order from its line items and customer e-mail."""
    pages = with_json(responses(source, path, "VRIO").filter(F.col("http_status") == 200))
    txns = vrio_flags(_transactions(pages, "VRIO"))
    return txns.select("client_id", "day", "slice", "page", "pos", "items", "weight", F.col("test_flag").alias("is_test"))


def vrio_counts(source, path=None, cfg: RunConfig = DEFAULT, profile: str = "unified") -> DataFrame:
    """Line-item-weighted VRIO counts over the page walk.

    ``unified``: any failed page reached makes the day unavailable; an error
    body does so only on the lowest page of slice 1. ``standalone``: only a
    stop on the lowest page of slice 1 does; other stops end that slice.
    """
    pages = with_json(responses(source, path, "VRIO"))
    all_days = pages.select("client_id", "day").distinct()
    pages = pages.filter(F.col("slice").isin(*VRIO_SLICES))
    is_error = F.coalesce(json_text(F.col("v"), "$.result") == "ERROR", F.lit(False))
    bad = failed()
    walked = walk_pages(pages.withColumn("_bad", bad), ["client_id", "day", "slice"], bad | is_error)
    at_stop = F.col("page") == F.col("stop_page")
    lowest_of_1 = (F.col("slice") == "1") & (F.col("page") == F.col("first_page"))
    if profile == "unified":
        kills = at_stop & (F.col("_bad") | lowest_of_1)
    else:
        kills = at_stop & lowest_of_1
    status = walked.groupBy("client_id", "day").agg(F.bool_or(kills).alias("unavailable"))
    txns = vrio_flags(_transactions(walked.filter(before_stop()), "VRIO"))
    sums = txns.groupBy("client_id", "day").agg(
        F.sum("weight").alias("all_items"), F.sum(F.when(~F.col("test_flag"), F.col("weight"))).alias("non_test_items")
    )
    j = all_days.join(status, ["client_id", "day"], "left").join(sums, ["client_id", "day"], "left")
    ok = ~F.coalesce(F.col("unavailable"), F.lit(False))
    return j.select(
        "client_id",
        "day",
        F.when(ok, F.coalesce(F.col("all_items"), F.lit(0))).cast("bigint").alias("all_items"),
        F.when(ok, F.coalesce(F.col("non_test_items"), F.lit(0))).cast("bigint").alias("non_test_items"),
        ok.alias("available"),
    )


def vrio_line_item_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    return vrio_counts(source, path, cfg, "unified")


# ---------------------------------------------------------------- Paysight


def _unassigned_as_null(field: Column) -> Column:
    """A present, non-null JSON value other than the text 'Unassigned'."""
    tag = json_type(field)
    text = F.try_variant_get(field, "$", "string")
    return F.coalesce((tag != "VOID") & ~((tag == "STRING") & (text == "Unassigned")), F.lit(False))


def paysight_class(txn: Column) -> Column:
    """order, alert, fraud_notice, refund_child or chargeback; the first matching rule wins."""
    alert = _unassigned_as_null(json_field(txn, "$.alertSource"))
    refund_src = _unassigned_as_null(json_field(txn, "$.refundSource"))
    fraud = F.coalesce(json_text(txn, "$.application") == "Visa Fraud (TC40)", F.lit(False))
    parent = json_truthy(json_field(txn, "$.originalTransactionId"))
    success = json_truthy(json_field(txn, "$.success"))
    refunded = json_truthy(json_field(txn, "$.refunded"))
    charged = json_truthy(json_field(txn, "$.chargedBack"))
    return (
        F.when(alert, F.lit("alert"))
        .when(fraud, F.lit("fraud_notice"))
        .when(parent & (refund_src | refunded), F.lit("refund_child"))
        .when(charged & ~success, F.lit("chargeback"))
        .otherwise(F.lit("order"))
    )


def paysight_order_classes(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    pages = with_json(responses(source, path, "Paysight").filter(F.col("http_status") == 200))
    txns = _transactions(pages, "Paysight")
    cls = paysight_class(F.col("txn"))
    return txns.select("client_id", "day", "page", "pos", cls.alias("class"), (cls == "order").alias("is_order"))


def paysight_walk(source, path=None, cfg: RunConfig = DEFAULT, profile: str = "unified") -> tuple[DataFrame, DataFrame]:
    """Walked Paysight transactions and per-day availability.

    A walk ends at the first page that failed, reports no success, or has no
    more results. ``unified`` makes a failed end page unavailable; ``standalone``
    only a failed lowest page. A lowest page that ends the walk with no
    transactions is unavailable in both.
    """
    pages = with_json(responses(source, path, "Paysight"))
    v = F.col("v")
    bad = failed()
    success = F.coalesce(F.try_variant_get(v, "$.success", "boolean"), F.lit(False))
    more = F.coalesce(F.try_variant_get(v, "$.moreResults", "boolean"), F.lit(False))
    ends = bad | ~success | ~more
    arr = F.try_variant_get(v, "$.transactions", "array<variant>")
    pages = pages.withColumn("_bad", bad).withColumn("_success", success).withColumn(
        "_n", F.when(~bad & success, F.coalesce(F.size(arr), F.lit(0))).otherwise(F.lit(0))
    )
    walked = walk_pages(pages, ["client_id", "day"], ends)
    at_stop = F.col("page") == F.col("stop_page")
    at_first = F.col("page") == F.col("first_page")
    if profile == "unified":
        fails = at_stop & F.col("_bad")
    else:
        fails = at_stop & F.col("_bad") & at_first
    empty_first = at_stop & at_first & (F.col("_n") == 0)
    status = walked.groupBy("client_id", "day").agg(F.bool_or(fails | empty_first).alias("unavailable"))
    reached = walked.filter(
        (F.col("stop_page").isNull() | (F.col("page") <= F.col("stop_page"))) & ~F.col("_bad") & F.col("_success")
    )
    txns = _transactions(reached, "Paysight").withColumn("class", paysight_class(F.col("txn")))
    return txns, status


def paysight_counts(source, path=None, cfg: RunConfig = DEFAULT, profile: str = "unified") -> DataFrame:
    txns, status = paysight_walk(source, path, cfg, profile)
    sums = txns.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(F.col("class") == "order").alias("order_rows")
    )
    j = status.join(sums, ["client_id", "day"], "left")
    ok = ~F.col("unavailable")
    total = F.when(ok, F.coalesce(F.col("total_rows"), F.lit(0)))
    orders = F.when(ok, F.coalesce(F.col("order_rows"), F.lit(0)))
    return j.select(
        "client_id",
        "day",
        total.cast("bigint").alias("total_rows"),
        orders.cast("bigint").alias("order_rows"),
        (total - orders).cast("bigint").alias("excluded"),
        ok.alias("available"),
    )


def paysight_feed_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    return paysight_counts(source, path, cfg, "unified")


PAYSIGHT_CLASSES = ("order", "alert", "fraud_notice", "refund_child", "chargeback")


def paysight_exclusion_breakdown(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Per available Paysight merchant-day, walked transactions by class."""
    txns, status = paysight_walk(source, path, cfg, "unified")
    names = {"order": "orders", "alert": "alerts", "fraud_notice": "fraud_notices",
             "refund_child": "refund_children", "chargeback": "chargebacks"}
    sums = txns.groupBy("client_id", "day").agg(
        *[F.count_if(F.col("class") == c).alias(names[c]) for c in PAYSIGHT_CLASSES]
    )
    j = status.filter(~F.col("unavailable")).join(sums, ["client_id", "day"], "left")
    return j.select(
        "client_id", "day", *[F.coalesce(F.col(names[c]), F.lit(0)).cast("bigint").alias(names[c]) for c in PAYSIGHT_CLASSES]
    )
