"""Sticky landing snapshots: which file rows belong to a sale day, which snapshot
of each order wins, and how the winners compare with the warehouse.

Late re-fetches are filed under any folder day from the sale onwards, so a sale
day D collects its own initial folder plus every update folder from D to the
run date. The winner per order is chosen with ``max`` over an ordered struct,
which aggregates map-side and keeps a hot merchant-day from landing in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, RunConfig
from crosstally.functions.expressions import contains_test, exact_iso_day, is_placeholder_id, is_real_transaction
from crosstally.operators.roster import check_spine
from crosstally.operators.warehouse import availability_wide, is_current
from crosstally.sources.schemas import LANDING_FILE_COLUMNS
from crosstally.sources.tables import exact_names_session, tables_of

LANDING_ROW_COLUMNS = ["client_id", "day", "source", "file_path", "row_index", *LANDING_FILE_COLUMNS]


def assign_sale_day(rows: DataFrame, start, end, as_of) -> DataFrame:
    """Tag each landing row with the sale day it belongs to, dropping rows of no window day.

    Initial rows belong to their folder day when their sale date is that day or
    null; update rows belong to their sale date when it falls between the sale
    day and the run date. Dates must be exact ``YYYY-MM-DD`` text.
    """
    sale = exact_iso_day("DATE_OF_SALE")
    folder = F.col("folder_day")
    initial = (F.col("source") == "initial") & (F.col("DATE_OF_SALE").isNull() | (sale == folder))
    update = (F.col("source") == "updates") & sale.isNotNull() & (sale <= folder) & (folder <= F.lit(as_of))
    day = F.when(initial, folder).when(update, sale)
    upper = max(end, as_of)
    pruned = rows.filter(folder.between(F.lit(start), F.lit(upper)))
    return pruned.withColumn("day", day).filter(F.col("day").between(F.lit(start), F.lit(end)))


def landing_rows(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Landing rows with their sale day, keeping ``folder_day`` for ranking."""
    start, end = cfg.window
    return assign_sale_day(tables_of(source, path).landing_snapshots, start, end, cfg.as_of)


def landing_day_rows(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The landing rows that belong to each sale day of the window."""
    return landing_rows(source, path, cfg).select(*LANDING_ROW_COLUMNS)


def winner_key() -> F.Column:
    """Ranking of competing snapshots: real transaction, then update over initial, then later folder, file, row."""
    return F.struct(
        is_real_transaction("TRANSACTION_ID").alias("real"),
        (F.col("source") == "updates").alias("is_update"),
        F.col("folder_day"),
        F.col("file_path"),
        F.col("row_index"),
        F.col("TRANSACTION_ID"),
        F.col("source"),
        F.col("IS_TEST"),
        F.col("BILL_EMAIL"),
    )


def is_test_order(is_test_col="IS_TEST", email_col="BILL_EMAIL") -> F.Column:
    """Test when IS_TEST lower-cased is 'true' or the e-mail contains 'test' in any case."""
    flag = F.coalesce(F.lower(F.col(is_test_col)) == "true", F.lit(False))
    return flag | contains_test(F.col(email_col))


def dedupe_snapshots(rows: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """One winning snapshot per (client_id, day, ORDER_ID); null ids of a merchant-day form one group."""
    keys = ["client_id", "day", *extra_keys, "ORDER_ID"]
    g = rows.groupBy(*keys).agg(F.max(winner_key()).alias("w"))
    return g.select(
        *keys,
        F.col("w.TRANSACTION_ID").alias("TRANSACTION_ID"),
        F.col("w.source").alias("source"),
        F.col("w.folder_day").alias("folder_day"),
        F.col("w.file_path").alias("file_path"),
        F.col("w.row_index").alias("row_index"),
        F.col("w.IS_TEST").alias("IS_TEST"),
        F.col("w.BILL_EMAIL").alias("BILL_EMAIL"),
        F.col("w.real").alias("real"),
        is_test_order("w.IS_TEST", "w.BILL_EMAIL").alias("test_flag"),
    )


DEDUPED_COLUMNS = [
    "client_id", "day", "ORDER_ID", "TRANSACTION_ID", "source", "folder_day", "file_path", "row_index",
    "IS_TEST", "BILL_EMAIL", "real",
]


def deduped_landing_orders(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """One landing snapshot per Sticky merchant, sale day and order id.

    The test flag is published as ``is_test`` next to the raw ``IS_TEST`` text;
    inside the library it travels as ``test_flag`` because Spark resolves
    column names without regard to case. With a SparkSession as ``source``, the
    result therefore belongs to a session of its own that tells the two apart, so
    it can be saved; to read the saved files, set ``spark.sql.caseSensitive``.
    """
    if isinstance(source, SparkSession):
        source = exact_names_session(source)
    deduped = dedupe_snapshots(landing_rows(source, path, cfg))
    return deduped.select(*DEDUPED_COLUMNS, F.col("test_flag").alias("is_test"))


def count_winners(deduped: DataFrame) -> DataFrame:
    return deduped.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("test_flag")).alias("test")
    )


def landing_counts_from(spine: DataFrame, deduped: DataFrame) -> DataFrame:
    """Total, test and non-test winners per spine row; null counts when the day has no landing rows."""
    c = count_winners(deduped)
    j = spine.select("client_id", "day").join(c, ["client_id", "day"], "left")
    return j.select(
        "client_id",
        "day",
        F.col("total").cast("bigint").alias("total"),
        F.col("test").cast("bigint").alias("test"),
        (F.col("total") - F.col("test")).cast("bigint").alias("non_test"),
        F.col("total").isNotNull().alias("available"),
    )


def deduped_rows(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Deduplicated landing winners with the library-internal ``test_flag`` column."""
    return dedupe_snapshots(landing_rows(source, path, cfg))


def landing_counts(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = tables_of(source, path)
    return landing_counts_from(check_spine(t, cfg=cfg, feed="Sticky"), deduped_rows(t, cfg=cfg))


def landing_ids(deduped: DataFrame) -> DataFrame:
    """Distinct usable non-test order ids per merchant-day (already distinct after the dedup)."""
    return deduped.filter(~F.col("test_flag") & ~is_placeholder_id("ORDER_ID")).select(
        "client_id", "day", F.col("ORDER_ID").alias("order_id"), "TRANSACTION_ID", "folder_day"
    )


def current_rows_per_order(order_versions: DataFrame) -> DataFrame:
    """Current warehouse rows per (client_id, order_id), aggregated before any join."""
    cur = order_versions.filter(is_current() & F.col("order_id").isNotNull())
    return cur.groupBy("client_id", "order_id").agg(F.count(F.lit(1)).alias("n_current"))


def id_matches_from(spine: DataFrame, deduped: DataFrame, order_versions: DataFrame, avail: DataFrame) -> DataFrame:
    """Warehouse rows matching each merchant-day's non-test landing ids, any sale date."""
    ids = landing_ids(deduped)
    merchants = spine.select("client_id").distinct()
    per_order = current_rows_per_order(order_versions.join(merchants, "client_id", "left_semi"))
    m = ids.join(per_order, ["client_id", "order_id"], "left")
    per_day = m.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("landing_ids"),
        F.sum(F.coalesce(F.col("n_current"), F.lit(0))).alias("matched_rows"),
        F.count("n_current").alias("matched_ids"),
    )
    j = spine.select("client_id", "day").join(per_day, ["client_id", "day"], "left").join(avail, "client_id", "left")
    ok = F.coalesce(F.col("order_versions_available"), F.lit(False))
    return j.select(
        "client_id",
        "day",
        F.coalesce(F.col("landing_ids"), F.lit(0)).cast("bigint").alias("landing_ids"),
        F.when(ok, F.coalesce(F.col("matched_rows"), F.lit(0))).cast("bigint").alias("matched_rows"),
        F.when(ok, F.coalesce(F.col("matched_ids"), F.lit(0))).cast("bigint").alias("matched_ids"),
    )


def landing_id_matches(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="Sticky")
    return id_matches_from(spine, deduped_rows(t, cfg=cfg), t.order_versions, availability_wide(t, cfg=cfg, names=("order_versions",)))


def missing_landing_orders(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Non-test landing ids of each Sticky merchant-day with no current warehouse row."""
    t = tables_of(source, path)
    spine = check_spine(t, cfg=cfg, feed="Sticky").select("client_id", "day")
    ids = landing_ids(deduped_rows(t, cfg=cfg)).join(spine, ["client_id", "day"], "left_semi")
    present = current_rows_per_order(t.order_versions).select("client_id", "order_id")
    readable = availability_wide(t, cfg=cfg, names=("order_versions",)).filter(F.col("order_versions_available")).select("client_id")
    missing = ids.join(present, ["client_id", "order_id"], "left_anti").join(readable, "client_id", "left_semi")
    return missing.select(
        "client_id", "day", "order_id", F.col("TRANSACTION_ID").alias("transaction_id"), "folder_day"
    )


def late_update_days(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Sticky merchant-days whose landing counts change because of updates filed after the sale day."""
    t = tables_of(source, path)
    rows = landing_rows(t, cfg=cfg)
    same_day_ok = (F.col("source") == "initial") | (F.col("folder_day") == F.col("day"))
    key = winner_key()
    winners = rows.groupBy("client_id", "day", "ORDER_ID").agg(
        F.max(key).alias("full"), F.max(F.when(same_day_ok, key)).alias("same")
    )

    def test_of(prefix: str) -> F.Column:
        return is_test_order(f"{prefix}.IS_TEST", f"{prefix}.BILL_EMAIL")

    per_day = winners.groupBy("client_id", "day").agg(
        F.count(F.lit(1)).alias("total_full"),
        F.count_if(~test_of("full")).alias("non_test_full"),
        F.count("same").alias("n_same"),
        F.count_if(F.col("same").isNotNull() & ~test_of("same")).alias("nt_same"),
    )
    late = (
        rows.filter((F.col("source") == "updates") & (F.col("folder_day") != F.col("day")))
        .groupBy("client_id", "day")
        .agg(F.count_distinct("file_path").alias("late_files"))
    )
    spine = check_spine(t, cfg=cfg, feed="Sticky").select("client_id", "day")
    j = spine.join(per_day, ["client_id", "day"], "inner").join(late, ["client_id", "day"], "left")
    has_same = F.col("n_same") > 0
    total_same = F.when(has_same, F.col("n_same"))
    non_test_same = F.when(has_same, F.col("nt_same"))
    out = j.select(
        "client_id",
        "day",
        total_same.cast("bigint").alias("total_same_day"),
        F.col("total_full").cast("bigint").alias("total_full"),
        non_test_same.cast("bigint").alias("non_test_same_day"),
        F.col("non_test_full").cast("bigint").alias("non_test_full"),
        F.coalesce(F.col("late_files"), F.lit(0)).cast("bigint").alias("late_files"),
    )
    differs = ~F.col("total_same_day").eqNullSafe(F.col("total_full")) | ~F.col("non_test_same_day").eqNullSafe(
        F.col("non_test_full")
    )
    return out.filter(differs)
