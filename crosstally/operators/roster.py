"""Who is checked, on which days, and in which time zone.

The merchant registry and credentials are small dimension tables; the spine
they produce (merchant x day) is the row set every verification result is
aligned to, so a merchant-day with no data anywhere still gets a verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEED_IDS, FEED_ZONE, RunConfig
from crosstally.functions.expressions import day_sequence, normalize_label
from crosstally.sources.tables import tables_of

# Time-zone aliases stored in merchant settings, mapped to the region they mean.
ZONE_ALIASES = {
    "ICT": "Asia/Bangkok",
    "EST": "America/New_York",
    "PST": "America/Los_Angeles",
    "CST": "America/Chicago",
    "MST": "America/Denver",
    "GMT": "Europe/London",
    "UTC": "UTC",
}

# CRM labels as they appear, normalised, in credentials, and the feed each names.
FEED_LABELS = {"sticky": "Sticky", "konnektive": "Konnektive", "vrio": "VRIO", "paysight": "Paysight"}


def feed_of_crm_id(col) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, crm_id in FEED_IDS.items():
        expr = F.when(col == crm_id, F.lit(name)).otherwise(expr)
    return expr


def is_active(df: DataFrame) -> F.Column:
    """Active and not deleted; a null in either flag drops the merchant."""
    return F.coalesce(F.col("is_active") & ~F.col("is_deleted"), F.lit(False))


def active_merchants(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Merchants that are active and not deleted: ``id, name``."""
    m = tables_of(source, path).merchants
    return m.filter(is_active(m)).select("id", "name")


def feed_roster(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """Merchants to verify for one feed, each with its lowest matching credential id.

    Naming ``cfg.client_id`` selects that merchant whatever its flags.
    """
    t = tables_of(source, path)
    if feed not in FEED_IDS:
        raise ValueError(f"unknown feed {feed!r}")
    creds = (
        t.crm_credentials.filter(F.col("crm_id") == FEED_IDS[feed])
        .groupBy("client_id")
        .agg(F.min("id").alias("credential_id"))
    )
    m = t.merchants
    if cfg.client_id is None:
        m = m.filter(is_active(m))
    else:
        m = m.filter(F.col("id") == F.lit(cfg.client_id))
    return m.join(creds, m["id"] == creds["client_id"], "inner").select(
        creds["client_id"], m["name"].alias("client_name"), "credential_id", F.lit(feed).alias("feed")
    )


def check_spine(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """Every roster merchant times every day of the window, demo accounts removed.

    The days are generated per merchant with ``explode(sequence(...))``, so the
    spine is built without a join. A reversed window raises ``ValueError``.
    """
    start, end = cfg.window
    roster = feed_roster(source, path, cfg, feed)
    if cfg.excluded_ids:
        roster = roster.filter(~F.col("client_id").isin(list(cfg.excluded_ids)))
    return roster.select(
        "client_id", "client_name", "credential_id", F.explode(day_sequence(start, end)).alias("day")
    )


def skipped_merchants(source, path=None, cfg: RunConfig = DEFAULT, feed: str = "Sticky") -> DataFrame:
    """The excluded merchants that the roster would otherwise have checked."""
    roster = feed_roster(source, path, cfg, feed)
    return roster.filter(F.col("client_id").isin(list(cfg.excluded_ids) or [-1]))


def feed_routing(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Route each credential by its normalised CRM label and compare with its CRM id."""
    c = tables_of(source, path).crm_credentials
    label = normalize_label("crm_name")
    routed = F.lit(None).cast("string")
    for key, name in FEED_LABELS.items():
        routed = F.when(label == key, F.lit(name)).otherwise(routed)
    return c.select(
        "id",
        "client_id",
        label.alias("label"),
        routed.alias("routed_feed"),
        feed_of_crm_id(F.col("crm_id")).alias("id_feed"),
    ).withColumn("agrees", F.coalesce(F.col("routed_feed") == F.col("id_feed"), F.lit(False)))


def region_zone_names(spark: SparkSession) -> list[str]:
    """Time-zone names that Spark's conversions know, such as ``Asia/Tokyo`` and ``Japan``."""
    return sorted(map(str, spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()))


def merchant_timezones(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Each merchant's reporting zone: alias, else a valid region name, else UTC."""
    t = tables_of(source, path)
    spark = t.spark
    status = t.merchant_status.select("client_id", F.col("timezone").alias("raw"))
    zones = F.broadcast(spark.createDataFrame([(z,) for z in region_zone_names(spark)], "valid_zone string"))
    alias = F.create_map(*[F.lit(x) for kv in ZONE_ALIASES.items() for x in kv])
    m = t.merchants.select(F.col("id").alias("client_id"))
    joined = m.join(status, "client_id", "left").join(zones, F.col("raw") == F.col("valid_zone"), "left")
    return joined.select(
        "client_id",
        "raw",
        F.coalesce(alias[F.col("raw")], F.col("valid_zone"), F.lit("UTC")).alias("zone"),
    )


def local_day_bounds(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """First and last second of each merchant-local day, as New York wall-clock time."""
    start, end = cfg.window
    zones = merchant_timezones(source, path, cfg)
    days = zones.select("client_id", "zone", F.explode(day_sequence(start, end)).alias("day"))
    first = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(0), F.lit(0), F.lit(0))
    last = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"), F.lit(23), F.lit(59), F.lit(59))
    return days.select(
        "client_id",
        "day",
        "zone",
        F.convert_timezone(F.col("zone"), F.lit(FEED_ZONE), first).alias("start_ny"),
        F.convert_timezone(F.col("zone"), F.lit(FEED_ZONE), last).alias("end_ny"),
    )
