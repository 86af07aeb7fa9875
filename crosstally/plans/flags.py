"""The log of data-verified flags.

Runs only ever append to it: which merchants' flags they set, and to what. The current flags, and every change with the
value before it, are derived when the log is read. So two runs that finish together both keep what they have set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from crosstally.config import DEFAULT, FEEDS, RunConfig
from crosstally.plans import reconcile
from crosstally.sources import sinks
from crosstally.sources.tables import tables_of

#: ``run`` sorts by the order in which runs count; day and feed are null where a run judged more than one day.
LOG = StructType(
    [
        StructField("run", StringType()),
        StructField("client_id", LongType()),
        StructField("day", DateType()),
        StructField("feed", StringType()),
        StructField("value", BooleanType()),
    ]
)


def log_folder(spark: SparkSession, out_dir: str | None) -> str:
    return sinks.output_folder(spark, "flag_log", out_dir)


def append(entries: DataFrame, folder: str) -> None:
    """Add entries to the log, beside all earlier ones."""
    sinks.write_version(entries.select(*LOG.names), folder)


def append_run(values: DataFrame, folder: str) -> None:
    """Log the flags (``client_id``, ``data_verified``) that a run has just set."""
    run = F.lit(sinks.new_run_id())
    append(values.select(run.alias("run"), "client_id", F.lit(None).cast("date").alias("day"), F.lit(None).cast("string").alias("feed"), F.col("data_verified").alias("value")), folder)


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of all finished writes."""
    paths = [sinks.version_path(folder, run_id) for run_id in sinks.run_ids(spark, folder)]
    return spark.read.schema(LOG).parquet(*paths) if paths else spark.createDataFrame([], LOG)


def with_logged_flags(status: DataFrame, log: DataFrame) -> DataFrame:
    """``status`` with each merchant's newest logged flag. Merchants that only the log knows are not added."""
    newest = log.groupBy("client_id").agg(F.max_by("value", "run").alias("logged"))
    value = F.coalesce("logged", "data_verified").alias("data_verified")
    return status.join(newest, "client_id", "left").select(*[value if c == "data_verified" else c for c in status.columns])


def flag_changes(status: DataFrame, log: DataFrame) -> DataFrame:
    """Every logged change of a flag: ``client_id``, ``day``, ``feed``, ``old_value`` and ``new_value``.

    The flags start as those of ``status``. Entries that leave a flag as it was, and unknown merchants, give no row.
    """
    known = log.join(status.select("client_id", "data_verified"), "client_id")
    in_order = Window.partitionBy("client_id").orderBy("run")
    first = F.row_number().over(in_order) == 1
    old = F.when(first, F.col("data_verified")).otherwise(F.lag("value").over(in_order))
    changes = known.withColumn("old_value", old).filter(~F.col("old_value").eqNullSafe(F.col("value")))
    return changes.select("client_id", "day", "feed", "old_value", F.col("value").alias("new_value"))


def verified_flag_log(source, path=None, cfg: RunConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Every change that daily runs over the window make to the merchants' data-verified flags.

    A run checks one day of one feed, feeds in their usual order, and sets the flag of each merchant checked: true for
    PASS only. The runs of a feed are logged together, each under its own day.
    """
    t = tables_of(source, path)
    folder = f"{log_folder(t.spark, out_dir)}_by_day/{sinks.new_run_id()}"
    for place, feed in enumerate(FEEDS):
        verdicts = reconcile.verify_client_days(t, cfg=cfg, feed=feed)
        run = F.concat_ws("/", F.col("day").cast("string"), F.lit(str(place)))
        append(verdicts.select(run.alias("run"), "client_id", "day", "feed", F.col("is_verified").alias("value")), folder)
    return flag_changes(t.merchant_status, read_log(t.spark, folder))
