"""The failures of a daily run as chat messages."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.config import DEFAULT, FEEDS, RunConfig
from crosstally.plans import runs
from crosstally.sources.tables import tables_of

#: The channel's limit for one message, in Unicode characters.
MESSAGE_CHARS = 4000
NAME_CHARS = 20
MESSAGE = "feed string, message_no int, text string, n_lines int"


def failure_lines(rows: DataFrame) -> DataFrame:
    """The lines about each feed's FAIL and ERROR rows, in the order of ``client_id``, ``place`` and ``day``.

    A total comes first, its client_id is null; then each merchant's name and its days. A feed without such rows has one
    line that says so.
    """
    bad = rows.filter(F.col("status").isin("FAIL", "ERROR"))
    none = F.lit(None)
    totals = bad.groupBy("feed").agg(
        F.count_if(F.col("status") == "FAIL").alias("failures"), F.count_if(F.col("status") == "ERROR").alias("errors"), F.count_distinct("client_id").alias("clients")
    )
    feeds = rows.sparkSession.createDataFrame([(f,) for f in FEEDS], "feed string").join(totals, "feed", "left")
    total = F.format_string("Failures: %d | Errors: %d | Clients affected: %d", "failures", "errors", "clients")
    heads = feeds.select("feed", none.cast("long").alias("client_id"), F.lit(0).alias("place"), none.cast("date").alias("day"), F.when(F.col("clients").isNull(), "All clear").otherwise(total).alias("line"))
    name = F.substring(F.coalesce(F.nullif("client_name", F.lit("")), F.lit("?")), 1, NAME_CHARS)
    for sign, written in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        name = F.replace(name, F.lit(sign), F.lit(written))
    merchants = bad.groupBy("feed", "client_id").agg(F.max("client_name").alias("client_name"))
    names = merchants.select("feed", "client_id", F.lit(0).alias("place"), none.cast("date").alias("day"), F.concat(F.lit("<b>"), name, F.lit("</b> ("), "client_id", F.lit("):")).alias("line"))
    api, db = F.col("feed_count"), F.col("warehouse_count")
    what = (
        F.when(F.col("status") == "ERROR", "ERROR")
        .when(db.isNull(), F.concat(F.lit("API "), api, F.lit(" — FAIL")))
        .otherwise(F.concat(F.lit("API "), api, F.lit(" vs DB "), db, F.lit(" (Δ"), F.abs(api - db), F.lit(")")))
    )
    days = bad.select("feed", "client_id", F.lit(1).alias("place"), "day", F.concat(F.lit("• "), F.date_format("day", "MM/dd/yyyy"), F.lit(" — "), what).alias("line"))
    return heads.unionByName(names).unionByName(days)


def fill_messages(lines: DataFrame, most: int = MESSAGE_CHARS) -> DataFrame:
    """Lines, joined by line feeds, in as few messages a feed as their order allows: ``feed``, ``message_no``, ``text``, ``n_lines``.

    Where a message ends depends on all before it, so each feed's lines pass through one task, which holds one message at
    a time. No line is cut: one longer than a message stands alone.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feed, number, held, size = None, 0, [], 0
        message = lambda: {"feed": feed, "message_no": number, "text": "\n".join(held), "n_lines": len(held)}
        for batch in batches:
            done = []
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if held and (name != feed or size + 1 + len(line) > most):
                    done.append(message())
                    held, size = [], 0
                if not held:
                    number = number + 1 if name == feed else 1
                    size = -1
                feed = name
                held.append(line)
                size += 1 + len(line)
            yield _messages(done)
        yield _messages([message()] if held else [])

    in_order = lines.repartition("feed").sortWithinPartitions("feed", F.col("client_id").asc_nulls_first(), "place", "day")
    return in_order.select("feed", "line").mapInArrow(fill, MESSAGE)


def _messages(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([("feed", pa.string()), ("message_no", pa.int32()), ("text", pa.string()), ("n_lines", pa.int32())]))


def failure_messages(source, path=None, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The daily run's failures in messages that the channel accepts, four feeds apart."""
    return fill_messages(failure_lines(runs.all_feeds_daily_run(tables_of(source, path), cfg=cfg)))
