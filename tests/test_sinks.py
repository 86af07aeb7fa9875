"""Reports written as versions and read back unchanged; nothing already in the folder is removed."""

import datetime as dt
import os
import tempfile

from crosstally.sources import sinks


def _report(spark):
    rows = [
        (1, "a", dt.date(2026, 4, 1), "PASS", 10, None, 1.5),
        (2, None, dt.date(2026, 4, 2), "ERROR", None, None, None),
    ]
    return spark.createDataFrame(rows, "client_id bigint, client_name string, day date, status string, feed_count bigint, landing_total bigint, pct double")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_parquet_round_trip_keeps_nulls(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "report")
    df = _report(spark)
    back = sinks.write_report(df, folder)
    assert _same(back, df)


def test_csv_round_trip_with_header(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "report")
    df = _report(spark)
    back = sinks.write_report(df, folder, "csv")
    assert back.count() == 2 and back.columns == df.columns
    first_file = next(
        os.path.join(root, f) for root, _, files in os.walk(folder) for f in files if f.endswith(".csv")
    )
    with open(first_file) as handle:
        assert handle.readline().strip().startswith("client_id,client_name,day")


def test_new_version_replaces_what_readers_see(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="sink-test-"), "report")
    df = _report(spark)
    sinks.write_report(df, folder)
    second = df.filter("client_id = 1")
    sinks.write_report(second, folder)
    latest = sinks.latest_version(spark, folder, df.schema)
    assert _same(latest, second)
    assert len(sinks.run_ids(spark, folder)) == 2
