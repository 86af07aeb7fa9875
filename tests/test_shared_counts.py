"""Counts that several checks share come from one scan a table and equal those counted apart."""

import os

import pytest

from crosstally.config import RunConfig
from crosstally.operators import warehouse
from crosstally.plans import reconcile, runs
from crosstally.sources.tables import Tables

CFG = RunConfig(as_of="2026-05-01")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shared_counts_equal_those_counted_apart(spark, data_root, scale, capsys):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    shared = warehouse.shared_counts(spark, folder, CFG)
    shared.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 5  # four copies and the merchants
    shared = shared.cache()
    for query in (warehouse.warehouse_daily_counts, warehouse.distinct_order_counts):
        apart = query(spark, folder, CFG)
        together = shared.select(*apart.columns)
        assert apart.count() == together.count() > 0
        assert apart.exceptAll(together).isEmpty()
    shared.unpersist()


def test_stored_checks_change_no_verdict(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    apart = reconcile.verify_all_feeds(Tables(spark, folder), cfg=CFG)
    t = Tables(spark, folder)
    runs.store_shared_checks(t, CFG, str(tmp_path))
    assert t.known(warehouse.counts_key(CFG)) is not None and t.known(reconcile.mirror_key(CFG)) is not None
    together = reconcile.verify_all_feeds(t, cfg=CFG)
    assert sorted(map(tuple, apart.collect()), key=repr) == sorted(map(tuple, together.collect()), key=repr)
