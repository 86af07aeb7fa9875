import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstally.llm import embedding_whitening


def test_components_match_the_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(embedding_whitening, "BLOCK_ROWS", 16)
    rnd = np.random.default_rng(1)
    vectors = rnd.normal(size=(300, 5)) @ rnd.normal(size=(5, 8)) + rnd.normal(size=(300, 8)) * 0.1 + 1e6
    odd = [None, [1.0, None], [math.nan] * 8, [math.inf] * 8]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000 + k, v) for k, v in enumerate(odd)] + [(None, vectors[0].tolist())]
    frame = spark.createDataFrame(rows, "name long, vector array<double>").withColumn("whitened", F.lit(1)).repartition(7)
    found = embedding_whitening.whiten(frame, components=6)
    x = np.vstack([vectors, vectors[:1]])
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert found.count == 301 and found.identity_error < 1e-9
    assert found.variances == pytest.approx(variances[::-1][:6]) and found.total_variance == pytest.approx(variances.sum())
    got = {r["row"]["name"]: np.array(r["whitened"]) for r in found.rows.collect()}
    assert set(got) == {*range(300), None}
    expected = (x - x.mean(0)) @ directions[:, ::-1][:, :6] / np.sqrt(variances[::-1][:6])
    signs = np.sign(expected[0] * got[0])
    for k in range(300):
        assert got[k] == pytest.approx(expected[k] * signs, abs=1e-6)
    assert got[None] == pytest.approx(got[0])


def test_directions_without_variance_are_no_components(spark):
    frame = lambda rows: spark.createDataFrame([(r,) for r in rows], "vector array<double>")
    flat = embedding_whitening.whiten(frame([[1.0, 2.0, 3.0], [2.0, 2.0], [4.0, 2.0, 3.0]]))
    assert len(flat.variances) == 2 and flat.identity_error < 1e-9  # the short vector ends in a zero
    for rows in ([[1.0, 2.0]] * 4, [[1.0, 2.0]], [[]], [None], []):
        same = embedding_whitening.whiten(frame(rows)) if rows else embedding_whitening.whiten(frame([None]).limit(0))
        assert [r.whitened for r in same.rows.collect()] == [[] for r in rows if r is not None] and not len(same.variances)
