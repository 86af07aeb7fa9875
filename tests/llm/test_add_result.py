"""Results of texts, computed in the tasks."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crosstally.llm.common import SEGMENT_BYTES, add_result

SIZES = StructType([StructField("own", LongType()), StructField("together", LongType())])


def _sizes(texts):
    return pa.array([{"own": len(t), "together": sum(map(len, texts))} for t in texts], pa.struct([("own", pa.int64()), ("together", pa.int64())]))


def test_few_texts_are_held_at_once(spark):
    docs = spark.range(0, 40, 1, 1).select("id", F.when(F.col("id") > 0, F.repeat(F.lit("x"), 100_000)).alias("text"))
    rows = add_result(docs, "text", SIZES, _sizes).select("row.id", F.length("row.text").alias("kept"), "result.*").collect()
    assert [(r.id, r.kept, r.own) for r in rows] == [(0, None, 0), *((k, 100_000, 100_000) for k in range(1, 40))]
    assert max(r.together for r in rows) <= SEGMENT_BYTES


def test_numbers_are_texts_too(spark):
    rows = add_result(spark.range(12), "id", SIZES, _sizes).select("row.id", "result.own").collect()
    assert all(r.own == len(str(r.id)) for r in rows) and len(rows) == 12
