"""What the corpus operators share: reading tables, storing an intermediate result, adding results to rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crosstally.sources.sinks import shared_root

#: Bytes of text that a function of texts gets at once.
SEGMENT_BYTES = 1_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the cluster's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs no recomputation.
    """
    path = f"{shared_root(df.sparkSession)}/crosstally/corpus/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def binary_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null becomes empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


#: Lower-cases A-Z, keeps digits, letters and every byte of a non-ASCII character, and turns the rest into spaces.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of non-ASCII characters."""
    return text.translate(_NORMAL).split()


class WordHashes(dict):
    """64-bit hashes of words, of which a task remembers a bounded number. None is 0."""

    def __init__(self, remembered: int = 250_000):
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word) or 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def bounded(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Begin and end of groups of neighbours whose ``sizes`` add up to ``most``; a larger one is a group of its own."""
    cuts, total = [0], 0
    for k, n in enumerate(sizes.tolist()):
        if total and total + n > most:
            cuts.append(k)
            total = 0
        total += n
    return list(zip(cuts, [*cuts[1:], len(sizes)], strict=True))


def add_result(
    docs: DataFrame,
    text_column: str,
    result: StructType,
    function: Callable[[list[bytes]], pa.StructArray],
    most_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """``docs`` packed as the struct ``row``, beside the struct ``result`` that ``function`` returns for the texts.

    The input's columns stay inside ``row``, so none of their names can clash with those of the result. ``most_bytes``
    bounds the texts handed to ``function`` at once, and with them the memory that a task takes beside its batch.
    """
    columns = [F.struct(*(docs[c] for c in docs.columns)).alias("row")]
    # a text travels once, inside its row, unless it has to be made from another type
    place = next((k for k, field in enumerate(docs.schema) if field.name == text_column and field.dataType == StringType()), None)
    if place is None:
        columns.append(docs[text_column].cast("string").alias("text"))
    packed = docs.select(*columns)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            texts = batch.column(1) if place is None else rows.field(place)
            sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
            for a, b in bounded(sizes, most_bytes):
                yield pa.RecordBatch.from_arrays([rows.slice(a, b - a), function(binary_texts(texts.slice(a, b - a)))], ["row", "result"])

    return packed.mapInArrow(each, StructType([packed.schema["row"], StructField("result", result)]))
