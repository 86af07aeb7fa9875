"""Finding near copies: a Jaccard join on word shingles by chosen paths.

Texts with equal sets of shingles are one class from the start. Every set draws a few of its shingles at random, but by
a hash, so that similar sets draw the same; the sets that drew a shingle form its bucket. A bucket too large for one
task is split again by further shingles that its sets draw. Small buckets compare all their sets exactly. The draws
stand for as many independent runs as the target recall needs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosstally.llm.common import WordHashes, binary_texts, stored, table, words_of
from crosstally.llm.groups import connected_groups

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Sets that one task compares with each other.
BUCKET_SETS = 4096
#: Levels of splitting; a bucket that is still too large then is compared in pairs of blocks.
LEVELS = 3

_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
BUCKETS = "bucket long, block int, other int, own int, set long, size int, passed binary, shingles binary"


def _draws(similarity: float, recall: float) -> float:
    """Shingles that a set draws, on average.

    In one run a set draws 1 / similarity shingles, and two sets at the threshold have 2 / (1 + similarity) of them in
    common on average.
    """
    runs = math.ceil(-math.log(1 - recall) * (1 + similarity) / 2)
    return runs / similarity


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _MIX[1]
    return values ^ values >> np.uint64(29)


def shingles_of(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; a shorter text is one shingle, and none without words."""
    words = hashes.of(words_of(text))
    if not len(words):
        return words
    out = np.zeros(max(1, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        out = (out + words[k : k + len(out)]) * _MIX[0]
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _drawn(shingles: np.ndarray, bucket: int, draws: float) -> np.ndarray:
    """Buckets below ``bucket`` that a set goes to."""
    mixed = _mixed(shingles + np.array([bucket], np.int64).view(np.uint64) * _MIX[0])
    if len(shingles) > draws:
        mixed = mixed[_mixed(mixed) < np.uint64(int(2**64 * (draws / len(shingles))))]
    return np.sort(mixed.view(np.int64))


def _name(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _short(shingles: np.ndarray) -> bytes:
    """Half of each hash: enough to count what two sets have in common, where a chance match is one in billions."""
    return (shingles >> np.uint64(32)).astype(np.uint32).tobytes()


def _first_draws(batches: Iterator[pa.RecordBatch], draws: float) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sets = [shingles_of(t, hashes) for t in binary_texts(batch.column(1))]
        names = pa.array([_name(s) if len(s) else None for s in sets], pa.int64())
        buckets = pa.array([_drawn(s, 0, draws) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), names, buckets], ["id", "set", "buckets"])


def _bucket_rows(batches: Iterator[pa.RecordBatch], draws: float) -> Iterator[pa.RecordBatch]:
    """The sets with others in their buckets, once for each of those.

    ``passed`` has the buckets before this one that the set went to as well: two sets that share one of them were
    counted there.
    """
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for text, name, shared in zip(binary_texts(batch.column(0)), *(batch.column(k).to_pylist() for k in (1, 2)), strict=True):
            shingles = shingles_of(text, hashes)
            if len(shingles) and _name(shingles) == name:
                drawn = _drawn(shingles, 0, draws)
                short = _short(shingles)
                rows += [_row(bucket, name, drawn[drawn < bucket], short) for bucket in shared]
        yield from pa.Table.from_pylist(rows, _SCHEMA).to_batches()


def _row(bucket: int, name: int, passed: np.ndarray, shingles: bytes) -> dict:
    return {"bucket": bucket, "block": 0, "other": 0, "own": 0, "set": name, "size": len(shingles) // 4, "passed": passed.tobytes(), "shingles": shingles}


_SCHEMA = pa.schema(
    [("bucket", pa.int64()), *((n, pa.int32()) for n in ("block", "other", "own")), ("set", pa.int64()), ("size", pa.int32()), ("passed", pa.binary()), ("shingles", pa.binary())]
)


def _split(batches: Iterator[pa.RecordBatch], draws: float) -> Iterator[pa.RecordBatch]:
    """Each set of a large bucket, once for each further shingle it draws there."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            drawn = _drawn(np.frombuffer(r["shingles"], np.uint32).astype(np.uint64), r["bucket"], draws)
            passed = np.frombuffer(r["passed"], np.int64)
            rows += [_row(b, r["set"], np.append(passed, drawn[drawn < b]), r["shingles"]) for b in drawn.tolist()]
        yield from pa.Table.from_pylist(rows, _SCHEMA).to_batches()


def _common(lists: list[np.ndarray]) -> np.ndarray:
    """How many values each two lists have in common."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    owner = np.repeat(np.arange(len(lists)), sizes)
    values = np.concatenate(lists)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    counts = np.diff(np.append(first, len(values)))
    out = np.zeros((len(lists), len(lists)), np.float32)
    often = counts > max(1, len(lists) // 64)
    for begin in range(0, int(often.sum()), 1024):  # values that many lists have: as a matrix product
        some = np.flatnonzero(often)[begin : begin + 1024]
        has = np.zeros((len(lists), len(some)), np.float32)
        for k, at in enumerate(some):
            has[owner[first[at] : first[at] + counts[at]], k] = 1
        out += has @ has.T
    for at in np.flatnonzero(~often & (counts > 1)):
        own = owner[first[at] : first[at] + counts[at]]
        out[own[:, None], own] += 1
    return out


def _compare(group: pa.Table, similarity: float) -> pa.Table:
    """For each set of a bucket with a similar one: its links that no earlier bucket counted, and a set of its group."""
    names, first = np.unique(group["set"].to_numpy(), return_index=True)  # a text may come twice
    group = group.take(pa.array(first))
    size, own = group["size"].to_numpy(), group["own"].to_numpy()
    common = _common([np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()])
    similar = common * (1 + similarity) >= similarity * (size[:, None] + size) - 1e-3
    np.fill_diagonal(similar, False)
    if group["block"][0] != group["other"][0]:
        similar &= own[:, None] != own
    counted = similar & (_common([np.frombuffer(p, np.int64) for p in group["passed"].to_pylist()]) == 0)
    root = np.full(len(names), -1)
    for start in np.flatnonzero(similar.any(1)):
        if root[start] < 0:
            root[start], waiting = start, [start]
            while waiting:
                found = np.flatnonzero(similar[waiting.pop()] & (root < 0))
                root[found] = start
                waiting += found.tolist()
    linked = root >= 0
    return pa.table({"set": names[linked], "links": counted.sum(1)[linked], "root": names[root[linked]]})


def _with_split(buckets: DataFrame, large: DataFrame, draws: float, bucket_sets: int) -> DataFrame:
    """``buckets`` and the parts that ``large`` ones split into, level by level.

    What is too large even then is dealt to blocks, and each two blocks are compared on their own.
    """
    for _ in range(LEVELS - 1):
        split = stored(large.mapInArrow(lambda b: _split(b, draws), BUCKETS), "split-buckets")
        sizes = split.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > bucket_sets)
        buckets = buckets.unionByName(split.join(sizes, "bucket", "left_anti"))
        large = split.join(sizes, "bucket", "left_semi")
    sizes = large.groupBy("bucket").agg(F.ceil(2 * F.count("*") / bucket_sets).cast("int").alias("blocks"))
    dealt = large.join(sizes, "bucket").withColumn("own", F.pmod("set", "blocks").cast("int"))
    dealt = dealt.withColumn("mate", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"block": F.least("own", "mate"), "other": F.greatest("own", "mate")})
    return buckets.unionByName(dealt.select(*buckets.columns))


def near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    bucket_sets: int = BUCKET_SETS,
) -> DataFrame:
    """One row for each document: ``id``, ``class_id``, ``copies`` and ``links``.

    ``class_id`` is the smallest id of all documents that a chain of near copies connects, ``copies`` counts the
    documents with the same shingles, this one included, and ``links`` the other distinct sets of shingles that are
    similar enough. A text that is null or has no words is alone in its class. Rows that share an id or a text are each
    kept, and no rows give none.
    """
    draws = _draws(similarity, recall)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    drawn = stored(rows.mapInArrow(lambda b: _first_draws(b, draws), f"id {kind}, set long, buckets array<long>"), "drawn")
    sets = drawn.where("set is not null").groupBy("set").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")
    )
    sets = stored(sets, "sets")
    went = sets.select("id", "set", F.explode("buckets").alias("bucket"))
    shared = stored(went.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "shared-buckets")

    def filled(chosen: DataFrame) -> DataFrame:
        wanted = went.join(chosen, "bucket").groupBy("id", "set").agg(F.collect_list("bucket").alias("buckets"))
        return rows.join(wanted, "id").select("text", "set", "buckets").mapInArrow(lambda b: _bucket_rows(b, draws), BUCKETS)

    large = shared.where(F.col("n") > bucket_sets)
    buckets = filled(shared.where(F.col("n") <= bucket_sets))
    if not large.isEmpty():
        buckets = _with_split(buckets, stored(filled(large), "large-buckets"), draws, bucket_sets)
    compared = buckets.groupBy("bucket", "block", "other").applyInArrow(lambda g: _compare(g, similarity), "set long, links long, root long")
    compared = stored(compared, "links")
    groups = connected_groups(compared.select(F.col("set").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "set")
    links = compared.groupBy("set").agg(F.sum("links").alias("links"))
    known = sets.join(groups, "set", "left").join(links, "set", "left").select(
        "set", "id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "set").alias("root")
    )
    classes = known.groupBy("root").agg(F.min("id").alias("class_id"))
    known = known.join(classes, "root").select("set", "copies", "links", "class_id")
    return drawn.join(known, "set", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("links", F.lit(0)).alias("links")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies: that of the smallest ``doc_id``.

    Rows that share an id are judged one by one. A row without an id stays unless it copies one that has an id, or
    another without.
    """
    packed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.monotonically_increasing_id().alias("at"))
    keyed = stored(packed, "keyed-documents")
    groups = near_copies(keyed.select("at", "row.text"), "at").select(F.col("id").alias("at"), "class_id")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at"))
    kept = keyed.select("row.doc_id", "at").join(groups, "at").groupBy("class_id").agg(best.alias("best")).select("best.at")
    return keyed.join(kept, "at", "left_semi").select("row.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near copies of every document, with its number of exact and near ones."""
    return near_copies(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
