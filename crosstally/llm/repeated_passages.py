"""Removing passages that stand in the corpus before, with one FM-index for each shard of candidate passages.

All windows of 20 words that are equal share their minimizer, the smallest hash of the runs of six words in them.
Documents are cut into passages of one minimizer each; only those whose minimizer comes again can repeat anything.
These are dealt to shards by minimizer, each distinct passage once, with its first place. A shard indexes its passages:
a suffix array gives the Burrows-Wheeler transform, and a wavelet matrix of packed bits answers its rank queries. Backward
search then finds the places of every window in the shard, and the first of them tells which windows repeat another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crosstally.llm.common import WordHashes, binary_texts, stored, table

WINDOW = 20
MINIMIZER_WORDS = 6
#: Passages that one shard indexes, about.
SHARD_PASSAGES = 60_000
#: Words that are cut into passages at a time.
BATCH_WORDS = 400_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _passages(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, ...]:
    """Minimizer, hash, first word and number of words of every passage, and whether it may repeat itself."""
    if len(words) < WINDOW:
        return (*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    grams = np.zeros(len(words) - MINIMIZER_WORDS + 1, np.uint64)
    for k in range(MINIMIZER_WORDS):
        grams = (grams + words[k : k + len(grams)]) * _BASE
        grams ^= grams >> np.uint64(32)
    least, covered, span = grams, 1, WINDOW - MINIMIZER_WORDS + 1
    while covered < span:  # minima of 2, 4, 8 and then all runs of a window
        step = min(covered, span - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first = document[: len(least)]
    whole = first == document[WINDOW - 1 :]
    # a passage that repeats a window has its minimizer twice, no farther apart than one window reaches
    twice = np.zeros(len(grams) + 1, np.int64)
    for step in range(1, min(span, len(grams) - 1) + 1):
        twice[1 : len(grams) - step + 1] |= grams[:-step] == grams[step:]
    twice = np.cumsum(twice)
    changes = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (first[1:] != first[:-1]) | (whole[1:] != whole[:-1])))
    ends = np.append(changes[1:], len(least))
    changes, ends = changes[whole[changes]], ends[whole[changes]]
    powers = np.multiply.accumulate(np.full(len(words), _BASE))
    sums = np.append(np.uint64(0), np.add.accumulate(words * powers))
    back = np.multiply.accumulate(np.full(len(words), _INVERSE))
    size = ends - changes + WINDOW - 1
    name = (sums[changes + size] - sums[changes]) * back[changes]
    name = (name ^ name >> np.uint64(32)) * _BASE + size.astype(np.uint64)
    return least[changes].view(np.int64), name.view(np.int64), changes, size, twice[ends] > twice[changes]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    names = ["minimizer", "passage", "id", "start", "words", "again"]
    for batch in batches:
        texts, begin = binary_texts(batch.column(1)), 0
        while begin < len(texts):
            found: list[np.ndarray] = []
            end, total = begin, 0
            while end < len(texts) and total < BATCH_WORDS:
                found.append(hashes.of(texts[end].split()))
                total += len(found[-1])
                end += 1
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            document = np.repeat(np.arange(len(found)), sizes)
            minimizer, passage, start, words, twice = _passages(np.concatenate(found), document)
            of = document[start] if len(start) else start
            ids = batch.column(0).slice(begin, end - begin).take(pa.array(of))
            start = start - (np.cumsum(sizes) - sizes)[of]
            columns = [pa.array(minimizer), pa.array(passage), ids, pa.array(start.astype(np.int32)), pa.array(words.astype(np.int32)), pa.array(twice)]
            yield pa.RecordBatch.from_arrays(columns, names)
            begin = end


class WaveletMatrix:
    """Rank queries on a sequence of symbols: one packed bit vector for each bit of a symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = max(1, int(largest).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            ones = (symbols >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int32)[:-1]).astype(np.int32))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        # where each symbol's stretch begins after the last level
        every = np.arange(largest + 1)
        self.first = np.zeros(largest + 1, np.int64)
        self.first = self._down(every, self.first)

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for k, level in enumerate(reversed(range(self.levels))):
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            ones = self.before[k][word] + np.bitwise_count(self.bits[k][word] & ((np.uint64(1) << bit) - np.uint64(1)))
            places = np.where(symbols >> level & 1, self.zeros[k] + ones, places - ones)
        return places

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands before its place."""
        return self._down(symbols, places) - self.first[symbols]


class PassageIndex:
    """FM-index of passages, given as symbols from 1 on; every passage has its own end, written 0 in the transform."""

    def __init__(self, symbols: np.ndarray, ends: np.ndarray):
        self.order = self._suffixes(symbols, ends)
        self.tree = WaveletMatrix(symbols[self.order - 1], int(symbols.max()))
        self.below = np.append(0, np.cumsum(np.bincount(symbols)))

    @staticmethod
    def _suffixes(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the length compared; ends differ from each other, so passages bound it."""
        rank = symbols + len(ends)
        rank[ends] = np.arange(len(ends))
        width = 1
        while True:
            following = np.append(rank[width:], np.zeros(min(width, len(rank)), np.int64))[: len(rank)]
            key = rank * (len(rank) + len(ends) + int(symbols.max()) + 2) + following
            order = np.argsort(key)
            key = key[order]
            fresh = np.append(0, np.cumsum(key[1:] != key[:-1]))
            rank = np.empty(len(order), np.int64)
            rank[order] = fresh
            if fresh[-1] == len(order) - 1:
                return order
            width *= 2

    def search(self, symbols: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search for the strings of ``length`` at ``starts``: those found more than once, and their stretch."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for k in reversed(range(length)):
            symbol = symbols[starts + k]
            low = self.below[symbol] + self.tree.rank(symbol, low)
            high = self.below[symbol] + self.tree.rank(symbol, high)
            more = high - low > 1
            starts, low, high = starts[more], low[more], high[more]
        return starts, low, high


def _first_repeats(group: pa.Table) -> pa.Table:
    """Windows of a shard's passages that also start earlier, as spans of words of the passages' first documents."""
    texts = [t.split() for t in group["text"].cast(pa.binary()).to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    known: dict[bytes, int] = {}
    symbols = np.fromiter((s for t in texts for s in (*(known.setdefault(w, len(known) + 1) for w in t), 0)), np.int64, int(sizes.sum()))
    del known, texts
    ends = np.cumsum(sizes) - 1
    passage = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(symbols)) - (ends - sizes + 1)[passage]
    starts = np.flatnonzero(inside + WINDOW < sizes[passage])
    index = PassageIndex(symbols, ends)
    starts, low, high = index.search(symbols, starts, WINDOW)
    ids, place = group["id"].to_numpy(), group["start"].to_numpy()[passage] + inside
    if len(starts):
        age = np.empty(len(symbols), np.int64)
        age[np.lexsort((place, ids[passage]))] = np.arange(len(symbols))
        stretches, where = np.unique(np.stack([low, high], 1), axis=0, return_inverse=True)
        earliest = np.minimum.reduceat(np.append(age[index.order], 0), stretches.reshape(-1))[::2]
        starts = starts[age[starts] > earliest[where.reshape(-1)]]
    begin = place[starts]
    return pa.table({"id": ids[passage[starts]], "start": begin.astype(np.int32), "end": (begin + WINDOW).astype(np.int32)})


def _packed(texts: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=1).compress
    return pa.array([None if t is None else pack(t) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _unpacked(texts: pa.Array) -> list[bytes]:
    unpack = zstandard.ZstdDecompressor().decompress
    return [b"" if t is None else unpack(t) for t in texts.to_pylist()]


def _wanted_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for name, text, wanted in zip(batch.column(0).to_pylist(), _unpacked(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            words = text.split()
            rows += [(p["shard"], name, p["start"], b" ".join(words[p["start"] : p["start"] + p["words"]])) for p in wanted]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.binary())],
            ["shard", "id", "start", "text"],
        )


def _kept(text: bytes, spans: list[dict] | None) -> tuple[list[bytes], int]:
    words = text.split()
    if not spans:
        return words, len(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, [min(s["start"], len(words)) for s in spans], 1)
    np.add.at(depth, [min(s["end"], len(words)) for s in spans], -1)
    stays = np.cumsum(depth[:-1]) == 0
    return [w for w, s in zip(words, stays.tolist(), strict=True) if s], len(words)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(_unpacked(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            kept, n = _kept(text, spans)
            rows.append((n, n - len(kept), b" ".join(kept)))
        n, removed, texts = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])


def _repeated_spans(rows: DataFrame, packed: DataFrame) -> DataFrame:
    """``id`` and word ranges, from ``start`` to before ``end``, that windows cover which start earlier too."""
    cut = rows.where("id is not null").mapInArrow(_cut, "minimizer long, passage long, id long, start int, words int, again boolean")
    alike = Window.partitionBy("minimizer").orderBy("passage", "id", "start")
    first = Window.partitionBy("minimizer", "passage").orderBy("id", "start").rowsBetween(Window.unboundedPreceding, 0)
    near = [f("passage").over(alike).isNotNull() for f in (F.lag, F.lead)]
    found = cut.withColumns({"again": F.col("again") | near[0] | near[1], "first": F.first(F.struct("id", "start")).over(first)}).where("again")
    found = stored(found.drop("again"), "passages")
    is_first = F.struct("id", "start") == F.col("first")
    firsts = found.where(is_first)
    shards = -(-firsts.count() // SHARD_PASSAGES) or 1
    wanted = firsts.groupBy("id").agg(F.collect_list(F.struct(F.pmod("minimizer", F.lit(shards)).alias("shard"), "start", "words")).alias("wanted"))
    texts = packed.join(wanted, "id").mapInArrow(_wanted_passages, "shard long, id long, start int, text binary")
    searched = texts.groupBy("shard").applyInArrow(_first_repeats, "id long, start int, end int")
    later = found.where(~is_first).select("id", "start", (F.col("start") + F.col("words")).alias("end"))
    return searched.unionByName(later)


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the ``text`` that is left of every document, its words joined by one space.

    A word goes if a window of 20 words that covers it also starts earlier: in a document with a smaller id, or further
    up in the same one. Windows are judged on the input. A null text has no words. Rows without an id, and texts under 20
    words, keep all their words. Rows that share an id and a text stand in one place and don't repeat each other.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _packed(batch.column(1))], ["id", "packed"])

    packed = rows.mapInArrow(pack, "id long, packed binary")
    spans = _repeated_spans(rows, packed).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return packed.join(spans, "id", "left").mapInArrow(_without_repeats, "id long, n_words long, n_removed long, text string")


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those that repeat earlier passages, and the digest of the words that stay."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
