"""Byte-level BPE: texts to token ids and back.

Text is cut into words, numbers, signs and white space before bytes are merged. No pattern is matched for that. Each
character is a small function from what stands before it to what stands before the next one. Such functions can be
joined in any grouping, so a scan over pairs, pairs of pairs and so on finds the state before every character at once.
The slices between token boundaries are merged by rank once and remembered. Every id keeps the byte where it begins, so
that decoding writes all tokens to their places together.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from crosstally.llm.common import SEGMENT_BYTES, add_result, bounded

RANKS = "byte_bpe_50k.tiktoken"
#: Slices whose ids a task remembers.
REMEMBERED = 200_000
#: Slices up to this length are merged by looking at all pairs.
SHORT_BYTES = 100

TOKENS = StructType([StructField("ids", ArrayType(IntegerType())), StructField("starts", ArrayType(IntegerType()))])

#: What a character is. A clitic is an apostrophe with one or two of the letters s, t, m, d, re, ve, ll behind it.
LETTER, NUMBER, OTHER, SPACE, BLANK, CLITIC, LONG_CLITIC, EDGE = range(8)
#: What stands before a character: nothing that it could join, a run of some kind, or a clitic that goes on.
FRESH, LETTERS, NUMBERS, OTHERS, AFTER_SPACE, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)
_RUNS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, CLITIC: OTHERS, LONG_CLITIC: OTHERS}

#: Stands between texts. No text holds it, as it has no UTF-8 form.
_EDGE = "\ud800"
#: Code points of white space, first and last of each stretch.
_WHITE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))


def _next_state(state: int, kind: int) -> int:
    if state in (ONE_MORE, TWO_MORE):
        return state - 1 if state == TWO_MORE else FRESH
    if kind in (CLITIC, LONG_CLITIC) and state not in (OTHERS, AFTER_SPACE):
        return ONE_MORE if kind == CLITIC else TWO_MORE
    return _RUNS.get(kind, FRESH)


def _begins(state: int, kind: int) -> bool:
    """Whether a token begins here, apart from white space that is the last before something else."""
    if state in (ONE_MORE, TWO_MORE):
        return False
    if kind in (SPACE, BLANK):
        return state not in (AFTER_SPACE, AFTER_BLANK)
    return kind == EDGE or state not in (_RUNS[kind], AFTER_SPACE)


@cache
def _transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that characters and stretches of them can be: their products, and their results from FRESH."""
    single = [tuple(_next_state(state, kind) for state in range(8)) for kind in range(8)]
    number = {f: k for k, f in enumerate(dict.fromkeys(single))}
    for f in (known := list(number)):  # grows while new functions turn up
        for g in single:
            product = tuple(g[state] for state in f)
            if product not in number:
                number[product] = len(known)
                known.append(product)
    products = [[number[tuple(g[state] for state in f)] for g in known] for f in known]
    return np.array([number[f] for f in single], np.uint16), np.array(products, np.uint16), np.array([f[FRESH] for f in known], np.uint8)


def _scan(functions: np.ndarray, products: np.ndarray) -> np.ndarray:
    """For every place, the product of all functions up to it."""
    if len(functions) < 2:
        return functions
    out = functions.copy()
    out[1::2] = _scan(products[functions[:-1:2], functions[1::2]], products)
    out[2::2] = products[out[1:-1:2], functions[2::2]]
    return out


@cache
def _kinds() -> np.ndarray:
    """What each code point is."""
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((first.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    for a, b in _WHITE:
        kinds[a : b + 1] = BLANK
    kinds[ord(" ")] = SPACE
    kinds[ord(_EDGE)] = EDGE
    return kinds


@cache
def _begin_table() -> np.ndarray:
    return np.array([[_begins(state, kind) for kind in range(8)] for state in range(8)])


def slice_starts(codes: np.ndarray) -> np.ndarray:
    """Where the slices of a text begin whose bytes are merged; ``codes`` are its code points."""
    of_kind, products, from_fresh = _transitions()
    kinds = _kinds()[codes]
    at = np.flatnonzero(codes == ord("'"))
    if len(at):
        follow = np.append(codes, np.zeros(2, codes.dtype))
        one, two = follow[at + 1], follow[at + 2]
        is_long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        kinds[at] = np.where(is_long, LONG_CLITIC, np.where(np.isin(one, [ord(c) for c in "stmd"]), CLITIC, OTHER))
    before = np.empty(len(codes), np.uint8)
    before[:1] = FRESH
    before[1:] = from_fresh[_scan(of_kind[kinds], products)[:-1]]
    begins = _begin_table()[before, kinds]
    white = (kinds == SPACE) | (kinds == BLANK)
    begins[:-1] |= white[:-1] & ~white[1:] & (kinds[1:] != EDGE)
    return np.flatnonzero(begins)


def _merge_short(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for few bytes, for which looking at all pairs each time takes less than keeping them sorted."""
    rank, never = ranks.get, len(ranks)
    tokens = [data[k : k + 1] for k in range(len(data))]
    pairs = [rank(data[k : k + 2], never) for k in range(len(data) - 1)]
    while pairs and (least := min(pairs)) < never:
        at = pairs.index(least)
        tokens[at] += tokens.pop(at + 1)
        del pairs[at]
        if at < len(pairs):
            pairs[at] = rank(tokens[at] + tokens[at + 1], never)
        if at:
            pairs[at - 1] = rank(tokens[at - 1] + tokens[at], never)
    return [ranks[token] for token in tokens]


def merge_bytes(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of ``data``: of all neighbours whose join is a token, the one of the lowest rank is joined first."""
    whole = ranks.get(data)
    if whole is not None:
        return [whole]
    if len(data) <= SHORT_BYTES:
        return _merge_short(data, ranks)
    end = list(range(1, len(data) + 1))  # of the token that begins at each byte; 0 once it has been joined to another
    begin = list(range(-1, len(data)))  # of the token before the one that begins at each byte
    pairs = [(rank, k, k + 2) for k in range(len(data) - 1) if (rank := ranks.get(data[k : k + 2])) is not None]
    heapify(pairs)
    while pairs:
        _, a, c = heappop(pairs)
        b = end[a]
        if not b or b >= c or end[b] != c:  # one of the two has changed since
            continue
        end[a], end[b] = c, 0
        begin[c] = a
        for x, y in ((begin[a], c), (a, end[c] if c < len(data) else 0)):
            if x >= 0 and y and (rank := ranks.get(data[x:y])) is not None:
                heappush(pairs, (rank, x, y))
    return [ranks[data[a:b]] for a, b in enumerate(end) if b]


class Encoder(dict):
    """Token ids of texts. As a dict it holds the number of every slice met, whose ids lie in ``pool``."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        for token, rank in self.ranks.items():
            self.sizes[rank] = len(token)
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.pool, self.first, self.count = array("i"), array("q"), array("q")
        self[_EDGE] = 0
        self.first.append(0)
        self.count.append(0)

    def __missing__(self, piece: str) -> int:
        ids = merge_bytes(piece.encode(), self.ranks)
        self.first.append(len(self.pool))
        self.count.append(len(ids))
        self.pool.extend(ids)
        self[piece] = number = len(self.first) - 1
        return number

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each has."""
        if len(self) > REMEMBERED:
            self._forget()
        joined = "".join(text + _EDGE for text in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        starts = slice_starts(codes)
        edges = np.flatnonzero(codes[starts] == ord(_EDGE))
        cuts = [*starts.tolist(), len(joined)]
        numbers = np.fromiter((self[joined[a:b]] for a, b in zip(cuts, cuts[1:], strict=False)), np.int64, len(starts))
        counts = np.frombuffer(self.count, np.int64)[numbers]
        ends = np.cumsum(counts)
        ids = np.frombuffer(self.pool, np.int32)[_ranges(np.frombuffer(self.first, np.int64)[numbers], counts, ends)] if len(ends) and ends[-1] else np.empty(0, np.int32)
        return ids, np.diff(ends[edges], prepend=0)


def _ranges(first: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers ``first[k]``, ``first[k] + 1``, ..., ``counts[k]`` of them, for each k in turn."""
    return np.repeat(first - (ends - counts), counts) + np.arange(ends[-1])


def rank_file(spark: SparkSession, tokenizer_dir: str | None) -> Broadcast:
    """The vocabulary, under a megabyte, for all executors. ``tokenizer_dir`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, text_column: str = "text") -> DataFrame:
    """Every row as the struct ``row``, beside the ``result``: token ``ids``, and the byte of the text where each ``starts``.

    Strings that look like special tokens are ordinary text. A null or empty text has no ids. Repeated rows are each kept.
    """
    ranks = rank_file(docs.sparkSession, tokenizer_dir)
    made: list[Encoder] = []

    def encode(texts: list[bytes]) -> pa.StructArray:
        if not made:
            made.append(Encoder(ranks.value))
        ids, counts = made[0].encode([text.decode() for text in texts])
        sizes = made[0].sizes[ids]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes) - sizes - np.repeat(np.cumsum(lengths) - lengths, counts)
        ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (ids, starts)]
        return pa.StructArray.from_arrays(lists, TOKENS.names)

    return add_result(docs, text_column, TOKENS, encode)


def decode_tokens(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` as :func:`encode_texts` returns it, with the column ``bytes``: what its ids stand for.

    The result of cutting both lists of a row at the same places is decoded too, and has the bytes between.
    """
    ranks = rank_file(encoded.sparkSession, tokenizer_dir)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, ranks.value.splitlines()))
        sizes, first = np.zeros(tokens[-1][0] + 1, np.int64), np.zeros(tokens[-1][0] + 1, np.int64)
        pool = np.frombuffer(b"".join(token for _, token in tokens), np.uint8)
        numbers = [rank for rank, _ in tokens]
        sizes[numbers] = [len(token) for _, token in tokens]
        first[numbers] = np.cumsum(sizes[numbers]) - sizes[numbers]

        def joined(rows: pa.StructArray, counts: np.ndarray) -> pa.Array:
            ids, starts = (rows.field(k).flatten().to_numpy() for k in range(2))
            text = np.repeat(np.arange(len(counts)), counts)
            begins = np.append(0, np.cumsum(np.bincount(text, sizes[ids], len(counts)).astype(np.int64)))
            head = np.cumsum(counts) - counts  # the first id of each text
            places = begins[text] + starts - starts[head[text]]
            data = pool[np.repeat(first[ids] - places, sizes[ids]) + np.arange(begins[-1])]
            return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(begins), pa.py_buffer(data)]).cast(pa.binary())

        for batch in batches:
            counts = np.diff(batch.column(1).field(0).offsets.to_numpy())
            for a, b in bounded(counts, SEGMENT_BYTES):
                part = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*part.columns, joined(part.column(1), counts[a:b])], [*part.schema.names, "bytes"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("bytes", BinaryType())]))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens of every document, with checksums of its ids and of the text that they decode to."""
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    encoded = encoded.select(F.struct("row.doc_id").alias("row"), "result")  # decoding needs no text
    return decode_tokens(encoded).select(
        "row.doc_id",
        F.size("result.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("result.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
