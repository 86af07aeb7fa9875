"""Packing tokenised documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are cut, and the remainder comes first, so every other piece fills a sequence of
its own. The remainders are dealt to partitions of bounded size, and each is packed best-fit decreasing. Lower bounds
from dual feasible functions certify the partitions that need no fewer sequences. The partitions left with a gap put
the documents of their unfilled sequences together, deal them anew and pack again, as long as that saves sequences.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from crosstally.llm.byte_bpe import Encoder, rank_file
from crosstally.llm.common import add_result, stored, table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
#: Remainders that one task packs.
PARTITION_PIECES = 100_000
ROUNDS = 4

#: White space from this length on is split without a pattern.
LONG_WHITE_SPACE = 10_000
#: How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = StructType([StructField(c, LongType()) for c in ("piece", "start", "length", "ids_crc32")])
_ARROW = pa.struct([("pieces", pa.list_(pa.struct([(f.name, pa.int64()) for f in PIECE.fields])))])


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    text_column: str = "text",
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Every document as the struct ``row``, once for each piece of its token ids.

    ``tokenizer_dir`` holds the vocabulary and defaults to the environment's ``TOKENIZER_DIR``. Strings that look like
    special tokens are ordinary text. A null or empty text has the end token alone.
    """
    ranks = rank_file(docs.sparkSession, tokenizer_dir)
    made: list[tuple[tiktoken.Encoding, Encoder]] = []

    def ids_of(text: str) -> np.ndarray:
        # tiktoken fails on very long white space
        by_pattern = len(text) < LONG_WHITE_SPACE or not re.search(rf"\s{{{LONG_WHITE_SPACE}}}", text)
        return made[0][0].encode_to_numpy(text, disallowed_special=()) if by_pattern else made[0][1].encode([text])[0]

    def cut(texts: list[bytes]) -> pa.StructArray:
        if not made:
            own = Encoder(ranks.value)
            made.append((tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=own.ranks, special_tokens={}), own))
        rows = []
        for text in texts:
            ids = np.append(ids_of(text.decode()), end_id).astype("<u4")
            first = len(ids) % sequence_tokens or sequence_tokens
            ends = range(first, len(ids) + 1, sequence_tokens)
            rows.append(
                {
                    "pieces": [
                        {"piece": k, "start": a, "length": end - a, "ids_crc32": zlib.crc32(ids[a:end])}
                        for k, end in enumerate(ends)
                        for a in [max(0, end - sequence_tokens)]
                    ]
                }
            )
        return pa.array(rows, _ARROW)

    found = add_result(docs, text_column, StructType([StructField("pieces", ArrayType(PIECE))]), cut)
    return found.select("row", F.inline("result.pieces"))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that pieces of these lengths need.

    It is the best of two families of dual feasible functions: one drops the pieces below a limit and rounds those
    that leave less than it up to a whole sequence, the other rounds lengths to multiples of a fraction of one.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    best = -(-int(sizes @ counts) // capacity)
    for limit in range(1, capacity // 2 + 1):
        rounded = np.where(sizes > capacity - limit, capacity, np.where(sizes < limit, 0, sizes))
        best = max(best, -(-int(rounded @ counts) // capacity))
    for k in range(1, min(capacity, 100)):
        part = (k + 1) * sizes
        rounded = np.where(part % capacity == 0, sizes * k, part // capacity * capacity)
        best = max(best, -(-int(rounded @ counts) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: sequence and offset of every piece, and the tokens that each sequence holds."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by the tokens that still fit
    rooms = 0  # bit r is set while a sequence has room for r
    fill: list[int] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[k])
        enough = rooms >> n
        if enough:
            room = n + (enough & -enough).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(fill)
            fill.append(0)
        sequence[k], offset[k] = at, fill[at]
        fill[at] += n
        if room > n:
            with_room[room - n].append(at)
            rooms |= 1 << (room - n)
    return sequence, offset, np.array(fill, np.int64)


def _packed(pieces: DataFrame, round_: int, capacity: int, partition_pieces: int) -> tuple[DataFrame, int, int]:
    """Deal the pieces to partitions and pack each; with the sequences used and the pieces worth another try."""
    parts = -(-pieces.count() // partition_pieces) or 1
    schema = StructType([*pieces.schema.fields, *(StructField(c, LongType()) for c in ("sequence_id", "offset", "open"))])

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sequence, offset, fill = best_fit(lengths, capacity)
        gap = len(fill) > fewest_sequences(lengths, capacity)
        number = (round_ << 56) + (group["part"][0].as_py() << 24) + sequence
        columns = [2 * number + 1, offset, (gap & (fill < capacity))[sequence].astype(np.int64)]
        out = group.drop_columns(["part"])
        for name, values in zip(("sequence_id", "offset", "open"), columns, strict=True):
            out = out.append_column(name, pa.array(values))
        return out

    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("at", F.lit(round_)), F.lit(parts)))
    done = stored(dealt.groupBy("part").applyInArrow(pack, schema), f"packed-{round_}")
    told = done.agg(F.count_distinct("sequence_id").alias("used"), F.sum("open").alias("open")).first()
    return done, told["used"], told["open"] or 0


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, partition_pieces: int = PARTITION_PIECES, rounds: int = ROUNDS
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are kept. Equal pieces and repeated rows
    are packed each on their own, and no pieces give no rows.
    """
    pieces = stored(pieces, "pieces").withColumn("at", F.monotonically_increasing_id())
    whole = pieces.where(F.col("length") == capacity)
    out = whole.withColumns({"sequence_id": 2 * F.col("at"), "offset": F.lit(0).cast("long")})
    done, _, left = _packed(pieces.where(F.col("length") < capacity), 0, capacity, partition_pieces)
    for round_ in range(1, rounds):
        if not left:
            break
        retried = done.where("open = 1")
        before = retried.agg(F.count_distinct("sequence_id")).first()[0]
        again, after, left = _packed(retried.drop("sequence_id", "offset", "open"), round_, capacity, partition_pieces)
        if after >= before:
            break
        out = out.unionByName(done.where("open = 0").drop("open"))
        done = again
    return out.unionByName(done.drop("open")).drop("at")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Sequences of 1024 tokens that hold every document whole, or cut only where it is longer.

    One row a piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length``,
    ``ids_crc32`` (checksum of the ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.
    """
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_dir)
    return pack_pieces(pieces.select("row.doc_id", "piece", "start", "length", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences."""
    return pack_documents(table(spark, folder, "documents"))
