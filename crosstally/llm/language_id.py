"""Language identification by prediction by partial matching (PPM).

Every language has a tree of byte contexts of up to three bytes with the counts of the bytes that followed. A byte is
coded in the longest context known; a byte not seen there escapes to the next shorter one, with the escape probability
of PPM method C and without the bytes already ruled out. The counts are frozen after training, so the code length of a
text is exact: the sum of one table entry a byte. The language that codes a text shortest is its language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crosstally.llm.common import add_result, binary_texts, bounded, table

UNKNOWN = "und"
#: Expected number of documents that each language's statistics come from; a language with fewer gives them all.
TRAINING_DOCS = 1500
#: The statistics keep so many (context, byte) counts of each language at most, the highest first.
MODEL_COUNTS = 150_000
#: Contexts of three bytes seen less often, in all languages together, are coded by two bytes.
CONTEXT_SEEN = 12
#: A text that even its best language codes in more bits a byte is in none of the languages; random bytes need 8.
MOST_BITS = 7.5

_PAD = b"\n\n\n"
#: Bytes that are looked up at once: each takes some 60 bytes of memory meanwhile.
_SLICE = 1 << 17
#: Bytes of text whose contexts are counted at once.
_COUNTED = 1 << 20

RESULT = StructType(
    [StructField("lang", StringType()), StructField("score", DoubleType()), StructField("bits_per_byte", DoubleType())]
)
_ARROW = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("bits_per_byte", pa.float64())])


def _escaped(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of every symbol in each context: counts of (context, symbol), and the same in the shorter context."""
    seen = counts > 0
    kinds = seen.sum(1, keepdims=True)
    total = counts.sum(1, keepdims=True) + kinds
    rest = np.where(seen, 0, shorter)
    left = rest.sum(1, keepdims=True)
    some = (kinds > 0) & (left > 0)
    escape = np.where(some, kinds / np.maximum(total, 1), 1) / np.where(left > 0, left, 1)
    # without anything to escape to, the counts alone share the whole probability
    return np.where(seen, counts / np.maximum(np.where(some, total, total - kinds), 1), escape * rest)


@dataclass
class ContextModel:
    """Frozen code lengths in bits: ``bits[state, symbol, language]``, and the state of every three-symbol context."""

    languages: list[str]
    symbol: np.ndarray
    state: np.ndarray
    bits: np.ndarray

    @classmethod
    def build(cls, languages: list[str], language: np.ndarray, code: np.ndarray, count: np.ndarray) -> ContextModel:
        """``code`` packs three context bytes and the byte that follows; ``language`` indexes ``languages``."""
        grams = np.stack([code >> s & 255 for s in (24, 16, 8, 0)])
        used = np.unique(np.append(grams, 10))
        size = len(used) + 1  # the last symbol stands for every other byte
        symbol = np.full(256, size - 1, np.int64)
        symbol[used] = np.arange(size - 1)
        s = symbol[grams]
        others = 256 - len(used)
        before = [np.zeros(len(code), np.int64), s[2], s[1] * size + s[2], (s[0] * size + s[1]) * size + s[2]]
        states = [np.zeros(1, np.int64)]
        for order in (1, 2, 3):
            seen, where = np.unique(before[order], return_inverse=True)
            states.append(seen[np.bincount(where, count) >= (CONTEXT_SEEN if order == 3 else 1)])
        first = np.cumsum([0, *map(len, states)])
        bits = np.empty((first[-1], size, len(languages)), np.float32)
        for k in range(len(languages)):
            own = language == k
            shorter = np.full((1, size), 1 / 256)
            shorter[0, -1] = others / 256
            for order, known in enumerate(states):
                at = np.minimum(np.searchsorted(known, before[order][own]), len(known) - 1)
                fits = known[at] == before[order][own]
                counts = np.zeros((len(known), size))
                np.add.at(counts, (at[fits], s[3][own][fits]), count[own][fits])
                parent = shorter if order < 2 else shorter[np.searchsorted(states[order - 1], known % size ** (order - 1))]
                shorter = _escaped(counts, parent)
                bits[first[order] : first[order + 1], :, k] = -np.log2(np.maximum(shorter, 1e-12))
        bits[:, -1] += np.log2(max(others, 1))
        state = np.zeros((size, size, size), np.int32)
        state[:, :, states[1]] = first[1] + np.arange(len(states[1]))
        state.reshape(size, -1)[:, states[2]] = first[2] + np.arange(len(states[2]))
        state.reshape(-1)[states[3]] = first[3] + np.arange(len(states[3]))
        return cls(languages, symbol.astype(np.int32), state.reshape(-1), bits.reshape(-1, len(languages)))

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text, computed in slices of bounded size."""
        size = round(len(self.state) ** (1 / 3))
        data = np.frombuffer(_PAD + _PAD.join(texts) + _PAD, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        starts = np.cumsum(sizes + len(_PAD)) - sizes
        cuts = np.stack([starts, starts + sizes], 1).reshape(-1)  # text k fills the stretch after cut 2k
        total = np.zeros((2 * len(texts) + 1, len(self.languages)))
        for begin in range(3, len(data), _SLICE):
            end = min(begin + _SLICE, len(data))
            s = self.symbol[data[begin - 3 : end]]
            context = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
            bits = self.bits[self.state[context] * size + s[3:]]
            inside = cuts[(cuts > begin) & (cuts < end)]
            edges = np.unique(np.append(inside, begin))
            np.add.at(total, np.searchsorted(cuts, edges, "right"), np.add.reduceat(bits, edges - begin, dtype=np.float64))
        return total[1::2]

    def identify(self, texts: list[bytes]) -> pa.StructArray:
        """Language, its posterior probability, and its bits a byte; ``und`` for texts without letters."""
        lengths = self.code_lengths(texts) if self.languages else np.zeros((len(texts), 1))
        best = lengths.argmin(1)
        least = lengths[np.arange(len(texts)), best]
        chance = 1 / np.exp2(np.maximum(least[:, None] - lengths, -1000)).sum(1)
        known = [bool(self.languages) and _has_letters(t) for t in texts]
        rows = [
            {"lang": self.languages[b], "score": float(c), "bits_per_byte": float(n / len(t))} if k
            else {"lang": UNKNOWN, "score": 0.0, "bits_per_byte": None}
            for t, k, b, c, n in zip(texts, known, best, chance, least, strict=True)
        ]
        return pa.array(rows, _ARROW)


def _has_letters(text: bytes) -> bool:
    if text.upper() != text or text.lower() != text:
        return True
    return not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


def _context_counts(batches):
    """Counts of three bytes and the next one, by language, over texts of bounded size at once."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False)
        for begin, end in bounded(sizes, _COUNTED):
            part = batch.slice(begin, end - begin)
            by_language: dict[str, list[bytes]] = {}
            for name, text in zip(part.column(0).to_pylist(), binary_texts(part.column(1)), strict=True):
                by_language.setdefault(name, []).append(_PAD + text)
            for name, own in by_language.items():
                codes = []
                for text in own:
                    b = np.frombuffer(text, np.uint8).astype(np.uint32)
                    codes.append(b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:])
                code, n = np.unique(np.concatenate(codes), return_counts=True)
                columns = [pa.array([name] * len(code), pa.string()), pa.array(code.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])


def train(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    training_docs: int = TRAINING_DOCS,
    model_counts: int = MODEL_COUNTS,
) -> ContextModel:
    """Learn one context tree for each language of the labelled rows.

    Rows without text or language are ignored. Each language gives about ``training_docs`` whole documents, picked by
    a hash of their id, so repeated runs learn the same. The driver gets one row and at most ``model_counts`` counts a
    language, however many texts the others have.
    """
    labelled = docs.select(
        F.col(id_column).alias("id"), F.col(language_column).cast("string").alias("lang"), F.col(text_column).cast("string").alias("text")
    ).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextModel([], np.zeros(256, np.int32), np.zeros(1, np.int32), np.zeros((1, 1), np.float32))
    share = F.create_map(*(F.lit(x) for name in languages for x in (name, min(1.0, training_docs / sizes[name]))))
    picked = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000
    counts = (
        labelled.where(picked)
        .select("lang", "text")
        .mapInArrow(_context_counts, "lang string, code long, n long")
        .groupBy("lang", "code")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code")))
        .where(F.col("place") <= model_counts)
        .drop("place")
        .toPandas()
    )
    index = {name: k for k, name in enumerate(languages)}
    return ContextModel.build(languages, counts["lang"].map(index).to_numpy(np.int64), counts["code"].to_numpy(), counts["n"].to_numpy())


def identify_languages(docs: DataFrame, model: ContextModel, text_column: str = "text") -> DataFrame:
    """Every document as the struct ``row``, beside the struct ``result`` of its language.

    ``result`` holds ``lang``, ``score`` (its probability among the learned languages, from 0 to 1) and
    ``bits_per_byte``. A text that is null or has no letters is ``und`` with score 0, as is every text when no
    language was learned. Equal code lengths go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_result(docs, text_column, RESULT, lambda texts: shared.value.identify(texts))


def _held_out(id_column: str) -> Column:
    """A quarter of all ids, picked by checksum; rows without an id are never held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def without_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without those that have no letters or that fit none of the languages they are labelled with.

    Where no document has a label there is nothing to judge by, and all stay.
    """
    model = train(docs)
    if not model.languages:
        return docs
    found = identify_languages(docs, model)
    return found.where((F.col("result.lang") != UNKNOWN) & (F.col("result.bits_per_byte") <= MOST_BITS)).select("row.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three of four folds; ``held_out`` marks the fourth."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~_held_out("doc_id")))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select(
        "row.doc_id",
        _held_out("row.doc_id").alias("held_out"),
        F.col("result.lang").alias("lang_pred"),
        "result.score",
        "result.bits_per_byte",
    )
