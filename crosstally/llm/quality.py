"""A quality classifier without labelled texts.

Several heuristics, each often wrong or silent, vote on every text. Expectation-maximisation over the counts of vote
patterns estimates how reliable each one is, and gives every pattern a probability of being good text. A linear scorer
over hashed features learns these probabilities, and so also judges texts on which the heuristics say little.
Well-written text can still be abusive, so toxicity has a score and a decision of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from crosstally.llm.common import add_result, binary_texts, table
from crosstally.llm.toxicity import TOXIC, toxicity_of

#: Hashed features of the linear scorer.
FEATURES = 1 << 18
#: Expected number of texts that the scorer learns from; the reliability of the heuristics comes from all texts.
TRAINING_TEXTS = 6000
#: Score from which a text is good.
GOOD = 0.5
ROUNDS = 100
EPOCHS = 8

GOOD_VOTE, BAD_VOTE, SILENT = 1, 0, 2
#: (name, good from, good to, bad below, bad above) for shares, and for the length of words; between them it is silent.
HEURISTICS = (
    ("repeated neighbours", 0, 0.02, -1, 0.1),
    ("distinct words", 0.45, 1, 0.2, 2),
    ("commonest word", 0, 0.12, -1, 0.25),
    ("capital letters", 0, 0.1, -1, 0.4),
    ("symbols among characters", 0.003, 0.05, -1, 0.12),
    ("words of symbols alone", 0, 0.02, -1, 0.12),
    ("letters of a word", 3, 9, 2, 14),
    ("words that end a sentence", 0.02, 0.3, 0.005, 0.6),
)

_UPPER = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def measures(text: bytes, words: list[bytes]) -> list[float]:
    """What the heuristics look at, in their order; the text has words."""
    n, size = len(words), len(text)
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    letters = size - len(text.translate(None, _UPPER))
    marks = size - len(text.translate(None, _MARKS))
    ends = text.count(b". ") + text.count(b".\n") + text.count(b"? ") + text.count(b"! ") + text.endswith((b".", b"?", b"!"))
    bare = sum(n for word, n in counts.items() if not word.strip(_MARKS))
    same = sum(map(bytes.__eq__, words, words[1:]))
    return [same / n, len(counts) / n, max(counts.values()) / n if n > 20 else 0.1, letters / size, marks / size, bare / n, (size - n) / n, ends / n]


def votes_on(text: bytes) -> list[int]:
    """One vote for each heuristic; all are silent on a text without words."""
    words = text.split()
    if not words:
        return [SILENT] * len(HEURISTICS)
    return [
        BAD_VOTE if value < low or value > high else GOOD_VOTE if least <= value <= most else SILENT
        for value, (_, least, most, low, high) in zip(measures(text, words), HEURISTICS, strict=True)
    ]


def reliabilities(patterns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns: how often each heuristic votes what on bad and good texts, and the
    probability that the texts of each pattern are good. It starts from the share of good votes."""
    spoken = (patterns != SILENT).sum(1)
    good = ((patterns == GOOD_VOTE).sum(1) + 0.5) / (spoken + 1)
    for _ in range(ROUNDS):
        weight = np.stack([1 - good, good]) * counts
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        chance = np.stack([[(weight * (patterns[:, k] == vote)).sum(1) + 0.1 for vote in (0, 1, 2)] for k in range(patterns.shape[1])])
        chance /= chance.sum(1, keepdims=True)  # heuristic, vote, class
        likely = np.log(share)[:, None] + sum(np.log(chance[k][patterns[:, k]].T) for k in range(patterns.shape[1]))
        good = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return chance, good


class _Features(dict):
    """Hashed features of words, of which a task remembers a bounded number: the word and its shape."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        shape = word.translate(_SHAPE)
        short = bytes(b for k, b in enumerate(shape) if not k or b != shape[k - 1])
        self[word] = value = xxhash.xxh3_64_intdigest(word.lower()) % FEATURES << 32 | xxhash.xxh3_64_intdigest(short, 1) % FEATURES
        return value


def features_of(text: bytes, known: _Features) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features and their weights, of length 1 together. One more counts words that repeat the one before."""
    words = text.split()
    both = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    same = np.zeros(int((both[1:] == both[:-1]).sum()), np.int64)
    index, count = np.unique(np.concatenate([both >> 32, both & 0xFFFFFFFF, same]), return_counts=True)
    weight = np.sqrt(count)
    return index, weight / max(np.sqrt(count.sum()), 1)


@dataclass
class LinearScorer:
    weights: np.ndarray
    base: float

    @classmethod
    def learn(cls, texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> LinearScorer:
        """Logistic regression on probabilities, by stochastic gradients with a step for each feature."""
        weights, squares, base = np.zeros(FEATURES), np.full(FEATURES, 1e-6), 0.0
        order = np.random.default_rng(7)
        for _ in range(EPOCHS):
            for k in order.permutation(len(texts)):
                index, value = texts[k]
                error = 1 / (1 + np.exp(-(weights[index] @ value + base))) - good[k]
                slope = error * value + 1e-6 * weights[index]
                squares[index] += slope**2
                weights[index] -= 0.5 * slope / np.sqrt(squares[index])
                base -= 0.02 * error
        return cls(weights.astype(np.float32), float(base))

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-(self.weights[index] @ value + self.base))))


def _with_votes(docs: DataFrame, text_column: str) -> DataFrame:
    result = StructType([StructField("votes", ArrayType(IntegerType()))])
    kind = pa.struct([("votes", pa.list_(pa.int32()))])
    return add_result(docs, text_column, result, lambda texts: pa.array([{"votes": votes_on(t)} for t in texts], kind))


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_texts: int = TRAINING_TEXTS) -> LinearScorer:
    """Learn from texts alone. The driver gets a row for each vote pattern, and the features of the training texts.

    These are picked by a hash of their id, about ``training_texts`` of them. Texts without words teach nothing; from
    no texts at all comes a scorer that gives everything a half.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("trim(text) <> ''")
    counted = _with_votes(texts.select("text"), "text").groupBy("result.votes").agg(F.count("*").alias("n")).collect()
    if not counted:
        return LinearScorer(np.zeros(FEATURES, np.float32), 0.0)
    _, good = reliabilities(np.array([r["votes"] for r in counted]), np.array([r["n"] for r in counted], float))
    known = {tuple(r["votes"]): p for r, p in zip(counted, good, strict=True)}
    share = min(1.0, training_texts / sum(r["n"] for r in counted))

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _Features()
        for batch in batches:
            rows = [(known[tuple(votes_on(t))], *features_of(t, cache)) for t in binary_texts(batch.column(0))]
            good, index, value = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(good, pa.float64()), pa.array(index, pa.list_(pa.int64())), pa.array(value, pa.list_(pa.float64()))], ["good", "index", "value"])

    picked = texts.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).orderBy("id").select("text")
    rows = picked.mapInArrow(prepared, "good double, index array<long>, value array<double>").toArrow()
    pairs = list(zip(*([np.asarray(v.values) for v in rows[c]] for c in ("index", "value")), strict=True))
    return LinearScorer.learn(pairs, rows["good"].to_numpy())


def score_quality(docs: DataFrame, scorer: LinearScorer, text_column: str = "text") -> DataFrame:
    """Every document as the struct ``row``, beside ``result.quality`` and ``result.toxicity``, both from 0 to 1.

    Both are 0 for a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    caches: list[_Features] = []

    def judge(texts: list[bytes]) -> pa.StructArray:
        cache = caches[0] if caches else caches.append(_Features()) or caches[0]
        scores = [shared.value.score(*features_of(t, cache)) if t.strip() else 0.0 for t in texts]
        found = [{"quality": s, "toxicity": toxicity_of(t)} for s, t in zip(scores, texts, strict=True)]
        return pa.array(found, pa.struct([("quality", pa.float64()), ("toxicity", pa.float64())]))

    result = StructType([StructField("quality", DoubleType()), StructField("toxicity", DoubleType())])
    return add_result(docs, text_column, result, judge)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``quality`` and ``toxicity`` of every document, and whether to keep it: good enough, and not toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    keep = (F.col("result.quality") >= GOOD) & (F.col("result.toxicity") < TOXIC)
    return score_quality(docs, train(docs)).select("row.doc_id", "result.quality", "result.toxicity", keep.alias("keep"))
