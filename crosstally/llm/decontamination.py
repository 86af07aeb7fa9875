"""Benchmark decontamination with a generalised suffix automaton.

The normalised words of all test items form one automaton. Document words stream through it; at every word it
knows the longest run of words ending there that also stands in an item. A run of at least ``window`` words, or a
whole item that is shorter, marks its words as hit. A document is contaminated when its hit words reach a share
of all its words.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from crosstally.llm.common import add_result, table, words_of

WINDOW = 13
#: A document is contaminated when hit words times this number reach its word count.
HIT_SHARE = 20
#: Words of test items in one automaton; more items take further passes over the documents.
AUTOMATON_WORDS = 1_000_000

SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])
RESULT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("longest_match", LongType()),
        StructField("spans", ArrayType(SPAN)),
        StructField("items", ArrayType(StringType())),
    ]
)


class ItemAutomaton:
    """Suffix automaton of many word sequences, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ids = [(name, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for name, words in items if words]
        for _, words in ids:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(window, len(words)) for _, words in ids), default=window)
        self.full: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, words in ids:
            state = 0
            for end, word in enumerate(words, 1):
                state = self.step[state][word]
                if end >= window:
                    self.full.setdefault(self._holding(state, window), set()).add(name)
            if len(words) < window:
                self.short.setdefault(self._holding(state, len(words)), {}).setdefault(len(words), set()).add(name)

    def _state(self, length: int, step: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _extend(self, last: int, word: int) -> int:
        """Append ``word`` after state ``last`` and return the state of the longer sequence."""
        target = self.step[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at != -1 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at != -1:
            target = self.step[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter sequences of ``target``, those that end after ``at``, a state of their own."""
        clone = self._state(self.length[at] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = clone
        while at != -1 and self.step[at].get(word) == target:
            self.step[at][word] = clone
            at = self.link[at]
        return clone

    def _holding(self, state: int, length: int) -> int:
        """The state for the last ``length`` words of a sequence that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def match(self, words: list[bytes]) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Longest match, merged spans of hit words, and the items whose windows occur."""
        known = np.fromiter(map(self.vocabulary.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (known >= 0).view(np.int8), [0]))))
        longest, spans, items = 0, [], set()
        for begin, end in edges.reshape(-1, 2).tolist():
            # an unknown word resets the automaton, so a run shorter than any window can't hold a hit
            if end - begin >= self.shortest:
                longest = max(longest, self._run(known[begin:end].tolist(), begin, spans, items))
        return longest, _merged(spans), items

    def _run(self, ids: list[int], begin: int, spans: list[tuple[int, int]], items: set[str]) -> int:
        step, link, length, window, short = self.step, self.link, self.length, self.window, self.short
        state = matched = longest = 0
        for end, word in enumerate(ids, begin + 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state][word]
            matched += 1
            longest = max(longest, matched)
            if matched >= window:
                spans.append((end - window, end))
                items |= self.full[self._holding(state, window)]
            if short:
                at = state
                while at > 0:
                    for n, names in short.get(at, {}).items():
                        if n <= matched:
                            spans.append((end - n, end))
                            items |= names
                    at = link[at]
        return longest


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _item_groups(items: DataFrame, id_column: str, text_column: str, most_words: int) -> list[list[tuple[str, list[bytes]]]]:
    """Test items in groups that each fit one automaton, read one Spark partition at a time."""
    groups: list[list[tuple[str, list[bytes]]]] = [[]]
    room = most_words
    rows = items.select(F.col(id_column).cast("string").alias("name"), F.col(text_column).cast("string").alias("text"))
    for row in rows.where("name is not null and text is not null").toLocalIterator():
        words = words_of(row["text"].encode())
        if len(words) > room and groups[-1]:
            groups.append([])
            room = most_words
        groups[-1].append((row["name"], words))
        room -= len(words)
    return groups


def match_benchmark(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Every document as the struct ``row``, beside the struct ``result`` of what it shares with test items.

    ``result`` holds the word count, the longest match (0 where it is shorter than every window), the merged spans of hit words and the ids of the items
    with a window in the document. A null or empty text has no words and no hits. Items without an id or without
    words are ignored, and repeated items count once. An empty item table hits nothing. Repeated documents are each
    judged alone.
    """
    context = docs.sparkSession.sparkContext
    found: DataFrame | None = None
    for group in _item_groups(items, item_id, item_text, automaton_words):
        shared = context.broadcast(ItemAutomaton(group, window))

        def judge(texts: list[bytes], shared=shared) -> pa.StructArray:
            automaton = shared.value
            rows = []
            for text in texts:
                words = words_of(text)
                longest, spans, names = automaton.match(words)
                rows.append(
                    {
                        "n_words": len(words),
                        "longest_match": longest,
                        "spans": [{"start": a, "end": b} for a, b in spans],
                        "items": sorted(names),
                    }
                )
            return pa.array(rows, _ARROW)

        if found is None:
            found = add_result(docs, text_column, RESULT, judge)
        else:
            again = add_result(found.select("row", "result", F.col(f"row.`{text_column}`").alias("text")), "text", RESULT, judge)
            found = again.select(F.col("row.row").alias("row"), _both(F.col("row.result"), F.col("result")).alias("result"))
    return found


_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _both(a, b):
    """Results of two groups of items as one; spans may then touch or overlap until they are merged here."""
    spans = F.aggregate(
        F.array_sort(F.concat(a["spans"], b["spans"])),
        F.array().cast(ArrayType(SPAN)),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(
                    F.struct(
                        F.element_at(done, -1)["start"].alias("start"),
                        F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"),
                    )
                ),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(
        a["n_words"].alias("n_words"),
        F.greatest(a["longest_match"], b["longest_match"]).alias("longest_match"),
        spans.alias("spans"),
        F.array_sort(F.array_union(a["items"], b["items"])).alias("items"),
    )


#: The words that ``words_of`` makes of a text, in their places.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def _hit_words():
    return F.aggregate("result.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _contaminated():
    return (_hit_words() > 0) & (HIT_SHARE * _hit_words() >= F.col("result.n_words"))


def _cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """Texts without the words from each start to its end, and what stands between them."""

    def left(text: str, first: np.ndarray, last: np.ndarray) -> str:
        data = text.encode()
        words = [m.span() for m in _WORD.finditer(data)]
        edges = [0, *(x for a, b in zip(first, last, strict=True) for x in (words[a][0], words[b - 1][1])), len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()

    return pd.Series([None if t is None else left(t, a, b) for t, a, b in zip(texts, starts, ends, strict=True)], dtype=object)


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without what test items hold too.

    Documents whose hit words reach a twentieth of their words go. The others lose the hit words alone, and ``n_chars``,
    where there is one, follows the text. Documents without hits stay as they are.
    """
    found = match_benchmark(docs, items).where(~_contaminated())
    hit = F.size("result.spans") > 0
    cut = F.pandas_udf(_cut, "string")(F.when(hit, F.col("row.text")), "result.spans.start", "result.spans.end")
    row = F.col("row").withField("text", F.when(hit, F.col("cut")).otherwise(F.col("row.text")))
    if "n_chars" in docs.columns:
        length = F.length("cut").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", F.when(hit, length).otherwise(F.col("row.n_chars")))
    return found.withColumn("cut", cut).select(row.alias("row")).select("row.*")


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words stand in windows of 13 words that test items hold too.

    ``items_sha256`` is the digest of the ids of those items, sorted as text and joined by commas.
    """
    found = match_benchmark(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "row.doc_id",
        "result.n_words",
        _hit_words().alias("n_hit"),
        F.size("result.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("result.items", ","), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
        "result.longest_match",
    )
