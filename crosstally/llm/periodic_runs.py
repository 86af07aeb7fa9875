"""Finding and collapsing passages that repeat the same words over and over.

A square is a stretch of words followed at once by itself. Texts are read as a growing sequence: whenever another block
of 1, 2, 4, ... words is complete, a catcher keeps it and compares it with what follows, word by word. The nearest place
where the block stands again gives a square, whose period lies between half the block's length and all of it. Squares of
one period that follow each other merge into a run, which is then extended as far as its period lasts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from crosstally.llm.common import WordHashes, add_result

#: A run has so many words at least, and holds its period so many times.
FEWEST_WORDS, FEWEST_TIMES = 6, 4
#: Words that are appended to the sequence at once.
PIECE_WORDS = 500_000

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("text", StringType())])


class SquareCatcher:
    """The runs of a sequence of word codes that grows by :meth:`append`."""

    def __init__(self) -> None:
        self.windows = [np.empty(0, np.uint64)]  # of each block length: a hash of the words from every place on
        self.caught = [0]  # blocks of each length that have been compared with all that matters to them
        self.squares: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]

    def append(self, words: np.ndarray, longest: int | None = None) -> None:
        """Add words. ``longest`` may bound the length of any run, if that is known."""
        self.windows[0] = np.append(self.windows[0], words)
        longest = len(self.windows[0]) if longest is None else longest
        level = 0
        while True:
            size, windows = 1 << level, self.windows[level]
            self._catch(level, windows, len(windows) - size)
            # the next length catches periods from ``size + 1`` on
            if FEWEST_TIMES * (size + 1) > longest or len(windows) <= size:
                break
            level += 1
            if level == len(self.windows):
                self.windows.append(np.empty(0, np.uint64))
                self.caught.append(0)
                self.squares.append([])
            known = len(self.windows[level])
            self.windows[level] = np.append(self.windows[level], _joined(windows[known:-size], windows[known + size :]))

    def _catch(self, level: int, windows: np.ndarray, end: int) -> None:
        """Compare the blocks that begin before ``end`` with the windows that start up to a block's length later."""
        size = 1 << level
        step = max(size // 2, 1)
        first = self.caught[level] * step
        if end <= first:
            return
        blocks = windows[first:end:step]
        if size <= 16:
            nearest = np.zeros(len(blocks), np.int64)
            for distance in range(size, 0, -1):
                nearest[windows[first + distance : end + distance : step] == blocks] = distance
        else:
            same = sliding_window_view(windows[first + 1 : end + size], size)[::step] == blocks[:, None]
            nearest = same.argmax(1)
            nearest = np.where(same[np.arange(len(same)), nearest], nearest + 1, 0)
        found = np.flatnonzero(nearest > size // 2)  # nearer ones are squares of a shorter block
        self.squares[level].append((first + found * step, nearest[found]))
        self.caught[level] += len(blocks)

    def runs(self) -> np.ndarray:
        """``start``, ``length`` and ``period`` of every run of the sequence so far, in this order."""
        out = []
        words = self.windows[0]
        for level, squares in enumerate(self.squares):
            size = 1 << level
            step = max(size // 2, 1)
            # the last blocks have not seen a whole block's length yet, and never will
            self._catch(level, np.append(self.windows[level], np.zeros(size, np.uint64)), len(self.windows[level]))
            starts, periods = (np.concatenate(c) for c in zip(*squares, strict=True)) if squares else [np.empty(0, np.int64)] * 2
            apart = np.flatnonzero((np.diff(starts) != step) | (np.diff(periods) != 0)) + 1
            first, last = np.append(0, apart)[: len(starts)], np.append(apart, len(starts))[: len(starts)] - 1
            begin, period = starts[first], periods[first]
            end = starts[last] + period + size
            long_enough = end - begin + 2 * step >= np.maximum(FEWEST_WORDS, FEWEST_TIMES * period)
            for a, b, q in np.stack([begin, end, period], 1)[long_enough].tolist():
                a -= _agreeing(words[max(a - step, 0) : a][::-1], words[max(a - step, 0) + q : a + q][::-1])
                b += _agreeing(words[b : b + step], words[b - q : b - q + step])
                if b - a >= max(FEWEST_WORDS, FEWEST_TIMES * q):
                    out.append((a, b - a, q))
        return np.array(sorted(out), np.int64).reshape(-1, 3)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows from those of their halves; never 0, which stands for no window."""
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(32)
    return out | np.uint64(1)


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries agree."""
    same = a[: len(b)] == b[: len(a)]
    return len(same) if same.all() else int(same.argmin())


def _pieces(texts: list[list[bytes]]) -> list[tuple[int, int]]:
    """Stretches of texts that together have about as many words as one piece."""
    ends = np.cumsum([len(words) + 1 for words in texts])
    cuts = np.flatnonzero(np.diff(ends // PIECE_WORDS)) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(texts)], strict=True))


def _runs_of_texts(texts: list[list[bytes]], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The text of every run, and the runs. All texts make one sequence, with a code of its own after each."""
    of_text, runs = [], []
    for first, last in _pieces(texts):
        catcher = SquareCatcher()
        sizes = np.array([len(words) + 1 for words in texts[first:last]], np.int64)
        codes = np.empty(sizes.sum(), np.uint64)
        at = 0
        for number, words in enumerate(texts[first:last]):
            codes[at : at + len(words)] = hashes.of(words)
            at += len(words) + 1
            codes[at - 1] = number + 1
        for begin in range(0, len(codes), PIECE_WORDS):
            catcher.append(codes[begin : begin + PIECE_WORDS], int(sizes.max()))
        found = catcher.runs()
        begins = np.cumsum(sizes) - sizes
        text = np.searchsorted(begins, found[:, 0], "right") - 1
        found[:, 0] -= begins[text]
        of_text.append(text + first)
        runs.append(found)
    return np.concatenate(of_text), np.concatenate(runs)


def collapse_runs(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every row as the struct ``row``, beside the ``result`` of cutting each run down to its first period.

    ``result`` has ``n_words`` of the text, its ``runs`` and the ``text`` left: its words joined by one space. Words are
    what stands between ASCII white space. A run is a longest stretch of at least six words in which the words one
    ``period`` apart are equal, and which holds its smallest period four times or more; runs are sorted by ``start``,
    the number of their first word from 0, then by period. Null and empty texts have no words and no runs. Repeated rows
    are each kept.
    """
    hashes: list[WordHashes] = []

    def collapse(texts: list[bytes]) -> pa.StructArray:
        if not hashes:
            hashes.append(WordHashes())
        words = [text.split() for text in texts]
        of_text, runs = _runs_of_texts(words, hashes[0]) if words else (np.empty(0, np.int64), np.empty((0, 3), np.int64))
        ends = np.searchsorted(of_text, np.arange(len(texts) + 1))
        left = list(words)
        for text in np.unique(of_text).tolist():
            kept = np.ones(len(words[text]), bool)
            for start, length, period in runs[ends[text] : ends[text + 1]].tolist():
                kept[start + period : start + length] = False
            left[text] = [words[text][k] for k in np.flatnonzero(kept).tolist()]
        columns = [pa.array(np.ascontiguousarray(runs[:, k])) for k in range(3)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, RUN.names))
        text = pa.array([b" ".join(w) for w in left], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([pa.array([len(w) for w in words], pa.int64()), lists, text], RESULT.names)

    return add_result(docs, text_column, RESULT, collapse)
