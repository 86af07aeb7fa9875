"""Language identification in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from crosstally.llm.language_id import ContextModel, _context_counts


def _peak_mb(function) -> float:
    tracemalloc.start()
    try:
        function()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_memory_stays_small_for_large_batches():
    # made-up text: random letters
    letters = np.random.default_rng(1).choice(np.frombuffer(b"abcdefgh ", np.uint8), 6_000_000).tobytes()
    texts = [letters[k : k + 2000] for k in range(0, len(letters), 2000)]
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", "bb"] * (len(texts) // 2)), pa.array([t.decode() for t in texts])], ["lang", "text"])
    counts: dict[tuple[str, int], int] = {}

    def count():
        for part in _context_counts([batch]):
            for name, code, n in zip(*(column.to_pylist() for column in part.columns), strict=True):
                counts[name, code] = counts.get((name, code), 0) + n

    assert _peak_mb(count) < 40
    assert sum(counts.values()) == len(letters)
    names, codes = zip(*counts, strict=True)
    model = ContextModel.build(["aa", "bb"], np.array([n == "bb" for n in names], np.int64), np.array(codes), np.array(list(counts.values())))
    assert _peak_mb(lambda: model.code_lengths(texts[:500])) < 15
