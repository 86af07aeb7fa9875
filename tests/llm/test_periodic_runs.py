import random

import pytest

from crosstally.llm import periodic_runs


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs, by comparing every word with the one each period before it."""
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        begin = 0
        while begin + q < n:
            end = begin
            while end + q < n and words[end] == words[end + q]:
                end += 1
            whole = words[begin : end + q]
            smallest = not any(whole[p:] == whole[:-p] for p in range(1, q))
            if len(whole) >= max(6, 4 * q) and smallest:
                out.append((begin, len(whole), q))
            begin = end + 1
    return sorted(out)


def _text(rnd: random.Random) -> list[str]:
    words: list[str] = []
    while len(words) < rnd.randint(0, 150):
        period = rnd.choices("abcd", k=rnd.randint(1, 17))
        words += rnd.choices("abc", k=rnd.randint(1, 9)) if rnd.random() < 0.5 else (period * 9)[: rnd.randint(1, 9 * len(period))]
    return words


@pytest.mark.parametrize("piece_words", [500_000, 64, 7])
def test_runs_match_the_plain_search(spark, monkeypatch, piece_words):
    monkeypatch.setattr(periodic_runs, "PIECE_WORDS", piece_words)
    rnd = random.Random(piece_words)
    texts = [" ".join(_text(rnd)) for _ in range(150)] + [None, "", " \t", "a " * 3000, "a " * 3000, "x\x85y " * 8, "é　 " * 6]
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id long, text string, result int")
    rows = periodic_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = [w.decode() for w in (texts[r["row"]["doc_id"]] or "").encode().split()]
        runs = _plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(x) for x in r["result"]["runs"]] == runs
        assert r["result"]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone) and r["result"]["n_words"] == len(words)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_periods_in_a_long_text(spark):
    rnd = random.Random(3)
    period = [str(rnd.randrange(10**6)) for _ in range(9_001)]
    text = " ".join(["start", *period * 5, "end"])
    row = periodic_runs.collapse_runs(spark.createDataFrame([(text,)], "text string")).first()
    assert [tuple(r) for r in row["result"]["runs"]] == [(1, 45_005, 9_001)]
    assert row["result"]["text"] == " ".join(["start", *period, "end"])
