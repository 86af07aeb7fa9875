"""Lines that are compared before groups of alike ones are known."""

import random

from crosstally.llm import line_dedup


def test_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    # made-up lines: copies of one, each with other words in some places
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6))
    words = [word() for _ in range(30)]
    copies = [[word() if rng.random() < 0.09 else w for w in words] for _ in range(400)]
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(copies)], "doc_id long, text string")
    compared, alike = [], line_dedup._alike

    def counted(pairs, texts):
        compared.append(pairs.count())
        return alike(pairs, texts)

    monkeypatch.setattr(line_dedup, "_alike", counted)
    found = {r["id"] for r in line_dedup.repeated_lines(docs).collect()}
    assert len(found) > 390 and 0 not in found
    assert sum(compared) < 20 * len(copies), compared
