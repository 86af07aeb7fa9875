"""Each corpus operator against a plain version, on small made-up rows with nulls, empty texts, ties and repeats."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crosstally.llm import (
    decontamination, language_id, line_dedup, nearest_vectors, packing, quality, repeated_passages, shingle_join, url_rules,
)
from tests.llm import brute

DOCS = "doc_id long, text string"


def _texts(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Random texts over few words, near copies of one, passages that repeat, and odd ones."""
    rnd = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)] + ["the", "of", "É", "Ab"]
    words = lambda k: rnd.choices(vocabulary, k=k)
    base, shared = words(120), words(30)
    docs = []
    for k in range(n):
        if k % 3 == 0:
            text = list(base)
            for _ in range(rnd.randint(0, 3)):
                text[rnd.randrange(len(text))] = rnd.choice(vocabulary)
        else:
            text = words(rnd.randint(0, 90))
            if k % 3 == 1:
                text[rnd.randint(0, len(text)) : 0] = shared
        docs.append((k, rnd.choice([" ", "\n", ", "]).join(text)))
    return [*docs, (n, None), (n + 1, ""), (n + 2, "same " * 70), (n + 3, docs[0][1]), (n + 4, "\t \n")]


def test_hits_of_test_items_match_the_plain_search(spark):
    docs = _texts(1)
    words = [brute.alnum_words(t) for _, t in docs]
    items = [(1, " ".join(words[1][3:40])), (2, "w1 The"), (3, None), (4, "--"), (5, " ".join(words[0][:13])), (5, " ".join(words[0][:13])), (None, "w2 w3")]
    rows = spark.createDataFrame([(i, t, 9) for i, t in docs], "doc_id long, text string, result int")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    expected = brute.benchmark_hits(docs, [i for i in items if i[0] is not None])
    for most in (1_000_000, 20):  # one automaton, and one for every item or two
        found = decontamination.match_benchmark(rows, items_df, automaton_words=most).collect()
        got = {r["row"]["doc_id"]: (r["result"]["n_words"], sum(s["end"] - s["start"] for s in r["result"]["spans"]), r["result"]["items"]) for r in found}
        assert got == expected and {r["row"]["result"] for r in found} == {9}
    kept = decontamination.without_contaminated(rows, items_df)
    again = decontamination.match_benchmark(kept, items_df).collect()
    assert all(not r["result"]["spans"] for r in again if expected[r["row"]["doc_id"]][1] < 20)  # what is left may meet anew
    assert {r.doc_id for r in kept.collect()} == {d for d, (n, hit, _) in expected.items() if not (hit and 20 * hit >= n)}
    assert decontamination.without_contaminated(rows, items_df.limit(0)).count() == len(docs)


def test_highest_products_are_exact_with_ties_and_hot_vectors(spark):
    rnd = np.random.default_rng(3)
    vectors = [list(map(float, v)) for v in rnd.normal(size=(150, 6))] + [[0.5] * 6] * 80 + [None, [], [1.0, None], [math.nan] * 6, [math.inf] * 6, [2.0]]
    rows = nearest_vectors.whole_vectors(spark.createDataFrame(list(enumerate(vectors)), "k long, v array<double>"), "k", "v", 64)
    found = nearest_vectors.highest_products(rows, F.col("id") % 20 == 0, neighbours=15).collect()
    whole = {k: np.floor(64 * np.array(v + [0.0] * (6 - len(v)))) for k, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)}
    expected = set()
    for q in (k for k in whole if k % 20 == 0):
        best = sorted((-int(whole[q] @ v), k) for k, v in whole.items() if k != q)[:15]
        expected |= {(q, n, k, -score) for n, (score, k) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert nearest_vectors.highest_products(rows.limit(0), F.lit(True)).count() == 0


def test_language_of_held_out_texts(spark):
    rnd = random.Random(4)
    letters = {"aa": "abcde fgh", "bb": "efghi jkl", "cc": "éèüxyz "}
    text = lambda lang: "".join(rnd.choices(letters[lang], k=rnd.randint(60, 300)))
    docs = [(k, text(lang), lang) for k, lang in enumerate(rnd.choices(list(letters), k=240))]
    frame = spark.createDataFrame([*docs[:200], (900, None, "aa"), (901, "abc", None)], "doc_id long, text string, lang string")
    model = language_id.train(frame)
    for texts in (b"abcde" * 9, "éxyz".encode()):  # what follows any context has probability one in all
        first = model.code_lengths([texts + bytes([b]) for b in range(256)]) - model.code_lengths([texts])
        assert np.allclose(np.exp2(-first).sum(0), 1, atol=1e-3)
    odd = [(1, None, None), (2, "", None), (3, "12 !?", None)]
    found = language_id.identify_languages(spark.createDataFrame([*docs[200:], *odd], frame.schema), model).collect()
    right = [r["row"]["lang"] == r["result"]["lang"] for r in found if r["row"]["lang"]]
    assert sum(right) >= 0.97 * len(right)
    assert [(r["result"]["lang"], r["result"]["score"]) for r in found if not r["row"]["lang"]] == [("und", 0.0)] * 3
    none = language_id.identify_languages(frame, language_id.train(frame.limit(0))).select("result.lang").distinct().collect()
    assert [r.lang for r in none] == ["und"]


def test_packed_pieces_rebuild_every_document(spark):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = [*_texts(5), (99, "It's <|endoftext|>  \u3000 naïve\r\n" * 300), (99, "again"), (100, "a" + " " * 1_000_000 + "\n b")]
    rows = packing.pack_documents(spark.createDataFrame(docs, DOCS)).collect()
    expected = Counter()
    for name, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        ends = range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)
        expected.update((name, k, max(0, e - 1024), e - max(0, e - 1024), zlib.crc32(ids[max(0, e - 1024) : e])) for k, e in enumerate(ends))
    assert Counter(tuple(r)[:5] for r in rows) == expected
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *(o + n for o, n in sorted(pieces))]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024


def test_lower_bound_holds_and_partitions_exchange(spark):
    assert packing.fewest_sequences(np.array([600] * 5), 1024) == 5
    assert packing.fewest_sequences(np.array([342] * 6), 1024) == 3
    rnd = random.Random(6)
    lengths = [rnd.randint(1, 99) for _ in range(400)]
    frame = spark.createDataFrame(list(enumerate(lengths)), "name long, length long")
    packed = packing.pack_pieces(frame, 100, partition_pieces=60).collect()
    assert Counter((r.name, r.length) for r in packed) == Counter(enumerate(lengths))
    used = len({r.sequence_id for r in packed})
    assert packing.fewest_sequences(np.array(lengths), 100) <= used <= packing.fewest_sequences(np.array(lengths), 100) * 1.1
    assert packing.pack_pieces(frame.limit(0), 100).count() == 0


@pytest.mark.parametrize("bucket_sets", [4096, 12])
def test_near_copies_match_all_pairs(spark, bucket_sets):
    docs = _texts(7, 90)
    found = shingle_join.near_copies(spark.createDataFrame(docs, DOCS), bucket_sets=bucket_sets).collect()
    assert {r.id: (r.class_id, r.copies, r.links) for r in found} == brute.near_copies(docs)
    assert shingle_join.near_copies(spark.createDataFrame([], DOCS)).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(30))
    docs = [(1, text("a")), (1, text("a")), (2, text("a")), (None, text("a")), (None, text("b")), (None, text("c")), (None, text("c")), (3, text("d")), (3, text("e")), (None, None)]
    kept = shingle_join.one_of_each_group(spark.createDataFrame(docs, DOCS)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (3, text("e")), (None, None)])


@pytest.mark.parametrize("shard_passages", [60_000, 7])
def test_repeated_passages_match_the_plain_search(spark, monkeypatch, shard_passages):
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", shard_passages)
    docs = _texts(9)
    found = repeated_passages.without_repeated_passages(spark.createDataFrame(docs, DOCS)).withColumn("digest", F.sha2("text", 256))
    assert {r.id: (r.n_words, r.n_removed, r.digest) for r in found.collect()} == brute.without_repeats(docs)
    assert repeated_passages.without_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_quality_learns_from_heuristics_alone(spark):
    rnd = random.Random(10)
    word = lambda: "".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 9)))
    good = lambda: " ".join(f"{word()}." if k % 9 == 8 else word() for k in range(rnd.randint(40, 90)))
    bad = lambda: rnd.choice([f"{word()} " * 60, " ".join(f"{word().upper()}!!" for _ in range(60)), " ".join(f"{word()}*** |" for _ in range(60))])
    docs = [(k, good() if k % 4 else bad()) for k in range(400)] + [(400, None), (401, " \n")]
    frame = spark.createDataFrame(docs, DOCS)
    scored = {r["row"]["doc_id"]: r["result"]["quality"] for r in quality.score_quality(frame, quality.train(frame.where("doc_id < 300"))).collect()}
    right = [(scored[k] >= quality.GOOD) == bool(k % 4) for k in range(300, 400)]
    assert sum(right) >= 95 and scored[400] == scored[401] == 0
    assert quality.train(frame.limit(0)).score(np.array([1]), np.array([1.0])) == 0.5


def test_abusive_texts_are_not_kept(spark, tmp_path):
    rnd = random.Random(13)
    word = lambda: "".join(rnd.choices("aeioulmnrst", k=rnd.randint(2, 9)))
    good = lambda: " ".join(f"{word()}." if k % 9 == 8 else word() for k in range(60))
    # made up for the test
    abusive = ["you are a worthless clown", "What an IDIOT", "du Arschloch", "ENFOIRÉ", "just go die", "pathetic, stupid trash"]
    harmless = ["the trash is collected on monday", "a clown came to the party", "you can die of thirst there"]
    docs = [(k, f"{good()} {t}. {good()}") for k, t in enumerate(abusive + harmless)] + [(k, good()) for k in range(20, 90)]
    spark.createDataFrame([*docs, (90, "idiot. " + good() * 50)], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in quality.document_quality(spark, str(tmp_path)).where("keep").collect()}
    assert kept == {*range(len(abusive), len(docs) - 70), *range(20, 91)}


def test_url_rules_match_direct_comparison(spark):
    hosts = ["example.org", "a.example.org", "notexample.org", "EXAMPLE.org", "x.com", "com", "b.net", "org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12?x=/es/", "/en/2", "/fr/", "/de/x#y", "/de", "/shop/cart/", "?q=a://b/c"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/org/", "x://", "http://x.com/\n/de/"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    rows = {r["row"]["page_id"]: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark)).collect()}
    assert len(rows) == len(urls)
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(a, v) for v, a in url_rules.SITE_RULES if f".{host}".endswith("." + a.split("/")[0]) and path.startswith(a[a.index("/") :])]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "block" if "/cart/" in path else "allow"))
        assert (rows[k].host, rows[k].path, rows[k].rule, rows[k].verdict) == (host, path, rule, verdict), url
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark)).count() == 0


def test_first_of_alike_lines_stays(spark):
    rnd = random.Random(11)
    line = lambda: " ".join("".join(rnd.choices("abcdefghijklmnop", k=7)) for _ in range(30))
    fresh, shared = [line() for _ in range(40)], f"{line()} of one"
    near = shared.replace(" of one", " in 1,")  # short words don't count for fingerprints, so these agree
    docs = [(1, f"{fresh[0]}\n{shared}\n\n---"), (2, f"{shared.upper()} \n{fresh[1]}"), (3, f"{fresh[2]}\n{near}\n---\n{fresh[2]}"), (4, shared), (5, None), (6, "")]
    docs += [(10 + k, text) for k, text in enumerate(fresh[3:])]
    frame = spark.createDataFrame([(a, b, 0, "x") for a, b in docs], "doc_id long, text string, n_chars long, gone string")
    found = {r["row"]["doc_id"]: (r["row"]["text"], r["lines_removed"]) for r in line_dedup.without_repeated_lines(frame).collect()}
    assert found[1] == (docs[0][1], 0) and found[2] == (fresh[1], 1)
    assert found[3] == (f"{fresh[2]}\n---", 2) and found[4] == ("", 1) and found[5] == (None, 0) and found[6] == ("", 0)
    assert all(found[name] == (text, 0) for name, text in docs[6:])
    kept = line_dedup.drop_repeated_lines(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {4}
    assert line_dedup.without_repeated_lines(frame.limit(0)).count() == 0


def test_most_lines_with_one_word_changed_are_found(spark):
    rnd = random.Random(12)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=7))
    words = [word() for _ in range(60)]
    docs = [(0, " ".join(words))]
    for k in range(1, 81):
        changed = list(words)
        changed[rnd.randrange(60)] = word()
        docs.append((k, " ".join(changed)))
    removed = line_dedup.repeated_lines(spark.createDataFrame(docs, DOCS)).count()
    assert 0.8 * 80 <= removed <= 80


def test_lines_at_the_threshold_are_found(spark):
    rnd = random.Random(14)
    word = lambda: "".join(rnd.choices("abcdefghijklmnop", k=7))
    docs = []
    for k in range(300):  # a line of 10 to 30 words, and a copy with a fifth of them changed
        words = [word() for _ in range(rnd.randint(10, 30))]
        changed = list(words)
        for at in rnd.sample(range(len(words)), len(words) // 5):
            changed[at] = word()
        docs += [(2 * k, " ".join(words)), (2 * k + 1, " ".join(changed))]
    docs += [(1000 + 2 * k, letter) for k, letter in enumerate("abcdefghijklmnopqrstuvwxyz")]
    gone = {r.id for r in line_dedup.repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(gone) >= 0.88 * 300 and all(name % 2 for name in gone)


def test_alike_lines_are_linked_whatever_leads_their_band(spark):
    rnd = random.Random(15)
    docs = []
    for k in range(40):  # one long word in common, and short ones that tell the lines apart
        head = "".join(rnd.choices("abcdefghijklmnop", k=14))
        docs += [(3 * k, f"{head} 11 22 33 44 55"), (3 * k + 1, f"{head} 66 77 88 99 10"), (3 * k + 2, f"{head} 66 77 88 99 12")]
    gone = {r.id for r in line_dedup.repeated_lines(spark.createDataFrame(docs, DOCS)).collect()}
    assert gone == {3 * k + 2 for k in range(40)}
