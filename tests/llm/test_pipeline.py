"""All stages over a small corpus made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from crosstally.llm import decontamination, language_id, line_dedup, shingle_join


def _corpus():
    rnd = random.Random(1)
    word = lambda: "".join(rnd.choices("aeioulmnrst", k=rnd.randint(3, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    item, line = text(20), text(15)
    docs = {k: f"{text(300)}\n{text(30)}" for k in range(40)}
    docs[40] = docs[0] + " more"  # a near copy
    docs[41] = f"{text(20)} {item}"  # mostly a test item
    docs[42] = f"{text(400)} {item} {text(400)}"  # holds one
    docs[43], docs[44] = f"{line}\n{text(50)}", f"{text(50)}\n{line}"
    return [*docs.items(), (45, None), (46, ""), (47, "12 !?"), (None, text(60)), (3, docs[3])], item, line


def _frame(spark, docs, lang="xx"):
    rows = [(k, t, lang, "s", len(t or ""), 7, 8) for k, t in docs]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, lines_removed int, row_of_group int")


def test_all_clean_documents_reach_the_sequences_once(spark, tmp_path):
    docs, item, _ = _corpus()
    _frame(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {*range(40), 42, 43, 44, None}  # without copies, the test item and texts without letters
    assert len({(p.doc_id, p.piece) for p in pieces}) == len(pieces)


def test_stages_keep_columns_and_unlabelled_documents(spark):
    docs, item, line = _corpus()
    frame = _frame(spark, docs, None)
    assert language_id.without_unknown_languages(frame).count() == len(docs)
    fresh = line_dedup.drop_repeated_lines(frame)
    texts = {r.doc_id: r for r in fresh.collect()}
    assert line in texts[43].text and line not in texts[44].text and texts[44].n_chars == len(texts[44].text)
    single = shingle_join.one_of_each_group(frame)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    clean = decontamination.without_contaminated(frame, items)
    for stage in (fresh, single, clean):
        assert stage.columns == frame.columns and {(r.lines_removed, r.row_of_group) for r in stage.collect()} == {(7, 8)}
    left = {r.doc_id: r for r in clean.collect()}
    whole = dict(docs)[42]
    assert left[42].text == whole.replace(item, "") and left[42].n_chars == len(whole) - len(item) and 41 not in left
    assert left[0].text == docs[0][1] and left[45].text is None
