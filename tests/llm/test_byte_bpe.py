import base64
import os
import random

import tiktoken
import tokenizers

from crosstally.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _reference() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _texts(n: int) -> list[str]:
    """Random texts of the characters that token boundaries depend on."""
    rnd = random.Random(1)
    parts = ["'", "'s", "'re", "'ll", "s", "t", "ve", "S", " ", " ", "\n", "\t", "　", "a", "é", "1", "٣", "!", "-", "中", "😀", "\x1c", "\x85", "​"]
    return ["".join(rnd.choices(parts, k=rnd.randint(0, 25))) for _ in range(n)]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [*_texts(3000), None, "", "<|endoftext|> again", "word " * 3000, "x" * 5000, "again", "again"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, result string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs)).collect()
    reference = _reference()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r["row"]["doc_id"]] or ""
        ids, starts = r["result"]["ids"], r["result"]["starts"]
        assert ids == reference.encode_ordinary(text), text
        assert bytes(r["bytes"]) == text.encode() and r["row"]["result"] == "clash"
        if ids:
            assert starts[len(ids) // 2] == len(b"".join(map(reference.decode_single_token_bytes, ids[: len(ids) // 2])))
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(docs.limit(0))).count() == 0


def test_part_of_the_tokens_decodes_to_the_bytes_between(spark):
    text = "It's a naïve plan, isn't it?"
    encoded = byte_bpe.encode_texts(spark.createDataFrame([(text,)], "text string"))
    cut = encoded.selectExpr("row", "struct(slice(result.ids, 3, 5) as ids, slice(result.starts, 3, 5) as starts) as result")
    row = byte_bpe.decode_tokens(cut).first()
    assert bytes(row["bytes"]) == b"".join(map(_reference().decode_single_token_bytes, row["result"]["ids"]))
    assert bytes(row["bytes"]).decode() in text


def test_white_space_and_words_of_many_characters(spark):
    texts = [" " * 1_000_000, "ab" * 200_000, " \n" * 300_000 + "x"]
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(spark.createDataFrame([(t,) for t in texts], "text string"))).collect()
    for r in rows:
        assert r["result"]["ids"] == tokenizer.encode(r["row"]["text"], add_special_tokens=False).ids
        assert bytes(r["bytes"]).decode() == r["row"]["text"]


def test_long_slices_merge_like_short_ones(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as file:
        ranks = byte_bpe.Encoder(file.read()).ranks
    rnd = random.Random(2)
    pieces = ["".join(rnd.choices("aeinrst é", k=rnd.randint(1, 60))).encode() for _ in range(300)]
    short = [byte_bpe.merge_bytes(piece, ranks) for piece in pieces]
    monkeypatch.setattr(byte_bpe, "SHORT_BYTES", 0)
    assert [byte_bpe.merge_bytes(piece, ranks) for piece in pieces] == short


def test_many_slices_are_forgotten_in_time(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS), "rb") as file:
        encoder = byte_bpe.Encoder(file.read())
    reference = _reference()
    for text in _texts(200):
        assert encoder.encode([text])[0].tolist() == reference.encode_ordinary(text)
    assert len(encoder) < 100
