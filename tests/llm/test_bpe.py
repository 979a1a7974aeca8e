import hashlib
import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankfold.llm import bpe

TEXTS = [
    None, "", "  ", "aaaa aaaaa " + "a" * 3000, "a<|endoftext|>B <|ENDOFTEXT|> <|startoftext|><|endoftext|>", "x\x1fy\x85z　q​   ",
    "!!!!!!!!!!!!!?????...", "İstanbul ΑΣΣ é ́", "it's they're 1234 I'LL'D don''t", "中文 \U0001f389\U0001f389 \x00a",
    "The thorough thought, though. Through THE Äpfel naïve × ÷ ß ÿ", "a b\nc\td\x0be\x0cf\r\ng" * 50,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_match_the_tokenizers_library(spark, path):
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "n int, text string")
    file = bpe.shared_file(spark, path)
    rows = docs.withColumn("ids", bpe.encode(F.col("text"), file)).withColumn("back", bpe.decode(F.col("ids"), file))
    rows = rows.withColumn("tokens", bpe.round_trip(F.col("text"), file)).orderBy("n").collect()
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.back == library.decode(ids, skip_special_tokens=False)
        assert row.tokens == (row.ids, row.back)


def test_small_word_store_gives_the_same_ids(path, monkeypatch):
    import pyarrow as pa

    encoder = bpe.TrieEncoder(path)
    full = encoder.encode(pa.array(TEXTS)).to_pylist()
    monkeypatch.setattr(bpe, "MAX_WORDS", 3)
    assert [r for t in TEXTS for r in encoder.encode(pa.array([t], pa.string())).to_pylist()] == full
    assert [len(p) for p in bpe.by_size(pa.array(TEXTS), 40)] != [len(TEXTS)]


def test_words_in_use_stay_when_the_store_is_full(path, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(bpe, "MAX_WORDS", 4)
    encoder = bpe.TrieEncoder(path)
    encoder.encode(pa.array(["one two three"]))
    for text in ("one four five six seven", "two eight nine one ten", "one two three four five six seven eight"):
        library = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).to_pylist() == [library]


def test_digests(spark, path):
    from rankfold.llm.jobs import digest_tokens

    row = digest_tokens(spark.createDataFrame([(1, None)], "doc_id long, text string"), path).first()
    assert row == (1, 0, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())
