"""Ids and decoded text equal those of the tokenizers library on whole texts."""

import os
import random

import pytest
import tokenizers
from pyspark.sql import functions as F

from fleetwire.llm import word_codec as codec
from tests.llm import corpus

# Made-up texts with what a word-wise encoder could get wrong.
ODD = [
    "", " ", "\n\t \r\n", "it's they'RE can'T ...'s 12345 x1y2", "<|endoftext|>", "a<|startoftext|>B<|endoftext|><|end",
    "日本語 🙂🙂 ñ é é ́x İstanbul ΣΑΣ", "qzxjvqwk" * 700, "\x00 \x1c.\x1c \x85a\x85  b c d", "ﬁ Å ǅ ẞ",
    "a‍b c﻿", "http://x.y/z?q=1&r=%20", "...!!!???" * 50, "x " * 3000, "각각 각",
]


@pytest.fixture(scope="module")
def tokenizer():
    return codec.read_tokenizer()


def test_same_as_the_library_on_whole_texts(tokenizer, spark, data_root):
    rng = random.Random(4)
    alphabet = "aé́'sT 1\n. ßΣ日<|🙂\x1c\x0b"
    mixed = ["".join(rng.choices(alphabet, k=rng.randint(1, 40))) for _ in range(3000)]
    real = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    rows = list(enumerate(ODD + mixed + real)) + corpus.documents()
    docs = corpus.frame(spark, rows).withColumns({"token_ids": F.lit(1), "row": F.lit(2), "Decoded": F.lit(3)})
    out = codec.with_word_tokens(docs, tokenizer)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "token_ids", "decoded"]
    found = out.withColumn("again", codec.decoded(F.col("token_ids"), tokenizer)).collect()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids, row.text
        assert row.decoded == row.again == library.decode(ids, skip_special_tokens=False)


def test_fragments_are_cut_where_no_token_joins_two_bytes(tokenizer):
    encoder = codec.WordEncoder(tokenizer)
    assert encoder.fragments("hello") == ["hello"]
    parts = encoder.fragments("qzxjvqwk" * 20)
    assert len(parts) > 20 and "".join(parts) == "qzxjvqwk" * 20
    for left, right in zip(parts, parts[1:]):
        assert not any(left[-1] + right[0] in token for token in encoder.library.get_vocab())


def test_known_words_are_given_up_and_found_again(tokenizer, spark, monkeypatch):
    monkeypatch.setattr(codec, "MAX_KNOWN_TOKENS", 3)
    monkeypatch.setattr(codec, "BATCH", 2)
    docs = corpus.frame(spark, [(i, f"word{i % 7} again") for i in range(40)], partitions=1)
    library = tokenizers.Tokenizer.from_str(tokenizer)
    for row in codec.with_word_tokens(docs, tokenizer).collect():
        assert row.token_ids == library.encode(row.text, add_special_tokens=False).ids


def test_empty_table(tokenizer, spark):
    assert codec.with_word_tokens(corpus.frame(spark, []), tokenizer).count() == 0


def test_vocabularies_with_spaces_inside_tokens_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        with pytest.raises(ValueError, match="white space"):
            codec.WordEncoder(file.read())
