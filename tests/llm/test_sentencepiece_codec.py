
import struct

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from fleetwire.llm import sentencepiece_codec as codec
from tests.llm import corpus

ODD = ["", " ", "  two  spaces ", "\n\ttabs\r\n", "<s> </s> <unk> <0x41>", "日本語 🙂 ñ é", "a" * 5000, "x▁y", "\x00", "abab aab " * 50]


@pytest.fixture(scope="module")
def model():
    return codec.read_model_file()


def check_parity(model, texts):
    found = codec.build_encoder(model).encode_batch(texts, add_special_tokens=False)
    codec.verify_parity(sentencepiece.SentencePieceProcessor(model_proto=model), texts, [e.ids for e in found])


def unigram_model():
    """A small made-up unigram model with control, unused and byte pieces."""
    def field(number, value):
        return bytes([number * 8 + 2, len(value)]) + value

    def piece(text, score, kind):
        return field(1, field(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([24, kind]))

    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)), ("spaces", -1, 5)]
    words = ["▁", "▁two", "▁t", "ab", "aba", "▁ab", "space", "es", "a", "b", "s", "p", "c", "e", "t", "w", "o", "<", ">", "0", "x", "4", "1", "/"]
    pieces += [(w, -2 - i * 0.37, 1) for i, w in enumerate(words)]
    trainer = bytes([24, 1, 0x98, 2, 1])  # model type unigram, byte fallback on
    return b"".join(piece(*p) for p in pieces) + field(2, trainer) + field(3, bytes([24, 1, 32, 0, 40, 1]))


def test_unigram_model_gives_the_same_ids():
    check_parity(unigram_model(), ODD + ["two spaces", "abaabab <s><0x41></s>", "<0x4>", "<unk>"])


def test_same_ids_as_the_sentencepiece_library(model, spark, data_root):
    texts = [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    texts += ODD + [t for _, t in corpus.documents() if t]
    check_parity(model, texts)


def test_every_row_is_encoded_and_comes_back(model, spark):
    rows = corpus.documents() + [(900 + i, t) for i, t in enumerate(ODD)]
    docs = corpus.frame(spark, rows).withColumns({"token_ids": F.lit(1), "row": F.lit(2), "encoded": F.lit(3)})
    out = codec.with_tokens(docs, model)
    assert out.columns == [c for c in docs.columns if c != "token_ids"] + ["token_ids", "round_trip", "compared"]
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = out.collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.token_ids == original.encode(r.text or "")
        assert r.round_trip == ("▁" not in (r.text or ""))
        assert r.compared


def test_many_texts_are_decoded_at_once(model):
    texts = ["", "two  words", "", "日本語 🙂", "x", ""]
    ids = [sentencepiece.SentencePieceProcessor(model_proto=model).encode(t) for t in texts]
    ends, table = np.cumsum([len(i) for i in ids]), codec.decoding_table(model)
    assert codec.decode(pa.array(sum(ids, []), pa.int32()), ends, table) == [t.encode() for t in texts]
    assert codec.decode(pa.array([], pa.int32()), np.array([0, 0]), table) == [b"", b""]


def test_empty_table(model, spark):
    assert codec.with_tokens(corpus.frame(spark, []), model).count() == 0


def test_other_model_types_are_refused():
    # A made-up message: one unknown piece and trainer type 3 (word).
    with pytest.raises(ValueError, match="neither"):
        codec.build_encoder(b"\x0a\x07\x0a\x03unk\x18\x02" + b"\x12\x02\x18\x03")
