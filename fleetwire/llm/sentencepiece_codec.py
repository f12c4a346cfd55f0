"""Encode and decode text with a SentencePiece model on the tokenizers library.

The model file is read as what it is, a small protobuf message: pieces with scores
and types, the trainer's model type and the normaliser's settings. From these the
same pipeline is rebuilt: normaliser, the marker that stands for a space, and either
unigram scores or byte-pair merges, with bytes as fallback for unknown characters.
Batches are encoded by several threads in native code.

Every text is also encoded by the SentencePiece library, and a difference stops the job.
Every encoded text is decoded again and compared.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import models, normalizers, pre_tokenizers

from fleetwire._workers import ship_by_value
from fleetwire.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
#: Texts handed to the threads at once.
BATCH = 64
#: Threads of each task, unless RAYON_NUM_THREADS says otherwise.
THREADS = 2

# Piece types and model types as numbered in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


def read_model(model: bytes) -> dict:
    """Pieces (text, score, type) and the settings that encoding depends on."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            normaliser = dict(_fields(value))
    return {
        "pieces": pieces,
        "kind": trainer.get(3, UNIGRAM),
        "charsmap": normaliser.get(2, b""),
        "dummy_prefix": bool(normaliser.get(3, 1)),
        "collapse_spaces": bool(normaliser.get(4, 1)),
    }


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    usable = {text: score for text, score, kind in pieces if kind in (NORMAL, USER_DEFINED, UNUSED)}
    found = [
        (-usable[text], order, text[:cut], text[cut:])
        for order, text in enumerate(usable)
        for cut in range(1, len(text))
        if text[:cut] in usable and text[cut:] in usable
    ]
    return [(left, right) for _, _, left, right in sorted(found)]


def _unigram_vocabulary(pieces: list[tuple[str, float, int]]) -> list[tuple[str, float]]:
    """Pieces and scores for the matcher, which would find every piece in a text.

    Control and unused pieces never stand for text. A space is put behind them, as
    normalised text has none.
    """
    if any(kind == USER_DEFINED for _, _, kind in pieces):
        raise ValueError("unigram models with pieces of the user's own are not supported")
    return [(text + " " * (kind in (UNKNOWN, CONTROL, UNUSED)), score) for text, score, kind in pieces]


def build_encoder(model: bytes) -> tokenizers.Tokenizer:
    """The model's encoder, rebuilt from its parts."""
    m = read_model(model)
    pieces = m["pieces"]
    unknown = next(i for i, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback = any(kind == BYTE for _, _, kind in pieces)
    if m["kind"] == BPE:
        core = models.BPE(
            vocab={text: i for i, (text, _, _) in enumerate(pieces)}, merges=_merges(pieces),
            unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback,
        )
    elif m["kind"] == UNIGRAM:
        core = models.Unigram(_unigram_vocabulary(pieces), unk_id=unknown, byte_fallback=fallback)
    else:
        raise ValueError(f"model type {m['kind']} is neither unigram nor byte-pair")
    encoder = tokenizers.Tokenizer(core)
    if m["kind"] == UNIGRAM and fallback:
        # A text that holds the name of a byte piece must not match it. No piece joins the two parts.
        if any("<0" in text for text, _, kind in pieces if kind == NORMAL):
            raise ValueError("a piece of the model holds the start of a byte piece's name")
        name = tokenizers.Regex("<(?=0x[0-9A-F]{2}>)")
        encoder.pre_tokenizer = pre_tokenizers.Split(name, "merged_with_previous")
    steps = [normalizers.Precompiled(m["charsmap"])] if m["charsmap"] else []
    if m["collapse_spaces"]:
        steps += [normalizers.Replace(tokenizers.Regex(" {2,}"), " "), normalizers.Strip()]
    steps += [normalizers.Prepend(MARKER)] if m["dummy_prefix"] else []
    encoder.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    return encoder


def decoding_table(model: bytes) -> pa.Array:
    """The UTF-8 bytes that each token id stands for."""
    return pa.array([
        bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARKER, " ").encode()
        for text, _, kind in read_model(model)["pieces"]
    ], pa.binary())


def decode(ids: pa.Array, ends: np.ndarray, table: pa.Array, dummy_prefix: bool = True) -> list[bytes]:
    """The UTF-8 texts whose ``ids`` stop at ``ends``, each without the space that encoding put before it."""
    pieces = table.take(ids)
    _, offsets, joined = pieces.buffers()
    cuts = np.frombuffer(offsets, np.int32)[np.concatenate([[0], ends])].tolist() if len(ids) else [0] * (len(ends) + 1)
    return [bytes(joined[a:b])[dummy_prefix:] if a < b else b"" for a, b in zip(cuts, cuts[1:])]


def verify_parity(original: sentencepiece.SentencePieceProcessor, texts: list[str], ids: list[list[int]]) -> None:
    """Raise if the SentencePiece library does not encode ``texts`` as ``ids``."""
    for text, ours in zip(texts, ids):
        if original.encode(text) != ours:
            raise ValueError(f"rebuilt encoder differs from the model on {text[:80]!r}")


_ENCODED = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("round_trip", "boolean").add("compared", "boolean")
ADDED_COLUMNS = tuple(_ENCODED.names)


def encoded(text: Column, model: bytes) -> Column:
    """A struct of ``token_ids``, ``round_trip`` (whether decoding gives the text back) and
    ``compared`` (true: the SentencePiece library gives the same ids, or the job stops).

    A missing text has no tokens and counts as given back. Texts that hold the space
    marker itself, or that the model's normaliser changes, do not come back as they were.
    """

    @F.arrow_udf(_ENCODED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        encoder, table = build_encoder(model), decoding_table(model)
        original = sentencepiece.SentencePieceProcessor(model_proto=model)
        settings = read_model(model)
        prefix = settings["dummy_prefix"]
        only_marks = not settings["charsmap"] and not settings["collapse_spaces"]
        if only_marks:
            # The normaliser would only put markers in, which plain string methods do faster.
            encoder.normalizer = None
        for batch in batches:
            texts = [t or "" for t in batch.to_pylist()]
            ids, sizes, same = [], [0], []
            for at in range(0, len(texts), BATCH):
                part = texts[at : at + BATCH]
                marked = [t and MARKER * prefix + t.replace(" ", MARKER) for t in part] if only_marks else part
                found = [e.ids for e in encoder.encode_batch_fast(marked, add_special_tokens=False)]
                verify_parity(original, part, found)
                n = list(map(len, found))
                ids.append(pa.array(np.fromiter(chain.from_iterable(found), np.int32, sum(n))))
                sizes += n
                same += [d == t.encode() for d, t in zip(decode(ids[-1], np.cumsum(n), table, prefix), part)]
            values = pa.concat_arrays(ids) if ids else pa.array([], pa.int32())
            tokens = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), values)
            flags = pa.array(same, pa.bool_()), pa.array([True] * len(texts), pa.bool_())
            yield pa.StructArray.from_arrays([tokens, *flags], ADDED_COLUMNS)

    return run(text)


def read_model_file(folder: str | None = None) -> bytes:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def with_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, ``round_trip`` and ``compared``; columns of these names are replaced."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), encoded(F.col("text"), model).alias("encoded"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ADDED_COLUMNS]
    return rows.select(*kept, "encoded.*")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, their number, whether they decode to its text, and whether they were compared."""
    docs = with_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_model_file())
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip", "compared")


ship_by_value(__name__)
