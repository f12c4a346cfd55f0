"""Encode and decode text with a byte-pair vocabulary whose tokens never cross white space.

Two neighbouring bytes that stand side by side inside no token can never be merged, so
every such place is a certain cut. White space always is one: a text falls into words,
and a word falls into fragments at the cuts within it. Fragments are merged on their
own, and their ids are put together in order. The ids are those of the tokenizers
library on the whole text, while a word costs its merges once for many uses.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import models

from fleetwire._workers import ship_by_value
from fleetwire.sources.tables import read_table

MODEL_FILE = "word_bpe_49k.json"
#: Texts whose words are held in memory at once.
BATCH = 256
#: Tokens of known words that a task keeps; beyond that it starts to collect anew.
MAX_KNOWN_TOKENS = 500_000
_PRINTABLE = "".join(map(chr, range(33, 127)))
_ENCODED = T.StructType().add("token_ids", T.ArrayType(T.IntegerType())).add("decoded", "string")
# Byte-level vocabularies write the bytes up to 32 as the characters from 256 on.
_WHITE_SPACE = {chr(256 + byte) for byte in b" \t\n\x0b\x0c\r"}


class WordEncoder:
    """Ids of single words, merged fragment by fragment."""

    def __init__(self, tokenizer: str):
        settings = json.loads(tokenizer)
        vocabulary, suffix = settings["model"]["vocab"], settings["model"]["end_of_word_suffix"] or ""
        inside = (token.removesuffix(suffix) for token in vocabulary)
        self.joined = {a + b for token in inside for a, b in pairwise(token)}
        if not suffix or settings["decoder"] or any(_WHITE_SPACE & set(pair) for pair in self.joined):
            raise ValueError("the vocabulary must mark word ends, hold no white space and need no decoder")
        merges = [tuple(merge) for merge in settings["model"]["merges"]]
        self.word_end = models.BPE(vocabulary, merges, end_of_word_suffix=suffix)
        self.word_start = models.BPE(vocabulary, merges)
        self.library = tokenizers.Tokenizer.from_str(tokenizer)
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        # For printable ASCII the normaliser works character by character, and the pattern
        # that cuts words into pieces means the same to any regex library.
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.ascii_pieces = regex.compile(rf"\n|{split['pattern']['Regex']}")
        self.ascii_plain = str.maketrans(_PRINTABLE, self.library.normalizer.normalize_str(_PRINTABLE))

    def fragments(self, piece: str) -> list[str]:
        """``piece`` (one character a byte) cut wherever no token can lie across."""
        cuts = [i for i, pair in enumerate(map(add, piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[start:end] for start, end in pairwise([0, *cuts, len(piece)])]

    def piece_ids(self, piece: str) -> list[int]:
        *first, last = self.fragments(piece)
        ids = [token.id for fragment in first for token in self.word_start.tokenize(fragment)]
        return ids + [token.id for token in self.word_end.tokenize(last)]

    def pieces(self, word: str) -> list[str]:
        """What the vocabulary's rules make of a text without special tokens."""
        plain = self.library.normalizer.normalize_str(word)
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]


class _Pieces(dict):
    """Ids of the pieces met so far."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder

    def __missing__(self, piece: str) -> list[int]:
        self[piece] = ids = self.encoder.piece_ids(piece)
        return ids


class _KnownWords(dict):
    """Numbers of the words met so far; word ``n`` has the tokens ``ids[ends[n]:ends[n + 1]]``."""

    def __init__(self, encoder: WordEncoder):
        self.encoder, self.piece_ids = encoder, _Pieces(encoder)
        self.ids, self.ends = array("i"), array("q", [0])

    def learn(self, words: set[bytes]) -> None:
        plain, others = [], []
        for word in words:
            text = word.decode(errors="replace")
            is_plain = text.isascii() and text.isprintable() and not self.encoder.special_pattern.search(text)
            (plain if is_plain else others).append((word, text))
        lines = "".join(f"{text}\n" for _, text in plain).translate(self.encoder.ascii_plain)
        for piece in self.encoder.ascii_pieces.findall(lines):
            if piece == "\n":
                self.ends.append(len(self.ids))
            else:
                self.ids.extend(self.piece_ids[piece])
        for _, text in others:
            for part in self.encoder.special_pattern.split(text):
                if part in self.encoder.special:
                    self.ids.append(self.encoder.special[part])
                else:
                    for piece in self.encoder.pieces(part):
                        self.ids.extend(self.piece_ids[piece])
            self.ends.append(len(self.ids))
        self.update(zip((word for word, _ in plain + others), range(len(self), len(self.ends))))

    def encode(self, texts: list[bytes | None]) -> pa.ListArray:
        words = [text.split() if text else () for text in texts]
        self.learn(set(chain.from_iterable(words)) - self.keys())
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64)
        ids, ends = np.frombuffer(self.ids, np.int32), np.frombuffer(self.ends, np.int64)
        lengths = np.diff(ends)[numbers]
        done = np.concatenate([[0], np.cumsum(lengths)])
        tokens = ids[np.repeat(ends[numbers] - done[:-1], lengths) + np.arange(done[-1])]
        text_ends = done[np.cumsum([0, *map(len, words)])]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), pa.array(tokens, pa.int32()))


def _token_strings(tokenizer: str) -> pa.Array:
    library = tokenizers.Tokenizer.from_str(tokenizer)
    return pa.array([library.id_to_token(i) for i in range(library.get_vocab_size())])


def _decode(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    ends = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), " ")


def encoded(text: Column, tokenizer: str) -> Column:
    """A struct of ``token_ids`` and ``decoded``, the text that these ids stand for.

    A missing text has no ids. ``tokenizer`` is the content of the vocabulary's file.
    """

    @F.arrow_udf(_ENCODED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, tokens = _KnownWords(WordEncoder(tokenizer)), _token_strings(tokenizer)
        for batch in batches:
            ids, texts = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
            for start in range(0, len(batch), BATCH):
                ids.append(known.encode(batch[start : start + BATCH].cast(pa.binary()).to_pylist()))
                texts.append(_decode(ids[-1], tokens))
                if len(known.ids) > MAX_KNOWN_TOKENS:
                    known = _KnownWords(known.encoder)
            yield pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.concat_arrays(texts)], ["token_ids", "decoded"])

    return run(text)


def decoded(token_ids: Column, tokenizer: str) -> Column:
    """The tokens of ``token_ids`` with a space between each two, special ones included."""

    @F.arrow_udf(T.StringType())
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _token_strings(tokenizer)
        for batch in batches:
            yield _decode(batch, tokens)

    return run(token_ids)


def read_tokenizer(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as file:
        return file.read()


def with_word_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``; columns of these names are replaced."""
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("token_ids", "decoded")]
    rows = docs.select(F.struct(*docs.columns).alias("row"), encoded(F.col("text"), tokenizer).alias("encoded"))
    return rows.select(*kept, "encoded.*")


def word_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of their decoded text."""
    docs = with_word_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_tokenizer())
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


ship_by_value(__name__)
