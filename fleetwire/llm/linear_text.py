"""Linear text models over hashed word and character n-grams.

A text's features are the shares of its n-grams that fall into each hash slot, so
a linear score is the mean weight of its n-grams: scoring needs one lookup per
n-gram and no feature vector, and a long text weighs no more than a short one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm.rows import stored

#: Hash slots for character n-grams and, after them, for word n-grams.
CHAR_SLOTS = 2048
WORD_SLOTS = 2048
#: Shape features that follow the slots, see ``shape``.
N_SHAPE = 4

#: Thousands of slots share what one shape feature says, so each starts smaller.
NGRAM_SCALE = 0.1

_MIX = np.uint32(2654435761)


def _slot(hashes: np.ndarray, slots: int) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint32(15)) % np.uint32(slots)


def words_of(text: str) -> list[bytes]:
    """Words are runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    return text.encode().split()


def char_slots(text: str) -> np.ndarray:
    """Slots of all runs of two and three UTF-8 bytes."""
    b = np.frombuffer(text.encode(), dtype=np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(257) + b[1:]
    triples = pairs[:-1] * np.uint32(65599) + b[2:] + np.uint32(7)
    return _slot(np.concatenate([pairs, triples]), CHAR_SLOTS)


def word_slots(words: list[bytes]) -> np.ndarray:
    """Slots of all words and word pairs."""
    h = np.fromiter(map(xxhash.xxh32_intdigest, words), dtype=np.uint32, count=len(words))
    return _slot(np.concatenate([h, h[:-1] * np.uint32(31) + h[1:]]), WORD_SLOTS) + np.uint32(CHAR_SLOTS)


def shape(text: str, words: list[bytes]) -> np.ndarray:
    """Repeats, variety, capitals and symbols, each between 0 and 1."""
    n = max(1, len(words))
    raw = np.frombuffer(text.encode(), dtype=np.uint8)
    letters = np.count_nonzero(((raw | 32) >= 97) & ((raw | 32) <= 122)) + np.count_nonzero(raw >= 128)
    return np.array(
        [
            sum(a == b for a, b in zip(words, words[1:])) / n,
            len(set(zip(words, words[1:]))) / n,
            np.count_nonzero((raw >= 65) & (raw <= 90)) / max(1, len(raw)),
            1 - letters / max(1, len(raw)),
        ]
    )


def score(text: str | None, words: list[bytes], weights: np.ndarray, with_shape: bool) -> float:
    """The linear score of a text; ``weights`` end with the intercept."""
    total = weights[-1]
    text = text or ""
    for slots in (char_slots(text) if len(text) > 1 else (), word_slots(words) if words else ()):
        if len(slots):
            total += weights[slots].mean()
    if with_shape:
        total += weights[CHAR_SLOTS + WORD_SLOTS : -1] @ shape(text, words)
    return float(total)


def _share_vector(text: str | None) -> np.ndarray:
    text = text or ""
    words = words_of(text)
    out = np.zeros(CHAR_SLOTS + WORD_SLOTS + N_SHAPE, dtype=np.float32)
    for slots in (char_slots(text) if len(text) > 1 else (), word_slots(words) if words else ()):
        if len(slots):
            out += np.bincount(slots, minlength=len(out)).astype(np.float32) / len(slots)
    out[CHAR_SLOTS + WORD_SLOTS :] = shape(text, words)
    return out


def _features(batches):
    for batch in batches:
        packed = []
        for text in batch.column("text").to_pylist():
            x = _share_vector(text)
            at = np.flatnonzero(x)
            packed.append((at.astype(np.uint16).tobytes(), x[at].tobytes()))
        at, values = zip(*packed) if packed else ((), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("mark"), pa.array(at, pa.binary()), pa.array(values, pa.binary())], ["mark", "at", "share"]
        )


def bounded_sample(rows: DataFrame, n: int) -> DataFrame:
    """``n`` rows picked by the hash of ``doc_id``: evenly spread, and the same in every run."""
    return stored(rows.orderBy(F.xxhash64("doc_id"), *rows.columns).limit(n), "training-rows")


def training_matrix(docs: DataFrame, marks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of the documents in ``marks`` (``doc_id``, ``mark``), and their marks.

    ``marks`` must be a bounded sample, as the matrix is made on the driver.
    """
    texts = docs.select("doc_id", "text").join(marks, "doc_id").select("mark", "text")
    found = texts.mapInArrow(_features, "mark int, at binary, share binary").collect()
    found.sort(key=lambda r: (r["mark"], bytes(r["at"]), bytes(r["share"])))
    x = np.zeros((len(found), CHAR_SLOTS + WORD_SLOTS + N_SHAPE), dtype=np.float32)
    for row, r in zip(x, found):
        row[np.frombuffer(r["at"], dtype=np.uint16)] = np.frombuffer(r["share"], dtype=np.float32)
    return x, np.array([r["mark"] for r in found], dtype=np.int64)


def minimise(
    x: np.ndarray, pull: Callable[[np.ndarray], np.ndarray], columns: slice, l2: float = 1e-3, steps: int = 300
) -> np.ndarray:
    """Weights and intercept by Adam on standardised ``columns``.

    ``pull`` maps the scores to the loss's derivative by each score.
    """
    scale = np.zeros(x.shape[1], dtype=np.float32)
    scale[columns] = 1 / (x[:, columns].std(axis=0) + 1e-3)
    scale[: CHAR_SLOTS + WORD_SLOTS] *= NGRAM_SCALE
    w = np.zeros(x.shape[1] + 1, dtype=np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    mean = x.mean(axis=0) if len(x) else np.zeros(x.shape[1], dtype=np.float32)
    for step in range(1, steps + 1 if len(x) else 1):
        used = w[:-1] * scale
        g = pull(x @ used - mean @ used + w[-1]).astype(np.float32)
        gradient = np.append((g @ x - g.sum() * mean) * scale + l2 * w[:-1], g.sum())
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        rate = 0.02 * (1 - (step - 1) / steps)
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    used = w[:-1] * scale
    return np.append(used, w[-1] - mean @ used).astype(np.float64)


def sigmoid(s: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(s, -50, 50)))


ship_by_value(__name__)
