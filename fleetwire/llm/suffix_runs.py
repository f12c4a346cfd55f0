"""Find strings that occur twice by a distributed merge sort of suffixes.

Tasks sort the suffixes they hold into runs. A run travels front-coded: each suffix
leaves out the prefix that it shares with the one before. One task then merges all runs
of one range of the order with a loser tree. The tree keeps how long a prefix each
loser shares with the string that beat it, so known common prefixes are never compared
again, and two neighbours that share their whole length are repeated.

The ranges come from a sample. A string that the sample holds twice is repeated for
certain; it is settled before the exchange, so no range fills up with one string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwire._workers import ship_by_value
from fleetwire.llm.rows import stored

#: Suffixes that a task sorts at once.
RUN_SUFFIXES = 1 << 16
#: Suffixes in one range of the order, which one task merges.
RANGE_SUFFIXES = 1 << 17
#: Most ranges; with more suffixes than fit in these, ranges grow.
MAX_RANGES = 4096
#: Sampled suffixes for each range.
SAMPLED = 16
#: Strings that are copied at once while a run is coded.
BLOCK = 4096


def sort_run(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and the prefix each shares with the one before it in that order."""
    size = strings.shape[1]
    order = np.argsort(strings.view(f"S{size}").ravel(), kind="stable")
    shared = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), BLOCK):
        ordered = strings[order[at - 1 : at + BLOCK]]
        differs = ordered[1:] != ordered[:-1]
        shared[at : at + BLOCK] = np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    return order, shared


def _rests(strings: np.ndarray, rows: np.ndarray, shared: np.ndarray) -> bytes:
    """The given rows of a byte matrix, each without its shared prefix."""
    places = np.arange(strings.shape[1])
    blocks = (slice(at, at + BLOCK) for at in range(0, len(rows), BLOCK))
    return b"".join(strings[rows[b]][places >= shared[b, None]].tobytes() for b in blocks)


def merge_front_coded(runs: list[tuple[np.ndarray, bytes | memoryview]], size: int) -> Iterator[tuple[int, int]]:
    """Run, and prefix shared with the string before, of all strings in order.

    Each run is the shared prefix lengths of its sorted strings and the rest of each.
    """
    k = len(runs)
    lengths = [shared.tolist() for shared, _ in runs]
    tails = [tail for _, tail in runs]
    texts, at, read = [b""] * k, [0] * k, [0] * k
    known = [0] * k  # prefix shared with the last string that went out or won; -1 at the end of a run

    def advance(run: int) -> None:
        if at[run] == len(lengths[run]):
            known[run] = -1
            return
        shared = lengths[run][at[run]]
        end = read[run] + size - shared
        texts[run] = texts[run][:shared] + tails[run][read[run] : end]
        known[run], read[run] = shared, end
        at[run] += 1

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. Only equally long known prefixes need a look at the text behind them."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        if known[a] < 0:
            return a, b
        x, y = texts[a][known[a] :], texts[b][known[a] :]
        winner, loser = (a, b) if x <= y else (b, a)
        rest = (int.from_bytes(x) ^ int.from_bytes(y)).bit_length()
        known[loser] = size - (rest + 7) // 8
        return winner, loser

    for run in range(k):
        advance(run)
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if k > 1 else 0
    while k and known[best] >= 0:
        yield best, known[best]
        advance(best)
        node = (best + k) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _matrix(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``size`` bytes in ``texts``, with the row and position of each."""
    counts = np.array([len(t) - size + 1 for t in texts])
    rows = np.repeat(np.arange(len(texts)), counts)
    offsets = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, size)[begins[rows] + offsets], rows, offsets


def _sorted_runs(size: int, bounds: list[bytes], common: list[bytes]):
    """Sort suffixes into runs and cut each run at ``bounds``; ``common`` strings come out as settled."""
    kind = f"S{size}"
    bounds, common = np.array(bounds, dtype=kind), np.array(common, dtype=kind)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        strings, rows, offsets = _matrix(batch.column("text").to_pylist(), size)
        order, shared = sort_run(strings)
        names = strings.view(kind).ravel()
        settled = np.zeros(len(order), dtype=bool)
        for a, b in zip(np.searchsorted(names, common, sorter=order), np.searchsorted(names, common, side="right", sorter=order)):
            settled[a:b] = True
            if a < b < len(shared):  # the string before it is now the one before the settled ones
                shared[b] = min(shared[a], shared[b])
        first = batch.column("first").to_numpy()[rows[order]] + offsets[order]
        owners = pa.StructArray.from_arrays(
            [batch.column("id").take(pa.array(rows[order])), batch.column("body").take(pa.array(rows[order])), pa.array(first.astype(np.int32))],
            ["id", "body", "first"],
        )
        edges = [0, *np.searchsorted(names, bounds, sorter=order), len(names)]
        groups = [(None, np.flatnonzero(settled))]
        groups += [(i, a + np.flatnonzero(~settled[a:b])) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
        groups = [g for g in groups if len(g[1])]
        prefixes, tails = [], []
        for part, members in groups:
            lengths = shared[members].astype(np.int32)
            lengths[0] = 0
            prefixes.append(None if part is None else lengths.tobytes())
            tails.append(None if part is None else _rests(strings, order[members], lengths))
        ends = np.cumsum([0, *(len(g[1]) for g in groups)]).astype(np.int32)
        held = owners.take(pa.array(np.concatenate([g[1] for g in groups])))
        return pa.RecordBatch.from_arrays(
            [pa.array([g[0] for g in groups], pa.int32()), pa.array(prefixes, pa.binary()), pa.array(tails, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), held)],
            ["part", "shared", "tails", "owners"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy() - size + 1)
            at = 0
            while at < batch.num_rows:
                done = sizes[at - 1] if at else 0
                end = max(at + 1, int(np.searchsorted(sizes, done + RUN_SUFFIXES - n)))
                waiting.append(batch.slice(at, end - at))
                n += sizes[end - 1] - done
                at = end
                if at < batch.num_rows or n >= RUN_SUFFIXES:
                    yield cut(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
                    waiting, n = [], 0
        if waiting:
            yield cut(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    return run


def _merge(size: int):
    def run(table: pa.Table) -> pa.Table:
        shared, tails = ([value.as_buffer() for value in table.column(c)] for c in ("shared", "tails"))
        runs = [(np.frombuffer(s, dtype=np.int32), memoryview(t)) for s, t in zip(shared, tails)]
        merged = np.fromiter(merge_front_coded(runs, size), dtype=np.dtype((np.int32, 2)))
        same = np.append(merged[1:, 1] == size, False)
        same[1:] |= merged[1:, 1] == size
        # Strings of a run keep their order, so a stable sort by run finds their owners.
        same = same[np.argsort(merged[:, 0], kind="stable")]
        owners = pa.concat_arrays([c.flatten() for c in table.column("owners").chunks])
        return pa.Table.from_arrays(owners.filter(pa.array(same)).flatten(), ["id", "body", "first"])

    return run


def repeated_strings(texts: DataFrame, size: int) -> DataFrame:
    """``id``, ``body`` and ``first`` of every string of ``size`` bytes that ``texts`` hold more than once.

    ``texts`` has ``id``, ``body``, ``first`` (where the text starts in its document),
    ``text`` (binary, at least ``size`` bytes) and ``near``, a value that is equal in
    rows with much text in common: sorted into the same run, they travel as short rests.
    No two rows may stand for the same place.
    """
    windows = F.octet_length("text") - size + 1
    n = texts.agg(F.sum(windows)).first()[0] or 0
    ranges = min(MAX_RANGES, n // RANGE_SUFFIXES + 1)
    chosen = F.rand(5) * n < windows * ranges * SAMPLED
    start = (1 + F.floor(F.rand(6) * windows)).cast("int")
    sample = sorted(bytes(r[0]) for r in texts.where(chosen).select(F.substring("text", start, F.lit(size))).collect())
    common = sorted({a for a, b in zip(sample, sample[1:]) if a == b})
    rare = sorted(set(sample) - set(common))
    bounds = [rare[len(rare) * i // ranges] for i in range(1, ranges)] if len(rare) >= ranges else rare
    kind = texts.schema["id"].dataType.simpleString()
    owner = f"id: {kind}, body: bigint, first: int"
    near = texts.repartitionByRange(n // RUN_SUFFIXES + 1, "near", "id", "first").select("id", "body", "first", "text")
    runs = stored(
        near.mapInArrow(_sorted_runs(size, bounds, common), f"part int, shared binary, tails binary, owners array<struct<{owner}>>"),
        "suffix-runs",
    )
    settled = runs.where("part is null").select(F.inline("owners"))
    return settled.unionAll(runs.where("part is not null").groupBy("part").applyInArrow(_merge(size), owner))


ship_by_value(__name__)
