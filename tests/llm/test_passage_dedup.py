import hashlib
import random
from collections import Counter

import pytest

from fleetwire.llm import passage_dedup
from tests.llm import corpus


def brute_force(rows):
    """Removal by exact similarity of all pairs of passages."""
    held = [{n: b" ".join(words) for numbers, words in passage_dedup.passages_of(t or "") for n in numbers} if i is not None else {} for i, t in rows]
    passages = sorted({p for of in held for p in of.values()})
    sets = [{tuple(p.split()[i : i + 5]) for i in range(len(p.split()) - 4)} for p in passages]
    root = list(range(len(passages)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                root[max(top(i), top(j))] = min(top(i), top(j))
    cluster = {p: top(i) for i, p in enumerate(passages)}
    keeper = {}
    for (i, _), of in zip(rows, held):
        for p in of.values():
            keeper[cluster[p]] = min(i, keeper.get(cluster[p], i))
    first, runs = {}, []
    for i, t in rows:
        words = (t or "").encode().lower().split()
        runs.append({int(s): tuple(words[s : s + 20]) for s in passage_dedup.parts_of(t or "")[0]} if i is not None else {})
        for run in runs[-1].values():
            first[run] = min(i, first.get(run, i))
    out = []
    for (i, t), of, mine in zip(rows, held, runs):
        lines, kept, at = (t or "").split("\n"), [], 0
        gone = {w for s, run in mine.items() if first[run] < i for w in range(s, s + 20)}
        for n, line in enumerate(lines):
            here = range(at, at := at + len(line.encode().split()))
            if n in of and keeper[cluster[of[n]]] != i or here and gone.issuperset(here):
                continue
            stays = [w for w, k in zip(line.split(), here) if k not in gone]
            kept.append(line if len(stays) == len(here) else " ".join(stays))
        lost = len((t or "").encode().split()) - len("\n".join(kept).encode().split())
        out.append((i, lost, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return Counter(out)


@pytest.mark.parametrize("part_size", [8, 512])
def test_report_equals_brute_force(spark, tmp_path, monkeypatch, part_size):
    monkeypatch.setattr(passage_dedup, "PART_SIZE", part_size)
    rng = random.Random(6)
    rows = corpus.documents()
    passage = corpus.words(rng, 80).split()
    for i in range(40):
        words = list(passage)
        # One changed word leaves a similarity near 0.88, far from the limit.
        words[rng.randrange(20, 60)] = f"edit{i}"
        rows.append((700 + i, f"{corpus.words(rng, 25)}\n{' '.join(words)}"))
    folder = corpus.write_tables(tmp_path, documents=corpus.frame(spark, rows))
    assert Counter(map(tuple, passage_dedup.repeated_passage_report(spark, folder).collect())) == brute_force(rows)


def test_passages_hold_every_long_line_and_cut_short_ones():
    for _, text in corpus.documents():
        lines = (text or "").split("\n")
        found = list(passage_dedup.passages_of(text or ""))
        numbers = [n for of, _ in found for n in of]
        assert len(numbers) == len(set(numbers)) and {n for n, x in enumerate(lines) if len(x.encode().split()) >= 20} <= set(numbers)
        for of, words in found:
            assert len(words) >= 20 and words == " ".join(lines[n] for n in of).encode().lower().split()


def test_copies_in_short_lines_are_removed(spark, tmp_path):
    rng = random.Random(3)
    verse = [corpus.words(rng, rng.randint(3, 12)) for _ in range(60)]
    others = [[corpus.words(rng, rng.randint(3, 12)) for _ in range(15)] for _ in range(2)]
    rows = [(1, "\n".join(verse)), (2, "\n".join(verse)), (3, "\n".join(others[0] + verse + others[1]))]
    folder = corpus.write_tables(tmp_path, documents=corpus.frame(spark, rows))
    removed = {r.doc_id: r.n_removed for r in passage_dedup.repeated_passage_report(spark, folder).collect()}
    # Within other lines only the passages at both ends of the copy may differ.
    assert removed[1] == 0 and removed[2] == 60 and 40 <= removed[3] <= 60


def test_repeats_inside_longer_lines_are_removed(spark, tmp_path):
    rng = random.Random(4)
    shared, wrapped = corpus.words(rng, 50).split(), corpus.words(rng, 100).split()
    around = [corpus.words(rng, 40) for _ in range(4)]
    moved = "\n".join(" ".join(wrapped[i : i + 30]) for i in range(0, 100, 30))
    texts = [f"{around[0]} {' '.join(shared)} {around[1]}", f"{around[2]} {' '.join(shared)} {around[3]}", " ".join(wrapped), moved]
    docs = corpus.frame(spark, list(enumerate(texts)))
    kept = {r.doc_id: r.text for r in passage_dedup.without_repeats(docs).select("row.doc_id", "kept.text").collect()}
    assert kept[0] == texts[0] and kept[2] == texts[2] and kept[3] == ""
    assert kept[1].startswith(around[2]) and kept[1].endswith(around[3]) and len(kept[1].split()) <= 80 + 30


def test_bands_catch_pairs_at_the_limit():
    rng = random.Random(8)
    caught = 0
    for _ in range(300):
        words = corpus.words(rng, 104).encode().split()
        edited = words[:90] + corpus.words(rng, 9).encode().split()
        a, b = passage_dedup.shingles(words[:99]), passage_dedup.shingles(edited)
        assert len(set(a) & set(b)) / len(set(a) | set(b)) >= 0.8
        caught += bool(set(passage_dedup.band_keys(a)) & set(passage_dedup.band_keys(b)))
    assert caught >= 290


def test_empty_table(spark, tmp_path):
    folder = corpus.write_tables(tmp_path, documents=corpus.frame(spark, []))
    assert passage_dedup.repeated_passage_report(spark, folder).count() == 0
