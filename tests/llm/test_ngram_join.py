"""Components of near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from cohortlift.llm.ngram_join import _candidates, lead_sizes, link_near_copies, points


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_match_all_pairs(spark):
    rng = random.Random(8)
    fresh = lambda n: [rng.choice("ka le mi no pu ra se ti vo zu".split()) + rng.choice("bdgklmnrst") for _ in range(n)]
    licence = fresh(30)
    # Made-up texts: chains of edits whose ends aren't linked, copies in other case, and a shared passage.
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "One  two\t", "É é", "é É", "a " * 50, "a " * 70]
    for length in (6, 12, 25, 60, 200, 700):
        base = fresh(length)
        for _ in range(12):
            base = list(base)
            for _ in range(max(1, length // 60)):
                base[rng.randrange(length)] = rng.choice(fresh(3))
            texts.append(" ".join(base) if rng.random() < 0.7 else " ".join(base).upper())
        texts += [" ".join(fresh(length) + licence) for _ in range(4)] + [" ".join(base)] * 3
    rng.shuffle(texts)
    sets = [shingle_set(t) for t in texts]
    low = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(low)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    low[i] = min(low[i], low[j])
        if low == before:
            break
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string")
    # Tiny bounds deal every family over many tasks.
    for bounds in ({}, {"crowd": 3, "part": 300}, {"crowd": 3, "part": 300, "frequent": 2}):
        rows = link_near_copies(docs.repartition(5), **bounds).collect()
        got = {r.doc_id: (r.text, r.content, r.n_shingles, r.component_id) for r in rows}
        assert got == {i: (t, "x", len(sets[i]), low[i]) for i, t in enumerate(texts)}
        assert len(rows) == len(texts)
    assert link_near_copies(docs.limit(0)).collect() == []


def test_a_common_line_does_not_join_a_crowd(spark):
    rng = np.random.default_rng(5)
    # Made-up sets of 100 shingles: all share ten that lead them, the last two share 95.
    line = np.arange(10, dtype=np.uint64)
    sets = [np.sort(np.append(line, rng.integers(10, 2**63, 90, dtype=np.uint64))) for _ in range(40)]
    sets.append(np.append(sets[-1][:95], rng.integers(2**63, 2**64 - 1, 5, dtype=np.uint64)))
    take = int(lead_sizes(np.array([100]))[0][0])
    every = np.packbits(np.ones(take, bool)).tobytes()
    point = [points(s, np.array([0, 100])).astype(np.uint8).tobytes() for s in sets]
    rows = [(i, 100, s.tobytes(), every, p) for i, (s, p) in enumerate(zip(sets, point, strict=True))]
    distinct = spark.createDataFrame(rows, "doc long, n_shingles long, shingles binary, shared binary, point binary")
    for frequent in (5, 1000):
        pairs = {tuple(r) for r in _candidates(distinct, crowd=8, frequent=frequent).collect()}
        assert pairs == {(40, 39)}
