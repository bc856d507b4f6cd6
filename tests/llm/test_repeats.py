"""Repeated passages against a brute-force count of every window."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlift.llm.repeats import Windows, repeated_windows
from cohortlift.llm.substring_dedup import remove_repeated_passages
from cohortlift.llm.suffix_dedup import remove_repeated_bytes


def sample_texts() -> list[str | None]:
    """Made-up texts with copies, near copies, runs of one word, shared passages and edge cases."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}é" for a in "bcdfgklmnprst" for b in ("a", "on", "ir")] + ["the", "of", "a"] * 9
    fresh = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = fresh(60), fresh(400)
    texts: list[str | None] = [None, "", "  \n\t ", "one", " ".join(fresh(34)), "x" * 450, "y " * 90, "a b " * 60]
    for n in (36, 80, 300, 900):
        for _ in range(4):
            own, at = fresh(n), rng.randrange(n)
            texts.append(" ".join(own[:at] + passage[rng.randrange(9) : 60 - rng.randrange(20)] + own[at:]))
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randrange(1, 8)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(rng.choice([" ", "  ", "\n"]).join(near))
    texts += [" ".join(base)] * 3 + ["z " * 40 + " ".join(passage), "z " * 70 + "end", " ".join(passage[:35]) + "\n"]
    texts += [" ".join(fresh(20_000))]
    return texts


def repeated(sequences: list, width: int) -> list[list[bool]]:
    count = Counter(tuple(s[i : i + width]) if isinstance(s, list) else s[i : i + width] for s in sequences for i in range(len(s) - width + 1))
    marks = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - width + 1):
            if count[tuple(s[i : i + width]) if isinstance(s, list) else s[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        marks.append(gone)
    return marks


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept") for i, text in enumerate(sample_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3)


def test_removed_words_match_brute_force(docs):
    texts = sample_texts()
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    want = {
        i: (None if texts[i] is None else " ".join(w for w, g in zip(ws, gone) if not g), len(ws), sum(gone))
        for i, (ws, gone) in enumerate(zip(split, repeated(split, 35)))
    }
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == want


def test_removed_bytes_match_brute_force(docs):
    raw = [(t or "").encode() for t in sample_texts()]
    want = {}
    for i, (b, gone) in enumerate(zip(raw, repeated(raw, 200))):
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        left = bytes(c for c, g in zip(b, gone) if not g)
        want[i] = (hashlib.sha256(left).hexdigest(), len(b), sum(gone), spans)
    rows = remove_repeated_bytes(docs).collect()
    got = {r.doc_id: (hashlib.sha256(r.kept).hexdigest(), r.n_bytes, r.n_removed, r.n_spans) for r in rows}
    assert got == want


def test_different_windows_whose_hashes_agree_in_the_compared_bits_stay(spark):
    def windows_of(table: pa.Table) -> Windows:
        names = np.uint64(7 << 40) + table["number"].to_numpy().astype(np.uint64)
        none, places = np.zeros(0, np.uint64), np.arange(len(names))
        return Windows(none, none, places, np.full(len(names), -1), names)

    def finish(table: pa.Table, repeated: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"number": table["number"].take(pa.array(repeated)).combine_chunks()})

    # Numbers under 2**16 differ only in bits that aren't sent along with the name.
    docs = spark.createDataFrame([(n, "text") for n in (1, 2, 3, 3, 1 << 20)], "number long, text string")
    found = repeated_windows(docs, windows_of, finish, docs.select("number").schema)
    assert [r.number for r in found.collect()] == [3, 3]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(none).collect() == []
    assert remove_repeated_bytes(none).collect() == []
