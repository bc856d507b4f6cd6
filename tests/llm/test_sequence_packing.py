"""Packing: nothing is lost, rows are well formed, and best fit matches a plain search."""

from __future__ import annotations

import os
import random

import numpy as np

from cohortlift.llm.sequence_packing import best_fit, byte_encoding, byte_tokens, pack_tokens


def test_best_fit_matches_a_plain_search():
    rng = random.Random(2)
    lengths = np.array([rng.randrange(1, 65) for _ in range(500)])
    room: list[int] = []
    for need in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in room if r >= need]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else 64) - need)
    row_of, rows = best_fit(lengths, 64)
    assert rows == len(room)
    assert sorted(64 - np.bincount(row_of, weights=lengths)) == sorted(room)


def test_documents_come_back_whole(spark):
    rng = random.Random(4)
    rows = [(i, [rng.randrange(9999) for _ in range(rng.choice([0, 1, 5, 60, 64, 65, 300]))]) for i in range(200)]
    rows += [(200, None), (201, []), (202, [7] * 1000)]
    packed = pack_tokens(spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), 64).collect()
    pieces: dict[int, list[tuple[int, list[int]]]] = {}
    for row in packed:
        ids, positions = np.frombuffer(row.token_ids, "<i4"), np.frombuffer(row.position_ids, "<i4")
        assert len(ids) == row.n_tokens == row.cu_seqlens[-1] <= 64
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens[:-1], row.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, []).append((start, ids[a:b].tolist()))
    got = {doc: [t for _, part in sorted(parts) for t in part] for doc, parts in pieces.items()}
    assert got == {doc: ids for doc, ids in rows if ids}
    assert len({row.row_id for row in packed}) == len(packed)


def test_byte_tokens_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["", None, "Ünï <|endoftext|> ok\n\n x", "x" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    with open(path, "rb") as file:
        encoding = byte_encoding(file.read())
    for row in byte_tokens(docs, path).collect():
        assert encoding.decode(row.token_ids) == (row.text or "")
    assert pack_tokens(byte_tokens(docs.limit(0), path)).collect() == []
