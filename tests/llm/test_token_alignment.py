"""Token alignment against a plain version that looks at every byte."""

from __future__ import annotations

import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlift.llm.piece_bpe import piece_model
from cohortlift.llm.token_alignment import align_tokens, byte_tokenizer, link_support, pair_counts


def sample_texts(seed: int = 11) -> list[str | None]:
    """Made-up texts: words, signs, scripts, white space of all kinds and control characters."""
    rng = random.Random(seed)
    alphabet = "aabcdeeeghiilmnnoorrsssttuuvwxyz" * 3 + "ABCÉéèñßΣς漢字한कि́0123½×÷'’'-_.,;!?#$%{}()<>😀👍🏽🇫\x00\x1c\x85\xa0​﻿\r\t\n\n"
    texts = ["".join(rng.choice(alphabet + " " * 20) for _ in range(rng.randrange(200))) for _ in range(500)]
    texts += [None, "", " ", "  ", "\n", "\n\n a ", "a▁b", "<|endoftext|> <s>", "don't 'tis we'real it's, x'", "x" * 3000]
    return texts + ["the end  \n", "the end", "the end", " the  end", "a\nb", "a \n b", "カ゚", "e" + "́" * 9, "word, word " * 900]


class Plain:
    """Both libraries on whole texts, and tokens compared byte by byte."""

    def __init__(self) -> None:
        self.a = Tokenizer.from_file(byte_tokenizer())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_model())
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        spare = iter(range(256, 512))
        self.byte_of = {chr(i if i in plain else next(spare)): i for i in range(256)}

    def tokens(self, text: str) -> tuple[list, list] | None:
        a = [(i, bytes(self.byte_of[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text).ids]
        pieces = [(i, self.b.id_to_piece(i)) for i in self.b.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        same = b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode()
        return (a, b) if same and text else None

    def align(self, text: str | None) -> tuple[str, list, int, int]:
        found = self.tokens(text) if text else None
        if found is None:
            return "", [], 0, 0
        owners = [[k for k, (_, token) in enumerate(side) for _ in token] for side in found]
        links = sorted(set(zip(*owners)))
        ends = [{n for n in range(1, len(o) + 1) if n == len(o) or o[n] != o[n - 1]} for o in owners]
        groups, before = [], [0, 0]
        for end in sorted(ends[0] & ends[1]):
            upto = [o[end - 1] + 1 for o in owners]
            halves = [",".join(str(i) for i, _ in side[x:y]) for side, x, y in zip(found, before, upto)]
            groups.append("|".join(halves))
            before = upto
        return ";".join(groups), [(found[0][x][0], found[1][y][0]) for x, y in links], len(found[0]), len(found[1])


def test_alignment_matches_a_plain_version(spark, data_root):
    plain = Plain()
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    texts = sample_texts() + [row.text for row in documents if row.text is None or len(row.text) < 20_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, groups string")
    aligned = align_tokens(docs.repartition(3), byte_tokenizer(), piece_model()).cache()
    support = {r.doc_id: r for r in link_support(aligned, pair_counts(aligned), "doc_id").collect()}
    rows = {r.doc_id: r for r in aligned.collect()}
    want = [plain.align(text) for text in texts]
    count = Counter(pair for _, links, _, _ in want for pair in set(links))
    highest = {a: max(n for (x, _), n in count.items() if x == a) for a in {a for a, _ in count}}
    for i, (groups, links, n_a, n_b) in enumerate(want):
        row = rows[i]
        assert row.groups == groups, repr(texts[i])
        n_groups = groups.count(";") + bool(groups)
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, n_groups, len(links))
        assert dict(zip(row.pairs, row.times)) == {(a << 32) + b: n for (a, b), n in Counter(links).items()}
        if links:
            assert support[i].n_best == sum(count[pair] == highest[pair[0]] for pair in links)
            assert support[i].count_sum == sum(count[pair] for pair in links)
        else:
            assert i not in support


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, byte_tokenizer(), piece_model()).collect() == []
