"""Encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random

from sentencepiece import SentencePieceProcessor

from cohortlift.llm.piece_bpe import codec, decode_pieces, encode_pieces, piece_model, read_model


def sample_texts() -> list[str | None]:
    """Made-up texts: random letters, signs, scripts, runs of spaces and control characters."""
    rng = random.Random(5)
    alphabet = "aabcdeeeghiilmnnoorrsssttuuvwxyz" * 3 + "ABCÉéèñßΣς漢字한कि́0123½'’-_.,;!?#$%{}()<>😀👍🏽\x00\x1c\x85\xa0​﻿▁\r\t\n"
    texts = ["".join(rng.choice(alphabet + " " * 20) for _ in range(rng.randrange(200))) for _ in range(600)]
    texts += [" " * n + "x" + " " * n for n in range(1, 70)]
    texts += [None, "", " ", "\n", "\n\n a", "<s>x</s><unk> <0x41>", "x" * 3000, "ab" * 900, "é " * 3, "▁▁a", "word " * 4000]
    return texts


def test_ids_and_text_match_the_library(spark, data_root):
    library = SentencePieceProcessor(model_file=piece_model())
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    texts = sample_texts() + [row.text for row in documents]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, piece_model()), piece_model()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert got[i].token_ids == ids, repr(text)
        assert got[i].decoded == library.decode(ids), repr(text)
        assert got[i].text == text
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(none, piece_model()), piece_model()).collect() == []


def test_any_ids_decode_as_in_the_library():
    library, own = SentencePieceProcessor(model_file=piece_model()), codec(read_model(piece_model()))
    rng = random.Random(7)
    for _ in range(2000):
        ids = [rng.choice([rng.randrange(300), rng.randrange(32000)]) for _ in range(rng.randrange(9))]
        assert own.decode(ids) == library.decode(ids), ids
