"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from cohortlift.llm.bpe import decode_tokens, encode_texts, word_tokenizer


def sample_texts() -> list[str | None]:
    """Made-up texts: random letters, signs, scripts, special tokens and control characters."""
    rng = random.Random(3)
    alphabet = "aabcdeeeghiilmnnoorrsssttuuvwxyz" * 3 + "ABCÉéèñßüΣσςİıǅ漢字한कि́̈0123٣½'’-_.,;!?#$%😀👍🏽\x00\x1c\x1f\x85\xa0 ​﻿"
    texts = ["".join(rng.choice(alphabet + "    \n\t") for _ in range(rng.randrange(200))) for _ in range(300)]
    texts += [None, "", " \n ", "don't I'LL we've 'SS", "a<|endoftext|>B <|startoftext|><|endoftext|", "x" * 3000, "ab" * 900]
    texts += ["é " * 3, "ΟΔΟΣ ΣΑΣ.", "1234567890 " * 50, "the of and " * 4000]
    return texts


def test_ids_and_text_match_the_library(spark, data_root):
    library = Tokenizer.from_file(word_tokenizer())
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()
    texts = sample_texts() + [row.text for row in documents]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in decode_tokens(encode_texts(docs, word_tokenizer()), word_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids, repr(text)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
        assert got[i].text == text
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_tokens(encode_texts(none, word_tokenizer()), word_tokenizer()).collect() == []
