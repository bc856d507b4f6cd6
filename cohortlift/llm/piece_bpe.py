"""Encode and decode whole texts with a sentence-piece byte-pair model.

A text's encoding ends, after each of its characters, in exactly one token. An
automaton lists the tokens that end there; the right one is the only one that
is compatible with the last token of the text before it. These last tokens fill
a table from left to right, and the ids are read from it backwards.

Two tokens are compatible if merging their joined text, best score first and
leftmost first, never joins anything across the seam between them.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from cohortlift.llm.bpe import CHUNK_BYTES, chunks
from cohortlift.llm.repeats import extended, with_columns

#: Stands for a space inside of the model's pieces.
MARK = "▁"
LETTERS = "A-Za-zÀ-ɏ"
#: Stretches and token pairs that a worker remembers.
KNOWN = 300_000
NO_TOKEN = -1

codecs.register_error("each_byte", lambda error: ("�", error.start + 1))


class Model(NamedTuple):
    """What encoding needs of a model file."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    #: Ids of the pieces that texts can hold; the others are control signs and single bytes.
    normal: tuple[int, ...]
    first_byte: int
    unknown: int
    begin: int
    end: int


def read_model(path: str) -> Model:
    """Read a byte-pair model that falls back to bytes and leaves texts as they are."""
    own = SentencePieceProcessor(model_file=path)
    ids = range(own.get_piece_size())
    if own.normalize("ﬁ  Á ") != f"{MARK}ﬁ{MARK}{MARK}Á{MARK}":
        raise ValueError(f"{path} changes texts before encoding them")
    special = {i for i in ids if own.is_byte(i) or own.is_control(i) or own.is_unknown(i) or own.is_unused(i)}
    return Model(
        tuple(map(own.id_to_piece, ids)),
        tuple(map(own.get_score, ids)),
        tuple(i for i in ids if i not in special),
        own.piece_to_id("<0x00>"),
        own.unk_id(),
        own.bos_id(),
        own.eos_id(),
    )


def stays_apart(model: Model) -> bool:
    """Whether merges never join letters and other signs, nor anything with a space behind it.

    That is so if no piece holds both, but for the spaces that it begins with.
    """
    alike = re.compile(f"{MARK}*([{LETTERS}]*|[^{MARK}{LETTERS}\n]*)")
    return all(alike.fullmatch(model.pieces[i]) for i in model.normal)


class PieceCodec:
    """Encodes and decodes with one model, and remembers the stretches it has seen."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.ids = {model.pieces[i]: i for i in model.normal}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        cut = f" *[{LETTERS}]+| *[^ {LETTERS}\n]+| +|\n" if stays_apart(model) else r"(?s:.+)"
        self.stretches = re.compile(cut)
        # Pieces of equal score are merged by place alone.
        often = Counter(model.scores[i] for i in model.normal)
        tied = [piece for piece, i in self.ids.items() if often[model.scores[i]] > 1 and len(piece) > 1]
        self.tied = {i for piece, i in self.ids.items() if any(t in piece for t in tied)}
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.begin, self.end = (array("i", [i]).tobytes() for i in (model.begin, model.end))
        self.texts = [self._text(i) for i in range(len(model.pieces))]

    def _text(self, i: int) -> bytes:
        if self.model.first_byte <= i < self.model.first_byte + 256:
            return bytes([i - self.model.first_byte])
        if i == self.model.unknown:
            return " ⁇ ".encode()
        return b"" if i in (self.model.begin, self.model.end) else self.model.pieces[i].replace(MARK, " ").encode()

    def _merged(self, text: str) -> tuple[list[str], tuple[str, str] | None]:
        """The pieces that merging leaves of ``text``, and the two that were merged last."""
        row, last = list(text), None
        while True:
            joined = [(self.ids.get(a + b), k) for k, (a, b) in enumerate(zip(row, row[1:]))]
            best = min(((-self.model.scores[i], k) for i, k in joined if i is not None), default=None)
            if best is None:
                return row, last
            k = best[1]
            last = row[k], row[k + 1]
            row[k : k + 2] = ["".join(last)]

    def _halves(self, i: int) -> tuple[int, int] | None:
        """The two tokens whose merge gives token ``i``; None for a single character."""
        if i not in self.halves:
            _, last = self._merged(self.model.pieces[i])
            self.halves[i] = last and (self.ids[last[0]], self.ids[last[1]])
        return self.halves[i]

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging the joined text of two tokens gives these tokens again."""
        found = self.fits.get((a, b))
        if found is None:
            pieces, tied = self.model.pieces, a in self.tied or b in self.tied
            found = self._merged(pieces[a] + pieces[b])[0] == [pieces[a], pieces[b]] if tied else self._seam_holds(a, b)
            self.fits[a, b] = found
        return found

    def _seam_holds(self, a: int, b: int) -> bool:
        """Undo the merges beside the seam, the latest first, and look for a better one across it."""
        pieces, scores = self.model.pieces, self.model.scores
        undone = float("-inf"), 0
        while True:
            across = self.ids.get(pieces[a] + pieces[b])
            # Of equal scores the merge further left comes first: inside of a, across, inside of b.
            if across is not None and (scores[across], -1) > undone:
                return False
            left, right = self._halves(a), self._halves(b)
            if left is None and right is None:
                return True
            if right is None or (left is not None and scores[a] < scores[b]):
                undone, a = (scores[a], 0), left[1]
            else:
                undone, b = (scores[b], -2), right[0]

    def stretch(self, text: str) -> bytes:
        """Ids, as 32-bit integers, of a stretch that merges never leave."""
        # The token that ends the text before each place, and where that token begins.
        last, begin = [NO_TOKEN] * (len(text) + 1), list(range(-1, len(text)))
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            if last[end + 1] == NO_TOKEN:
                before = last[end + 1 - length]
                fit = before == NO_TOKEN or fits.get((before, token))
                if fit or (fit is None and self.compatible(before, token)):
                    last[end + 1], begin[end + 1] = token, end + 1 - length
        ids: list[int] = []
        at = len(text)
        while at:
            if last[at] == NO_TOKEN:
                ids += [self.model.first_byte + byte for byte in reversed(text[at - 1].encode())]
            else:
                ids.append(last[at])
            at = begin[at]
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text with begin and end, as 32-bit integers."""
        known = self.known
        found = self.stretches.findall(" " + text.replace(MARK, " ")) if text else []
        for stretch in set(found).difference(known):
            known[stretch] = self.stretch(stretch.replace(" ", MARK))
        return b"".join([self.begin, *[known[stretch] for stretch in found], self.end])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        model, texts = self.model, self.texts
        first = next((i for i in ids if i not in (model.begin, model.end)), model.begin)
        text = b"".join([texts[i] for i in ids])
        return text[model.pieces[first].startswith(MARK) :].decode(errors="each_byte")

    def forget(self) -> None:
        """Start over once too much is remembered."""
        if len(self.known) > KNOWN:
            self.known = {}
        if len(self.fits) > KNOWN:
            self.fits = {}


@lru_cache(maxsize=2)
def codec(model: Model) -> PieceCodec:
    """One codec for each worker and model."""
    return PieceCodec(model)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) for the whole ``text`` of every row, begin and end included.

    The driver reads the model file and sends its pieces along. Characters that
    the model doesn't know become one token per byte; text that looks like a
    control sign is plain text. A null or empty text has only begin and end.
    Other columns stay as they are; one named ``token_ids`` is replaced.
    """
    model = read_model(model_path)
    schema = extended(docs, token_ids=T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for table in chunks(batches, "text", CHUNK_BYTES):
            rows = [own.encode(text or "") for text in table["text"].to_pylist()]
            own.forget()
            ends = np.append(0, np.cumsum([len(row) // 4 for row in rows])).astype(np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
            yield with_columns(table, {"token_ids": pa.ListArray.from_arrays(pa.array(ends), ids)}, schema)

    return docs.mapInArrow(run, schema)


def decode_pieces(tokens: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``: the text of each row's ``token_ids``.

    Begin and end give no text, unknown ids a question mark of their own, and
    bytes that aren't UTF-8 a replacement character each. No or null ids give an
    empty text. A column named ``decoded`` is replaced.
    """
    model = read_model(model_path)
    schema = extended(tokens, decoded=T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for table in chunks(batches, "token_ids", CHUNK_BYTES):
            texts = [own.decode(ids or []) for ids in table["token_ids"].to_pylist()]
            yield with_columns(table, {"decoded": pa.array(texts, pa.large_string())}, schema)

    return tokens.mapInArrow(run, schema)


@F.pandas_udf(T.StringType())
def ids_digest(ids: pd.Series) -> pd.Series:
    """SHA-256 of each row's ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda row: hashlib.sha256(np.asarray(row, "<u4").tobytes()).hexdigest())


def piece_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_pieces(docs, piece_model()).drop("text")
    return decode_pieces(tokens, piece_model()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        ids_digest("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
