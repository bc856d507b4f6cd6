"""Align the tokens that two tokenizers make of the same texts.

Tokenizer A is a byte-level byte-pair file, tokenizer B a sentence-piece model.
Both libraries tell which characters each token spans. Where several tokens
share a character, the tokens' own bytes say where inside of it each one ends.
Texts are cut into units that neither tokenizer merges across, so each distinct
unit is encoded and aligned once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlift.llm.bpe import CHUNK_BYTES, chunks, read_tokenizer
from cohortlift.llm.piece_bpe import LETTERS, MARK, Model, piece_model, read_model, stays_apart
from cohortlift.llm.repeats import extended, with_columns
from cohortlift.llm.storage import stored

#: Units that a worker remembers.
KNOWN_UNITS = 300_000
#: Put between units that are encoded together; neither tokenizer merges across it.
BETWEEN = "\x00a"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
SIGNS = r"!-@\[-`{-~"
#: A unit ends before a lone space or line break between words, and between a letter and an ASCII sign.
UNITS = re.compile(
    rf"[ \n]?[{LATIN}]++(?=[ \n]\S|[{SIGNS}]|\Z)|(?s:.)+?(?:(?<=\S)(?=[ \n]\S)|(?<=[{LATIN}])(?=[{SIGNS}])|\Z)"
)
WHOLE = re.compile(r"(?s:.)+")
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Spans(NamedTuple):
    """Tokens of one tokenizer, with the byte at which each one ends."""

    ids: np.ndarray
    ends: np.ndarray


def refined(ids: np.ndarray, coarse: np.ndarray, clean: np.ndarray, lengths: np.ndarray) -> Spans:
    """End bytes of tokens whose spans are only right where ``clean``.

    A token that ends inside of a character is placed by the bytes of the tokens
    between it and the next clean end.
    """
    at = np.flatnonzero(clean)
    next_clean = at[np.searchsorted(at, np.arange(len(ids)))]
    sums = np.cumsum(lengths)
    return Spans(ids, coarse[next_clean] - (sums[next_clean] - sums))


class Aligner:
    """Encodes and aligns units, and remembers what it found."""

    def __init__(self, byte_level: str, pieces: bytes, model: Model) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = {i: len(token) for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        self.a_bytes = np.array([names.get(i, 0) for i in range(max(names) + 1)])
        self.b_single = np.zeros(len(model.pieces), bool)
        self.b_single[model.first_byte : model.first_byte + 256] = True
        self.b_bytes = np.array([len(piece.replace(MARK, " ").encode()) for piece in model.pieces])
        self.b_bytes[self.b_single] = 1
        splits = json.loads(byte_level)["pre_tokenizer"]
        usual = splits["type"] == "ByteLevel" and splits["use_regex"] and stays_apart(model)
        self.units = UNITS if usual else WHOLE
        # Each id as text, as it stands inside of a group's half and at its end.
        self.a_texts = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.b_texts = [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]
        self.forget()

    def forget(self) -> None:
        """Start over."""
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.pairs = np.zeros(0, np.int64)
        self.first_pair = np.zeros(1, np.int64)

    def spans(self, text: str) -> tuple[Spans, Spans]:
        """Both tokenizers' tokens of ``text``, which begins with the mark between units."""
        signs = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_at = np.append(0, np.cumsum(1 + (signs > 0x7F) + (signs > 0x7FF) + (signs > 0xFFFF)))
        found = self.a.encode(text, add_special_tokens=False)
        ids = np.array(found.ids)
        offsets = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(ids)).reshape(-1, 2)
        clean = np.append(offsets[1:, 0] >= offsets[:-1, 1], True)
        a = refined(ids, byte_at[offsets[:, 1]], clean, self.a_bytes[ids])
        tokens = self.b.encode(text, return_type="proto", num_threads=1).pieces
        ids = np.fromiter((token.id for token in tokens), np.int64, len(tokens))
        ends = np.fromiter((token.end for token in tokens), np.int64, len(tokens))
        # Of a character's single bytes, only the last one spans it.
        clean = ~self.b_single[ids] | (np.diff(ends, prepend=0) > 0)
        b = refined(ids, ends, clean, self.b_bytes[ids])
        if (np.diff(b.ends, prepend=0)[1:] != self.b_bytes[b.ids][1:]).any():
            raise ValueError("the sentence-piece model changes the text")
        return a, b

    def learn(self, units: list[str]) -> None:
        """Encode and align units not seen before."""
        # White space at a text's end depends on nothing following it.
        together = [unit for unit in units if not unit[-1].isspace()]
        alone = [unit for unit in units if unit[-1].isspace()]
        if self.units is WHOLE:
            together, alone = [], units
        if together:
            self._learn(together, BETWEEN.join(["", *together, ""]))
        for unit in alone:
            self._learn([unit], BETWEEN + unit)

    def _learn(self, units: list[str], text: str) -> None:
        a, b = self.spans(text)
        sizes = np.array([len(unit.encode()) for unit in units])
        begins = np.cumsum(sizes + len(BETWEEN)) - sizes
        a_from, b_from = (np.searchsorted(side.ends, begins, side="right") for side in (a, b))
        a_to, b_to = (np.searchsorted(side.ends, begins + sizes, side="right") for side in (a, b))
        # A group ends where both have a token's end.
        a_last, b_last = np.isin(a.ends, b.ends), np.isin(b.ends, a.ends)
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        # Each token of A meets those of B from the one behind its first byte to the one behind its last.
        first = np.searchsorted(b.ends, np.append(0, a.ends[:-1]), side="right")
        met = np.searchsorted(b.ends, a.ends) - first + 1
        link_at = np.append(0, np.cumsum(met))
        b_of = np.repeat(first - link_at[:-1], met) + np.arange(link_at[-1])
        links = (np.repeat(a.ids, met) << 32) | b.ids[np.minimum(b_of, len(b.ids) - 1)]
        groups = np.append(0, np.cumsum(a_last))
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable").tolist()
        parts = [self.a_texts[i] for i in (2 * a.ids + a_last).tolist()]
        parts += [self.b_texts[i] for i in (2 * b.ids + b_last).tolist()]
        parts = [parts[i] for i in order]
        # Units begin and end with a group, so their tokens lie together in this order, too.
        for unit, begin, end in zip(units, (a_from + b_from).tolist(), (a_to + b_to).tolist(), strict=True):
            self.known[unit] = len(self.texts)
            self.texts.append("".join(parts[begin:end]))
        n_links = link_at[a_to] - link_at[a_from]
        counts = np.stack((a_to - a_from, b_to - b_from, groups[a_to] - groups[a_from], n_links), axis=1)
        self.counts = np.concatenate((self.counts, counts))
        own = np.repeat(link_at[a_from] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        self.pairs = np.concatenate((self.pairs, links[own]))
        self.first_pair = np.concatenate((self.first_pair, self.first_pair[-1] + np.cumsum(n_links)))

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The new columns of ``align_tokens``."""
        found = [self.units.findall(" " + text) if text and MARK not in text else [] for text in texts]
        new = set(chain.from_iterable(found)).difference(self.known)
        if len(self.known) + len(new) > KNOWN_UNITS:
            self.forget()
            new = set(chain.from_iterable(found))
        if new:
            self.learn(list(new))
        slots = [[self.known[unit] for unit in units] for units in found]
        groups = ["".join([self.texts[slot] for slot in row])[:-1] for row in slots]
        rows = np.repeat(np.arange(len(texts)), [len(row) for row in slots])
        keys, times = np.unique((rows << 32) | np.fromiter(chain.from_iterable(slots), np.int64), return_counts=True)
        row, slot = keys >> 32, keys & 0xFFFFFFFF
        totals = np.zeros((len(texts), len(COUNTS)), np.int64)
        np.add.at(totals, row, self.counts[slot] * times[:, None])
        n_links = np.diff(self.first_pair)[slot]
        at = np.repeat(self.first_pair[slot] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())
        row, pair, times = np.repeat(row, n_links), self.pairs[at], np.repeat(times, n_links)
        order = np.lexsort((pair, row))
        row, pair, times = row[order], pair[order], times[order]
        new_pair = np.ones(len(row), bool)
        new_pair[1:] = (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])
        begin = np.flatnonzero(new_pair)
        ends = np.searchsorted(row[begin], np.arange(len(texts) + 1)).astype(np.int32)
        summed = np.add.reduceat(times, begin) if len(begin) else times
        return {name: pa.array(totals[:, k]) for k, name in enumerate(COUNTS)} | {
            "groups": pa.array(groups, pa.large_string()),
            "pairs": pa.ListArray.from_arrays(pa.array(ends), pa.array(pair[begin])),
            "times": pa.ListArray.from_arrays(pa.array(ends), pa.array(summed)),
        }


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes, model: Model) -> Aligner:
    """One aligner for each worker and pair of tokenizers."""
    return Aligner(byte_level, pieces, model)


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of every row's whole ``text``, both encoded with a space in front.

    Adds the token counts ``n_a`` and ``n_b``; ``groups``, the smallest stretches
    that begin and end with a token in both, as ``a1,a2|b1;a3|b2,b3``, and their
    number ``n_groups``; and ``n_links``, how many tokens of A and B overlap, with
    the distinct ``pairs`` of linked ids (A's times 2**32, plus B's) and how many
    ``times`` each occurs. The tokenizers' special tokens count as plain text.

    A null or empty text has no tokens, nor has one whose text doesn't come back
    from its tokens (those with a ``▁``, which B takes for a space). Columns of the
    added names are replaced; others stay as they are.
    """
    byte_level, model = read_tokenizer(byte_level_path), read_model(piece_path)
    with open(piece_path, "rb") as file:
        pieces = file.read()
    long = T.LongType()
    lists = {name: T.ArrayType(long, False) for name in ("pairs", "times")}
    schema = extended(docs, **dict.fromkeys(COUNTS, long), groups=T.StringType(), **lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_level, pieces, model)
        for table in chunks(batches, "text", CHUNK_BYTES):
            yield with_columns(table, own.align(table["text"].to_pylist()), schema)

    return docs.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each linked ``pair`` occurs (``n_rows``), and whether none of its A id's pairs has more (``best``)."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_rows"))
    # An id of A has at most as many pairs as B has ids.
    same_a = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("n_rows") == F.max("n_rows").over(same_a))


def link_support(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """How well the whole corpus supports the links of every row with tokens, by the unique column ``key``.

    ``n_best`` links are their A id's most frequent ones, and ``count_sum`` adds
    up the rows that hold each link. The links are always dealt by pair: the
    counts grow with the corpus, so they are never sent to every task.
    """
    links = aligned.select(key, F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(key, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    return links.join(counts.hint("shuffle_hash"), "pair").groupBy(key).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_rows")).alias("count_sum"),
    )


def byte_tokenizer() -> str:
    """The byte-level file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and a digest of every document's alignment, and the corpus-wide support of its links."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_tokens(docs, byte_tokenizer(), piece_model())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = stored(aligned.select("doc_id", *COUNTS, digest, "pairs", "times"), "aligned")
    counts = stored(pair_counts(aligned), "counts")
    support = link_support(aligned, counts, "doc_id")
    return aligned.join(support, "doc_id", "left").select(
        "doc_id",
        *COUNTS,
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )
