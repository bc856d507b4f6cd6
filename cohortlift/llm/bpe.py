"""Byte-pair encoding and decoding of whole texts.

A word is encoded by backtracking: at each place the longest token that fits
behind the previous one is taken, and a dead end steps back to a shorter one.
Two tokens fit if merging their joined text would never have crossed the seam;
that is looked up in the merge rules and remembered. The result equals merging
pair by pair in order of rank, at a cost in proportion to the word's length.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlift.llm.repeats import extended, with_columns

#: Bytes of text encoded at once, and words remembered by a worker.
CHUNK_BYTES = 1 << 20
KNOWN_WORDS = 300_000

WORD_END = "</w>"
#: Python also splits at these four control characters, the tokenizer doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")
NOT_SPACE = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+")


def byte_signs() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Codec:
    """Encodes words with one tokenizer file.

    Word ends are part of the alphabet: the last sign of a word is moved to a
    range of its own, so ``e`` inside of a word and at its end are two signs.
    """

    END_SIGNS = 0xE000

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.signs = dict(enumerate(byte_signs()))
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(split)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.ids = {self._signed(token): i for token, i in vocabulary.items()}
        self.merge: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            a, b = self._signed(left), self._signed(right)
            if WORD_END not in left:
                self.merge.setdefault((self.ids[a], self.ids[b]), (rank, self.ids[a + b]))
        self.parts = self._parts()
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        self.matches = {token: i for token, i in self.ids.items() if len(token) == 1 or i in self.parts}
        self.longest = max(map(len, self.matches))
        for token, i in self.matches.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.known: dict[str, bytes] = {}
        self.known_pieces: dict[str, bytes] = {}

    def _signed(self, token: str) -> str:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            token = token[: -len(WORD_END)]
            return token[:-1] + chr(self.END_SIGNS + ord(token[-1]))
        return token

    def _parts(self) -> dict[int, tuple[int, int, int]]:
        """Rank and halves of the last merge that builds each token when it stands alone."""
        parts: dict[int, tuple[int, int, int]] = {}
        made: dict[int, list[tuple[int, int, int]]] = {}
        for (a, b), (rank, joined) in self.merge.items():
            made.setdefault(joined, []).append((rank, a, b))
        for token, i in self.ids.items():
            if i in made:
                last = None
                row = [self.ids[sign] for sign in token]
                while len(row) > 1:
                    found = [(self.merge[p][0], k) for k, p in enumerate(zip(row, row[1:])) if p in self.merge]
                    if not found:
                        break
                    rank, k = min(found)
                    last = (rank, row[k], row[k + 1])
                    row[k : k + 2] = [self.merge[last[1], last[2]][1]]
                if row == [i]:
                    parts[i] = last
        return parts

    def _fit(self, a: int, b: int) -> bool:
        """Whether merging leaves the seam between two tokens alone.

        The merges that built them are undone, latest first. A merge across the
        seam must not come before the one just undone; of equal rank, the one
        further left comes first.
        """
        left, right, before = a, b, (float("inf"), 0)
        while True:
            across = self.merge.get((left, right))
            if across and (across[0], 1) < before:
                return False
            of_left, of_right = self.parts.get(left), self.parts.get(right)
            if of_left is None and of_right is None:
                return True
            if of_right is None or (of_left is not None and of_left[0] > of_right[0]):
                before, left = (of_left[0], 0), of_left[2]
            else:
                before, right = (of_right[0], 2), of_right[1]

    def _fits(self, a: int, b: int) -> bool:
        fits = self.fits.get((a, b))
        if fits is None:
            fits = self.fits[a, b] = self._fit(a, b)
        return fits

    def piece(self, signs: str) -> list[int]:
        """Token ids of one piece, its last sign in the range of word ends."""
        whole = self.matches.get(signs)
        if whole is not None:
            return [whole]
        n, at = len(signs), 0
        chosen: list[int] = []
        sizes: list[int] = []
        dead: set[int] = set()
        length = self.automaton.longest_prefix(signs)
        while at < n:
            while length:
                token = self.matches.get(signs[at : at + length])
                if token is not None and at + length not in dead and (not chosen or self._fits(chosen[-1], token)):
                    break
                length -= 1
            if length:
                chosen.append(token)
                sizes.append(length)
                at += length
                length = self.automaton.longest_prefix(signs[at : at + self.longest])
            else:
                dead.add(at)
                chosen.pop()
                length = sizes.pop()
                at -= length
                length -= 1
        return chosen

    def word(self, word: str) -> bytes:
        """Token ids, as 32-bit integers, of a stretch without white space."""
        ids: list[bytes] = []
        at = 0
        for match in [*self.specials.finditer(word), None]:
            plain = word[at : match.start() if match else len(word)]
            # Each character is lower-cased by itself: no final sigma.
            plain = unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower()
            for piece in self.pieces.findall(plain):
                found = self.known_pieces.get(piece)
                if found is None:
                    signs = piece.encode().decode("latin-1").translate(self.signs)
                    tokens = self.piece(signs[:-1] + chr(self.END_SIGNS + ord(signs[-1])))
                    found = self.known_pieces[piece] = array("i", tokens).tobytes()
                ids.append(found)
            if match:
                ids.append(array("i", [self.special[match[0]]]).tobytes())
                at = match.end()
        return b"".join(ids)

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as 32-bit integers."""
        known = self.known
        words = NOT_SPACE.findall(text) if SEPARATORS.search(text) else text.split()
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return b"".join([known[word] for word in words])

    def forget(self) -> None:
        """Start over once too many words or pairs are remembered."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        if len(self.known_pieces) > KNOWN_WORDS:
            self.known_pieces = {}
        if len(self.fits) > KNOWN_WORDS:
            self.fits = {}


class TokenTexts:
    """All token texts in one table, each followed by a space, and where each begins."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        names = {i: token for token, i in spec["model"]["vocab"].items()}
        names |= {token["id"]: token["content"] for token in spec["added_tokens"]}
        texts = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.text = np.frombuffer(b"".join(texts), np.uint8)
        self.text_at = np.append(0, np.cumsum([len(t) for t in texts]))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and offsets of the rows' token texts, joined by one space, from the table of token texts."""
        begin, length = self.text_at[ids], np.diff(self.text_at)[ids]
        ends = np.cumsum(length)
        text = self.text[np.repeat(begin - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
        at = np.append(0, ends)[offsets]
        keep = np.ones(len(text), bool)
        keep[at[1:][np.diff(at) > 0] - 1] = False
        return text[keep], at - np.append(0, np.cumsum(np.diff(at) > 0))


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> Codec:
    """One codec for each worker and tokenizer."""
    return Codec(tokenizer_json)


@lru_cache(maxsize=2)
def token_texts(tokenizer_json: str) -> TokenTexts:
    """One table for each worker and tokenizer."""
    return TokenTexts(tokenizer_json)


def chunks(batches: Iterator[pa.RecordBatch], size_of: str, limit: int) -> Iterator[pa.Table]:
    """The rows again, in tables of about ``limit`` bytes of column ``size_of`` (one row at least)."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rows = max(1, int(len(table) * limit / max(1, table[size_of].nbytes)))
        for at in range(0, len(table), rows):
            yield table.slice(at, rows).combine_chunks()


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) for the whole ``text`` of every row.

    The tokenizer is a byte-level BPE file with word ends; the driver reads it
    and sends it along. Texts are composed (NFC) and lower-cased, white space is
    dropped, and the tokenizer's special tokens count wherever their text
    occurs. A null or blank text has no tokens. Other columns stay as they are;
    one named ``token_ids`` is replaced.
    """
    source = read_tokenizer(tokenizer_path)
    schema = extended(docs, token_ids=T.ArrayType(T.IntegerType(), False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(source)
        for table in chunks(batches, "text", CHUNK_BYTES):
            rows = [own.encode(text or "") for text in table["text"].to_pylist()]
            own.forget()
            ends = np.append(0, np.cumsum([len(r) // 4 for r in rows])).astype(np.int32)
            ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(rows))])
            yield with_columns(table, {"token_ids": pa.ListArray.from_arrays(pa.array(ends), ids)}, schema)

    return docs.mapInArrow(run, schema)


def decode_tokens(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the texts of each row's ``token_ids``, joined by one space.

    No or null ids give an empty text. A column named ``decoded`` is replaced.
    """
    source = read_tokenizer(tokenizer_path)
    schema = extended(tokens, decoded=T.StringType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = token_texts(source)
        for table in chunks(batches, "token_ids", CHUNK_BYTES):
            lists = table["token_ids"].combine_chunks()
            lengths = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
            text, at = own.decode(lists.flatten().to_numpy(), np.append(0, np.cumsum(lengths)))
            column = pa.LargeStringArray.from_buffers(len(table), pa.py_buffer(at.astype(np.int64)), pa.py_buffer(text))
            yield with_columns(table, {"decoded": column}, schema)

    return tokens.mapInArrow(run, schema)


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    tokens = encode_texts(docs, word_tokenizer()).drop("text")
    return decode_tokens(tokens, word_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
