"""Byte-pair encoding by one pass over each word, and decoding.

For every prefix of a word the last token of its encoding is unique. It is a vocabulary entry that ends there
and can follow the last token of the prefix before it: merging the two tokens' bytes anew gives these two
tokens again. An automaton over the vocabulary finds the entries that end at each position; the last tokens,
followed back from the end, are the encoding.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from loanlens.llm.batches import slices

# The published split pattern of byte-level vocabularies.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Scripts whose letters don't change between Unicode versions; other texts are split by the tokenizers library.
SETTLED = regex.compile(r"[\u0000-\u0557\u2000-\u206F\u3000-\u9FFF\uAC00-\uD7A3]*+")
CACHED_WORDS, CACHED_BYTES = 100_000, 48
CACHED_PAIRS = 100_000


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes with the vocabulary in a ``tokenizer.json`` text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = _byte_letters()
        ids = parts["model"]["vocab"]
        spelled = {token: "".join(chr(letters[c]) for c in token) for token in ids}
        self.special = {t["content"]: struct.pack("<I", t["id"]) for t in parts["added_tokens"]}
        self.bytes = {i: spelled[token].encode("latin-1") for token, i in ids.items()}
        self.bytes |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
        self.rank = dict.fromkeys(ids.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole, halves = ids[left + right], (ids[left], ids[right])
            self.merged[halves] = rank
            if self.rank[whole] < 0:
                self.rank[whole], self.halves[whole] = rank, halves
        self.endings = ahocorasick.Automaton()
        for token, i in ids.items():
            self.endings.add_word(spelled[token], (i, len(spelled[token])))
        self.endings.make_automaton()
        self.stops = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words = _Words(self)

    def can_follow(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged together.

        Undo the later merge beside the border, step by step; a pair across the border that would have been
        merged before that step shows that they don't.
        """
        before = len(self.merged)
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                before, right = self.rank[right] + 1, self.halves[right][0]
            else:
                return True

    def word_ids(self, word: bytes) -> list[int]:
        last, starts, pairs = [-1] * len(word), [0] * len(word), self.pairs
        for end, (token, length) in self.endings.iter(word.decode("latin-1")):
            if last[end] >= 0:
                continue
            start = end - length
            if start >= 0:
                if (before := last[start]) < 0:
                    continue
                if (fits := pairs.get((before, token))) is None:
                    if len(pairs) >= CACHED_PAIRS:
                        pairs.clear()
                    fits = pairs[before, token] = self.can_follow(before, token)
                if not fits:
                    continue
            last[end], starts[end] = token, start
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last[end])
            end = starts[end]
        return ids[::-1]

    def split(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return WORDS.findall(text)
        pieces = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pieces]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; names of special tokens give their ids."""
        parts = self.stops.split(text) if self.stops else [text]
        return b"".join(self.special[part] if i % 2 else b"".join(map(self.words.__getitem__, self.split(part))) for i, part in enumerate(parts))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


class _Words(dict):
    """Encoded words, kept while they are short and few; the rest is encoded each time."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = self.encoder.word_ids(raw)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(raw) <= CACHED_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


@lru_cache(maxsize=2)
def encoder_of(definition: str) -> Encoder:
    return Encoder(definition)


def encoded(docs: DataFrame, vocabulary: str, text_col: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with ``token_ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded_text``.

    Without ``decode`` the last one is null.

    ``vocabulary`` is the path of a byte-level ``tokenizer.json`` that the driver can read; its few MB are sent
    to every executor once. Null counts as empty. Columns that bear one of the new names are replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.select(*[c for c in docs.columns if c not in ("token_ids", "n_tokens", "decoded_text")])
    position = kept.columns.index(text_col)
    schema = kept.withColumns({"token_ids": F.lit(b""), "n_tokens": F.lit(0).cast("long"), "decoded_text": F.lit("")}).schema
    for field in schema.fields[-3:]:
        field.nullable = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(definition.value)
        for part in slices(batches):
            ids = [encoder.encode(text or "") for text in part.column(position).to_pylist()]
            new = [pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(encoder.decode, ids) if decode else [None] * len(ids), pa.string())]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], schema.names)

    return kept.mapInArrow(run, schema)
