"""Document quality from repetition rules and zstandard compression bands."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.batches import shingle_hashes, slices
from loanlens.session import stored

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
CHUNK_BYTES = 4096
# A shorter rest at the end says too little by itself and belongs to the chunk before it.
LEAST_CHUNK_BYTES = 1024
# Original over compressed size: (from this many bytes, least allowed, most allowed). Short texts hold few
# repeats and pay for the frame, so they compress less; below the least a text is noise, above the most it
# repeats itself.
DOCUMENT_BANDS = ((0, 0.8, 4.0), (256, 1.1, 4.5), (1024, 1.25, 5.0), (4096, 1.35, 6.0), (16384, 1.4, 7.0))
CHUNK_BANDS = ((LEAST_CHUNK_BYTES, 1.15, 8.0), (4096, 1.2, 9.0))
# Encoded or random letters compress less than any prose in them: (from this many bytes, least allowed). Scripts
# beyond ASCII start with more different bytes, so these limits hold only where such bytes are few.
LETTER_BANDS = ((0, 0.8), (128, 1.0), (160, 1.09), (192, 1.13), (256, 1.2), (384, 1.27), (512, 1.35), (1024, 1.45))
MAX_OTHER_BYTES = 0.15
# Few different letters compress well even at random, as in hexadecimal text. But in language some letters follow
# each other often: equal pairs are more frequent than chance makes them, by this factor at least. Texts in which
# chance makes fewer equal pairs than the second number are too short to tell.
LEAST_PAIR_FACTOR = 1.3
LEAST_CHANCE_PAIRS = 100
# A document fails if more than this share of its chunks lies outside their band.
MAX_BAD_CHUNKS = 0.34

# Fewest good documents, by their labels, that the limits for prose are fitted on.
LEAST_DOCUMENTS = 200
# A length needs so many of them to have a limit of its own.
LEAST_PER_LENGTH = 15
# Digits of the ratios that the limits follow; exact quantiles hold every distinct value once.
RATIO_DIGITS = 4
# Share of good documents that the limits keep.
KEPT_SHARE = 0.995

STATISTICS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "compression": "double",
    "bad_chunk_share": "double",
    "kept": "boolean",
}


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3)


def _ratio(raw: bytes) -> float:
    return len(raw) / len(_compressor().compress(raw)) if raw else 1.0


def _band(size: int, bands: tuple) -> tuple:
    return bands[bisect_right([start for start, *_ in bands], size) - 1][1:]


def _equal_share(values: np.ndarray) -> float:
    """Share of equal ones among all pairs of two values."""
    counts = np.unique(values, return_counts=True)[1].astype(float)
    return float((counts * (counts - 1)).sum()) / max(1, len(values) * (len(values) - 1))


def _random_letters(raw: bytes, ratio: float) -> bool:
    """Whether a text, mostly of ASCII, is encoded or random rather than written."""
    letters = np.frombuffer(b"".join(raw.split()), np.uint8)
    if np.count_nonzero(letters > 127) > MAX_OTHER_BYTES * len(letters):
        return False
    if ratio < _band(len(raw), LETTER_BANDS)[0]:
        return True
    by_chance = _equal_share(letters) ** 2
    if by_chance * len(letters) ** 2 / 2 < LEAST_CHANCE_PAIRS:
        return False
    return _equal_share(letters[:-1].astype(np.uint16) * 256 + letters[1:]) < LEAST_PAIR_FACTOR * by_chance


class ProseLimits(NamedTuple):
    """The most that good text compresses, at lengths given as binary logarithms of bytes, and its rise beyond the last."""

    lengths: tuple[float, ...]
    ratios: tuple[float, ...]
    rise: float

    def most(self, size: int) -> float:
        length = math.log2(max(size, 1))
        return float(np.interp(length, self.lengths, self.ratios)) + self.rise * max(0.0, length - self.lengths[-1])


def _outside(raw: bytes, ratio: float, bands: tuple, limits: ProseLimits | None) -> bool:
    least, most = _band(len(raw), bands)
    if limits:
        most = min(most, limits.most(len(raw)))
    return not least <= ratio <= most or _random_letters(raw, ratio)


def _chunks(raw: bytes) -> list[bytes]:
    """Pieces of ``CHUNK_BYTES``, the last one up to ``LEAST_CHUNK_BYTES`` longer; none for a text of one piece."""
    starts = range(0, max(1, len(raw) - LEAST_CHUNK_BYTES + 1), CHUNK_BYTES)
    ends = [*starts[1:], len(raw)]
    return [raw[start:end] for start, end in zip(starts, ends, strict=True)] if len(starts) > 1 else []


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``window`` words which the text holds at least twice."""
    if len(words) <= window:
        return 0
    _, which, counts = np.unique(shingle_hashes(words, window), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + window, 1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _base_failed(words: list[bytes], repeats: int) -> bool:
    return len(words) < MIN_WORDS or 100 * repeats > MAX_REPEAT_PERCENT * len(words)


def text_statistics(text: str | None, limits: ProseLimits | None = None) -> tuple:
    """The values of ``STATISTICS`` for one text; null counts as empty."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeats = repeated_words(words)
    base_failed = _base_failed(words, repeats)
    ratio = _ratio(raw)
    chunks = _chunks(raw)
    bad_chunks = sum(_outside(c, _ratio(c), CHUNK_BANDS, limits) for c in chunks) / max(1, len(chunks))
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(raw.count(symbol) for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        repeats,
        base_failed,
        ratio,
        bad_chunks,
        not (base_failed or _outside(raw, ratio, DOCUMENT_BANDS, limits) or bad_chunks > MAX_BAD_CHUNKS),
    )


def prose_limits(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ProseLimits | None:
    """Upper limits of compression, fitted on all documents with ``quality`` 1 in ``labels`` that pass the base rules.

    Text full of symbols or table bars compresses more than prose of its length, but how much prose compresses
    differs between corpora. For each doubling of the length the middle ratio of good documents is taken, and the
    limits lie above these by what ``KEPT_SHARE`` of good documents keep to. Only lengths and ratios are shuffled.
    With under ``LEAST_DOCUMENTS`` such documents there are no limits.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [text.encode() for text in part["text"].to_pylist()]
            passed = [not _base_failed(words, repeated_words(words)) for words in map(bytes.split, texts)]
            texts = [text for text, good in zip(texts, passed, strict=True) if good]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].filter(pa.array(passed, pa.bool_())), pa.array([math.log2(len(t)) for t in texts], pa.float64()), pa.array([round(_ratio(t), RATIO_DIGITS) for t in texts], pa.float64())],
                ["doc_id", "length", "ratio"],
            )

    measured = rows.mapInArrow(run, StructType(rows.schema.fields[:1]).add("length", "double").add("ratio", "double"))
    good = measured.join(labels.where("quality = 1").select("doc_id"), "doc_id", "left_semi").select("length", "ratio")
    # Read back, these few numbers fill few partitions, however many the texts have.
    good = stored(good, "text-lengths")
    return _fitted_limits(good) if good.count() >= LEAST_DOCUMENTS else None


def _fitted_limits(good: DataFrame) -> ProseLimits | None:
    middles = [F.percentile(name, F.lit(0.5)).alias(name) for name in ("length", "ratio")]
    found = good.groupBy(F.floor("length").alias("doubling")).agg(*middles, F.count("*").alias("n")).where(F.col("n") >= LEAST_PER_LENGTH).collect()
    found.sort(key=lambda r: r["doubling"])
    if len(found) < 2:
        return None
    at, middle = [r["length"] for r in found], [r["ratio"] for r in found]
    slopes = [(middle[i + 1] - middle[i]) / (at[i + 1] - at[i]) for i in range(len(at) - 1)]
    usual = F.lit(middle[-1])
    for start, ratio, slope, end in reversed(list(zip(at, middle, slopes, at[1:]))):
        usual = F.when(F.col("length") < end, ratio + slope * (F.col("length") - start)).otherwise(usual)
    above = F.round(F.col("ratio") - usual, RATIO_DIGITS)
    slack = good.where(F.col("length").between(at[0], at[-1])).agg(F.percentile(above, F.lit(KEPT_SHARE))).first()[0]
    return ProseLimits(tuple(at), tuple(ratio + slack for ratio in middle), max(0.0, slopes[-1]))


def quality_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limits: ProseLimits | None = None) -> DataFrame:
    """``doc_id`` and the values of ``STATISTICS`` for every row, in one pass without a shuffle.

    A text fails the base rules with under 20 words or over 30 % of its words in repeated runs of eight. The
    rest is judged by how well zstandard compresses the whole text and its 4 KB chunks, with limits that follow
    the length, and by whether letters follow each other as in language. ``limits`` of ``prose_limits`` make the upper ones
    fit the corpus. Null and empty texts have no words and fail.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = StructType(rows.schema.fields[:1])
    for name, kind in STATISTICS.items():
        schema.add(name, kind)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            columns = zip(*(text_statistics(text, limits) for text in part["text"].to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, columns)], ["doc_id", *STATISTICS])

    return rows.mapInArrow(run, schema)


def good_documents(docs: DataFrame, text_col: str = "text", limits: ProseLimits | None = None) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text passes; null and empty texts don't."""
    position = docs.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array([text_statistics(text, limits)[-1] for text in part.column(position).to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
