"""Shared pieces of the text operators: Arrow slices, word and shingle hashes, size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows handled at once inside a task, so that memory follows a few texts, not a whole Arrow batch.
SLICE_ROWS = 256
# Most rows of a side that is sent whole to every executor (16 bytes a row in Spark's map of long keys).
BROADCAST_ROWS = 500_000
# The characters that separate words are ASCII white space, which bytes.split() uses too.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection, so distinct values stay distinct)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """One hash for each run of ``width`` words in order; a shorter text is one run; no words, no runs."""
    hashes = word_hashes(words)
    width = min(width, len(hashes))
    runs = np.full(len(hashes) - width + 1 if width else 0, width, np.uint64)
    for offset in range(width):
        runs = scrambled(runs * np.uint64(3) + hashes[offset : offset + len(runs)])
    return runs


def sent_whole_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast where a count proves the side small; else Spark shuffles both sides.

    Counting runs ``df``, so pass a checkpointed or written one.
    """
    return F.broadcast(df) if df.count() <= rows else df


# Bits of a row's number that hold its place in its file; the rest number the file.
PLACE_BITS = 36


def numbered(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``(row, doc)``: every row of ``docs`` whole, with a number of its own that stays the same.

    ``stored`` says that ``docs`` are the rows of Parquet files as they were read: the files are numbered by name
    and the rows by their places in them. Other rows are written down with their numbers.
    """
    doc = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    if not stored:
        return docs.select(F.monotonically_increasing_id().alias("row"), doc).checkpoint()
    files = docs.select(F.col("_metadata.file_path").alias("file")).distinct()
    files = files.withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long")).checkpoint()
    rows = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"), doc)
    return rows.join(sent_whole_if_small(files), "file").select((F.shiftleft("number", PLACE_BITS) + F.col("place")).alias("row"), "doc")
