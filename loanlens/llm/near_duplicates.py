"""Near-duplicate documents by HyperMinHash sketches, banding and exact confirmation.

A document is the set of its distinct runs of five words. Its sketch holds, for each of 252 buckets, the
leading-zero count and a few mantissa bits of the smallest hash that fell there: one byte a bucket. Documents
that agree on six neighbouring registers meet, sketches are compared with a correction for chance agreement,
and what passes is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.components import connected_components
from loanlens.llm.batches import sent_whole_if_small, shingle_hashes, slices, scrambled

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# 42 bands of 6 registers: a pair at the limit of 0.75 shares a band with probability 0.9997.
REGISTERS, BAND = 252, 6
MANTISSA_BITS = 4
# Two unrelated minima agree in leading zeros with probability up to 1/3, and then in the mantissa in 1/16.
CHANCE = 1 / 3 / (1 << MANTISSA_BITS)
# An estimate from 252 registers has a deviation of 0.027 at 0.75; pairs up to 4.5 of them below go on.
SLACK = 4.5 * 0.027
# Texts compared with each other in one piece of work. Larger groups are dealt into blocks first; sketches alone then
# tell which documents of different blocks are still to be compared.
BLOCK_ROWS = 256


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One byte for each register: leading-zero count above, mantissa bits below.

    Each round throws every shingle into a bucket anew. A bucket keeps the smallest value of the first round
    that reached it, so small sets fill all registers too and equal registers stay as likely as sets are alike.
    """
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    first, rounds = 0, max(1, 2048 // len(shingles))
    while (least == np.iinfo(np.uint64).max).any():
        numbers = np.arange(first, first + rounds, dtype=np.uint64)
        thrown = scrambled(shingles[None, :] ^ scrambled(numbers + np.uint64(1))[:, None])
        values = (numbers[:, None] << np.uint64(44)) | (thrown >> np.uint64(20))
        np.minimum.at(least, (thrown & np.uint64(0xFFFFF)).ravel() % np.uint64(REGISTERS), values.ravel())
        first += rounds
    mantissa, exponent = np.frexp((least & np.uint64((1 << 44) - 1)).astype(np.float64))
    zeros = np.clip(44 - exponent, 0, 15)
    bits = np.where(mantissa > 0, (mantissa - 0.5) * (2 << MANTISSA_BITS), 0)
    return (zeros * (1 << MANTISSA_BITS) + bits.astype(np.int64)).astype(np.uint8)


def estimated_similarity(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one sketch against rows of sketches, less the agreement that chance gives."""
    return ((sketches == other).mean(axis=1) - CHANCE) / (1 - CHANCE)


def shingle_set(text: str | None) -> np.ndarray:
    return np.unique(shingle_hashes((text or "").encode().lower().split(), SHINGLE_WORDS))


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, set_key, sketch)`` per row; ``set_key`` is equal for equal sets.

    Only A-Z are lower-cased. A null or wordless text has no shingles and a null ``set_key`` and ``sketch``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [shingle_set(text) for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part["doc_id"].cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_key", "sketch"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch binary")


def _meetings(classes: DataFrame) -> DataFrame:
    """``(leader, doc_id)``: documents that share a band, under the smallest id of each band's group."""
    band = F.expr(
        f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> xxhash64(i, substring(sketch, i * {BAND} + 1, {BAND})))"
    )
    bands = classes.select("doc_id", F.explode(band).alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    met = bands.join(shared.where("leader < last").select("band", "leader"), "band")
    return met.select("leader", "doc_id").distinct()


def _block_sizes(met: DataFrame) -> DataFrame:
    """``(leader, blocks)`` of the groups that take more than one block."""
    sizes = met.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    return sent_whole_if_small(sizes.where("blocks > 1").checkpoint())


def _first_work(met: DataFrame, large: DataFrame) -> DataFrame:
    """Deal each leader's group into blocks, each with the leader in it, so that what resembles it is linked at once."""
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.array(F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    block = F.explode(F.when(F.col("doc_id") == F.col("leader"), F.sequence(F.lit(0), blocks - 1)).otherwise(own))
    rows = met.join(large, "leader", "left").select("leader", "doc_id", block.alias("block"))
    return rows.select("doc_id", F.col("doc_id").alias("component"), F.lit(0).alias("block"), F.xxhash64("leader", "block").alias("work"))


def _remaining_work(met: DataFrame, large: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of blocks for what the first blocks left apart in large groups.

    Documents of a group's largest component are not compared with each other again. A group that has become one
    component is done.
    """
    rows = met.join(large.select("leader"), "leader").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = rows.select("leader", "doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    parts = rows.groupBy("leader", "component").agg(F.count("*").alias("n"))
    groups = parts.groupBy("leader").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n")).where("n > main.n")
    blocks = lambda n: F.ceil(n / BLOCK_ROWS).cast("int")
    groups = groups.select(
        "leader", F.col("main.component").alias("main"), blocks(F.col("main.n")).alias("of_main"), blocks(F.col("n") - F.col("main.n")).alias("of_rest")
    )
    in_main, place = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    block = F.when(in_main, F.col("of_rest") + F.pmod(place, "of_main")).otherwise(F.pmod(place, "of_rest")).cast("int")
    last = F.when(in_main, F.col("of_rest")).otherwise(F.col("of_rest") + F.col("of_main")) - 1
    rows = rows.join(sent_whole_if_small(groups.checkpoint()), "leader").withColumn("block", block)
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return rows.select("doc_id", "component", "block", F.xxhash64("leader", F.least("block", "other"), F.greatest("block", "other")).alias("work"))


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Each piece of work with its columns, whose rows arrive together."""
    rows = (row for part in slices(batches) for row in zip(*(column.to_pylist() for column in part.columns), strict=True))
    for work, group in groupby(rows, key=lambda row: row[0]):
        yield work, list(zip(*group, strict=True))[1:]


def _alike(components: np.ndarray, blocks: np.ndarray, prints: tuple) -> Iterator[tuple[int, int]]:
    """Places of the pairs whose sketches are alike. ``components`` may change between pairs; equal ones are left out.

    Documents of one block are compared only where the piece has no other block.
    """
    table = np.frombuffer(b"".join(prints), np.uint8).reshape(len(prints), REGISTERS)
    two_blocks = blocks.min() != blocks.max()
    for i in range(len(prints) - 1):
        apart = components[i + 1 :] != components[i]
        if two_blocks:
            apart &= blocks[i + 1 :] != blocks[i]
        others = np.flatnonzero(apart) + i + 1
        for j in others[estimated_similarity(table[others], table[i]) >= MIN_SIMILARITY_PERCENT / 100 - SLACK]:
            if components[i] != components[j]:
                yield i, int(j)


def _with_likeness(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each piece whose sketch is like that of a document in another component."""
    for work, (ids, components, blocks, prints) in _pieces(batches):
        places = sorted({place for pair in _alike(np.array(components), np.array(blocks), prints) for place in pair})
        if places:
            columns = [[work] * len(places), *([column[k] for k in places] for column in (ids, components, blocks))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))], ["work", "doc_id", "component", "block"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each piece of work; those implied by others are left out."""
    for _, (ids, components, blocks, prints, texts) in _pieces(batches):
        cluster, sets, links = np.array(components), {}, []
        for i, j in _alike(cluster, np.array(blocks), prints):
            for k in (i, j):
                if k not in sets:
                    sets[k] = shingle_set(texts[k])
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * common >= MIN_SIMILARITY_PERCENT * (len(sets[i]) + len(sets[j]) - common):
                cluster[cluster == cluster[j]] = cluster[i]
                links.append((ids[i], ids[j]))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links, strict=True)], ["a", "b"])


def _together(work: DataFrame, columns: list[str]) -> DataFrame:
    return work.repartition("work").sortWithinPartitions("work").select("work", "doc_id", "component", "block", *columns)


def _links(work: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links within the pieces of ``work``. Only texts that take part are sent."""
    involved = sent_whole_if_small(work.select("doc_id").distinct().checkpoint())
    rows = work.join(texts.join(involved, "doc_id", "left_semi").join(classes, "doc_id"), "doc_id")
    return _together(rows, ["sketch", "text"]).mapInArrow(_confirmed, "a long, b long").checkpoint()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of similarity 0.75 or more, and the document that
    bears it is kept. Documents with equal sets count as one until the end, so a large group of copies costs
    one comparison. A text without words is linked with nothing. Rows that repeat an id share its fate; a row
    without an id is kept and links nothing. Other columns of ``docs`` play no part.
    """
    prints = sketches(docs, id_col, text_col).checkpoint()
    classes = (
        prints.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
        .checkpoint()
    )
    met = _meetings(classes).checkpoint()
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    large = _block_sizes(met)
    links = _links(_first_work(met, large).checkpoint(), texts, classes)
    found = connected_components(links)
    if not large.isEmpty():
        compared = _together(_remaining_work(met, large, found).join(classes, "doc_id"), ["sketch"])
        alike = compared.mapInArrow(_with_likeness, "work long, doc_id long, component long, block int").checkpoint()
        more = _links(alike, texts, classes)
        found = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))
    found = found.withColumnRenamed("node", "class_id")
    members = classes.select("set_key", F.col("doc_id").alias("class_id"))
    members = members.join(found, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return prints.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
