"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every anchor is compared with every row, block against block. A block keeps its vectors by dimension. An anchor
reads the dimensions in which it is largest first; what the others can still add, at least and at most, rules rows
out long before all dimensions are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.vectors import as_matrix, with_whole_vectors
from loanlens.session import stored

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these shares of its positive's score.
LEAST_PERCENT, MOST_PERCENT = 50, 95
# Numbers that a block holds at most, and the fewest rows worth a block of their own.
BLOCK_CELLS = 1 << 23
LEAST_BLOCK_ROWS = 4096
# Dimensions read between two looks at what can be ruled out.
STEP = 16


class Block:
    """Rows of one piece of work, their vectors stored dimension by dimension."""

    def __init__(self, rows: pa.Table, dims: int, largest: int):
        vectors = as_matrix(rows["x"], dims)
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        # Doubles are exact up to 2**53 and faster to multiply.
        exact = dims * largest * int(np.abs(vectors).max(initial=0)) < 2**53
        self.columns = np.ascontiguousarray(vectors.T.astype(np.float64 if exact else np.int64))
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, candidates: np.ndarray, open_: Callable[[np.ndarray, np.ndarray], np.ndarray]):
        """Exact scores of the candidates that ``open_(lowest, highest)`` never ruled out: ``(rows, scores)``."""
        anchor = anchor.astype(self.columns.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.least, anchor * self.most])[:, order]
        none = np.zeros(1, ends.dtype)
        lowest, highest = (np.concatenate([side[::-1].cumsum()[::-1], none]) for side in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(candidates), self.columns.dtype)
        for start in range(0, len(order), STEP):
            now = order[start : start + STEP]
            scores += anchor[now] @ self.columns[np.ix_(now, candidates)]
            done = min(start + STEP, len(order))
            left = open_(scores + lowest[done], scores + highest[done])
            if not left.all():
                candidates, scores = candidates[left], scores[left]
        return candidates, scores.astype(np.int64)


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _last_of_best(values: np.ndarray, count: int) -> float:
    return np.partition(values, -count)[-count] if len(values) >= count else -np.inf


def _positives(block: Block, anchors: pa.Table, vectors: np.ndarray, count: int) -> Iterator[tuple]:
    """The best rows of the anchor's own label."""
    same = {label: np.flatnonzero(block.labels == label) for label in np.unique(block.labels)}
    for anchor, own, label, vector in zip(anchors["number"].to_pylist(), anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), vectors, strict=True):
        rows = same.get(label, np.zeros(0, np.int64))
        rows, scores = block.scan(vector, rows[block.ids[rows] != own], lambda low, high: high >= _last_of_best(low, count))
        for i in _best(block.ids[rows], scores, count):
            yield anchor, 0, int(block.ids[rows[i]]), int(scores[i])


def _negatives(block: Block, anchors: pa.Table, vectors: np.ndarray, count: int, least: int, most: int) -> Iterator[tuple]:
    """The best rows of other labels in the window below each positive's score."""
    other = {label: np.flatnonzero(block.labels != label) for label in set(anchors["label"].to_pylist())}
    for anchor, own, label, scores_above, vector in zip(
        anchors["number"].to_pylist(), anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["scores"].to_pylist(), vectors, strict=True
    ):
        windows = [(-(-least * score // 100), most * score // 100, score) for score in scores_above]

        def open_(low: np.ndarray, high: np.ndarray, windows: list = windows) -> np.ndarray:
            left = np.zeros(len(low), bool)
            for bottom, top, _ in windows:
                if bottom <= top:
                    surely = low[(low >= bottom) & (high <= top)]
                    left |= (low <= top) & (high >= max(bottom, _last_of_best(surely, count)))
            return left

        rows = other[label]
        rows, scores = block.scan(vector, rows[block.ids[rows] != own], open_)
        for bottom, top, score in windows:
            inside = np.flatnonzero((scores >= bottom) & (scores <= top))
            for i in inside[_best(block.ids[rows[inside]], scores[inside], count)]:
                yield anchor, score, int(block.ids[rows[i]]), int(scores[i])


def _compared(rows: DataFrame, anchors: DataFrame, blocks: int, packs: int, dims: int, find: Callable, *settings: int) -> DataFrame:
    """``(anchor, above, vec_id, score)``: what ``find`` yields for each block of rows against each pack of anchors."""

    def run(of_rows: pa.Table, of_anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(of_rows) and len(of_anchors):
            vectors = as_matrix(of_anchors["x"], dims)
            found = list(find(Block(of_rows, dims, int(np.abs(vectors).max(initial=0))), of_anchors, vectors, *settings))
        columns = list(zip(*found, strict=True)) or [[], [], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "above", "vec_id", "score"])

    spread = lambda number, parts: F.pmod(F.xxhash64(number), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    # New names for the columns, since anchors and rows come from one table.
    left = rows.select(*[F.col(c).alias(c) for c in ("vec_id", "label", "x")], spread("number", blocks).alias("block"), every(packs).alias("pack"))
    right = anchors.select("*", spread("number", packs).alias("pack"), every(blocks).alias("block"))
    pieces = left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack"))
    return pieces.applyInArrow(run, "anchor long, above long, vec_id long, score long")


def _first(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each anchor and window over all blocks, with their rank."""
    by_score = Window.partitionBy("anchor", "above").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    id_col: str = "vec_id",
    vec_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each anchor and positive.

    Scores are inner products of the vectors taken as ``floor(256 c)``; ties go to the smaller id. The positives of
    an anchor are its best rows of the same label. Their negatives are the best rows of other labels that score
    from ``least_percent`` to ``most_percent`` of the positive. Rows without an id or a label, and vectors that are
    null or hold a null or non-finite entry, take no part; a shorter vector counts as ending in zeros. A row with
    the anchor's own id is never paired with it. An anchor id that is repeated gets the pairs of each of its rows. Other columns
    play no part.
    """
    usable, dims = with_whole_vectors(vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vec_col)
    rows = usable.select(
        F.monotonically_increasing_id().alias("number"),
        F.col(id_col).cast("long").alias("vec_id"),
        F.col(label_col).cast("long").alias("label"),
        "x",
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = stored(rows, "whole-vectors")
    anchors = rows.where("is_anchor").select("number", "vec_id", "label", "x")
    most_rows = max(1, BLOCK_CELLS // max(1, dims))
    count, anchor_count = rows.count(), anchors.count()
    # As many blocks as there are tasks at once, if they are worth it, and as many as memory asks for.
    blocks = max(1, -(-count // most_rows), min(rows.sparkSession.sparkContext.defaultParallelism, -(-count // LEAST_BLOCK_ROWS)))
    packs = max(1, -(-anchor_count // most_rows))
    best = stored(_first(_compared(rows, anchors, blocks, packs, dims, _positives, positives), positives), "positives")
    scores = best.groupBy("anchor").agg(F.collect_set("score").alias("scores")).withColumnRenamed("anchor", "number")
    found = _compared(rows, anchors.join(scores, "number"), blocks, packs, dims, _negatives, negatives, least_percent, most_percent)
    found = _first(found, negatives).select("anchor", F.col("above").alias("score"), "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = best.select("anchor", F.col("vec_id").alias("positive_id"), "score").join(found, ["anchor", "score"])
    named = pairs.join(anchors.select(F.col("number").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", F.col("score").alias("positive_score"), "negative_score")
