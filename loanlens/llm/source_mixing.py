"""Mix sources to target weights by splitting exact block quotas among output shards.

Each source is a line of words on which its documents stand in a random but repeatable order. The mix takes
the line from its start, and from its start again where the target is above the source's size. The line is cut
into blocks; a tree of multivariate hypergeometric draws splits every source's quota of blocks among the
shards. Any task can walk the tree by itself, since each draw depends only on the seed and the node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.llm.batches import WORD_PATTERN, numbered, sent_whole_if_small

WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 2_000
SHARD_WORDS = 4_000_000
# Documents of a source whose order is settled in one task.
STRETCH_ROWS = 100_000
SEED = 20240607


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, place, target)`` from ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and share 150 % of all words. No source is
    taken more than twice; what it can't give is shared again by weight. In order of size over weight, the
    sources before a certain one are taken twice, and those from it on share the rest by weight.
    """
    placed = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double")
    most = F.col("source_size").cast("double") * MAX_REPEATS
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = Window.partitionBy()
    ranked = placed.withColumn("weight", weight).withColumn("most", most).select(
        "*",
        (F.sum("source_size").over(everything) * (SHARE_PERCENT / 100)).alias("wanted"),
        F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("given"),
        F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("weights_left"),
    )
    level = (F.col("wanted") - F.col("given")) / F.col("weights_left")
    ranked = ranked.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    ranked = ranked.withColumn("level", F.min_by("level", F.when(F.col("level").isNotNull(), F.col("most") / F.col("weight"))).over(everything))
    target = F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
    return ranked.select("source", "source_size", "place", target.alias("target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """``(doc_id, source, size, source_size, place, target, start, draws)`` for every row of ``docs``; see ``row_plan``."""
    rows = docs.select(F.lit(0).alias("row"), F.struct(id_col, text_col, source_col).alias("doc"))
    return row_plan(rows, id_col, text_col, source_col, seed).drop("row")


def row_plan(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """``(row, doc_id, source, size, source_size, place, target, start, draws)`` for every row of ``(row, doc)``.

    ``draws`` says how often the mix takes the document: whenever its middle word lies before the target on
    its source's line. So each source misses its target by half a document at most.
    """
    doc_id, source, text = (F.col("doc")[c] for c in (id_col, source_col, text_col))
    # The text is part of the key, so that rows without an id or with the same one are spread and ordered too.
    key = F.xxhash64(F.lit(seed), doc_id, text)
    rows = rows.select("row", doc_id.alias("doc_id"), source.alias("source"), word_count(text).alias("size"), key.alias("key")).checkpoint()
    stretches = max(1, -(-rows.count() // STRETCH_ROWS))
    rows = rows.withColumn("stretch", F.pmod(F.shiftrightunsigned("key", 20), F.lit(stretches)))
    totals = rows.groupBy("source", "stretch").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0)))
    totals = totals.join(targets, totals["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    totals = totals.select(F.col("source").alias("of"), F.col("stretch").alias("at"), "offset", "source_size", "place", "target")
    placed = rows.join(totals, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
    inside = Window.partitionBy("place", "stretch").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
    middle = F.col("start") + F.col("size") / 2
    draws = sum(((middle + F.col("source_size") * k < F.col("target")).cast("int") for k in range(MAX_REPEATS)), F.lit(0))
    return placed.select("row", "doc_id", "source", "size", "source_size", "place", "target", "start", draws.alias("draws"))


@lru_cache(maxsize=100_000)
def _left_quota(seed: int, node: int, quota: tuple[int, ...], taken: int) -> np.ndarray:
    draw = np.random.default_rng([seed, node])
    return draw.multivariate_hypergeometric(np.array(quota), taken, method="marginals")


def deal_blocks(places: np.ndarray, blocks: np.ndarray, quota: tuple[int, ...], shards: int, seed: int) -> np.ndarray:
    """The shard of each (source place, block). Every shard gets an equal number of blocks, give or take one."""
    shard = np.zeros(len(places), np.int64)
    todo = [(1, 0, shards, quota, np.arange(len(places)), blocks.copy())]
    while todo:
        node, first, last, left_over, rows, rest = todo.pop()
        if last - first == 1 or not len(rows):
            shard[rows] = first
            continue
        middle = (first + last) // 2
        left = _left_quota(seed, node, left_over, sum(left_over) * (middle - first) // (last - first))
        goes_left = rest < left[places[rows]]
        right = tuple(int(a - b) for a, b in zip(left_over, left, strict=True))
        todo.append((2 * node, first, middle, tuple(map(int, left)), rows[goes_left], rest[goes_left]))
        rows, rest = rows[~goes_left], rest[~goes_left]
        todo.append((2 * node + 1, middle, last, right, rows, rest - left[places[rows]]))
    return shard


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED, stored: bool = False
) -> DataFrame:
    """``docs`` as the mix takes them: a row for each time, all columns unchanged, shuffled within shards.

    Documents that the mix leaves out are absent, those above their source's size appear twice.
    ``stored`` is that of ``numbered``.
    """
    rows = numbered(docs, stored)
    return mixed_rows(rows, row_plan(rows, id_col, text_col, source_col, seed).checkpoint(), seed).select("doc.*")


def mixed_rows(rows: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """``(row, doc)`` as the mix takes them, from all such rows and their checkpointed ``row_plan``."""
    plan = plan.where("draws > 0")
    quotas = {r.place: -(-int(r.target) // BLOCK_WORDS) + 1 for r in plan.groupBy("place").agg(F.max("target").alias("target")).collect()}
    quota = tuple(quotas.get(place, 0) for place in range(max(quotas, default=0) + 1))
    shards = max(1, round(sum(quota) * BLOCK_WORDS / SHARD_WORDS))

    def run(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            blocks = np.minimum(part.middle.to_numpy() // BLOCK_WORDS, np.array(quota)[part.place] - 1)
            yield part[["taken", "order"]].assign(shard=deal_blocks(part.place.to_numpy(), blocks, quota, shards, seed))[["taken", "shard", "order"]]

    turn = F.explode(F.sequence(F.lit(0), F.col("draws") - 1)).alias("turn")
    draws = plan.select(F.col("row").alias("taken"), "doc_id", "place", "start", "size", "source_size", turn)
    draws = draws.withColumn("middle", (F.col("start") + F.col("size") / 2 + F.col("turn") * F.col("source_size")).cast("long"))
    # Row numbers may differ between runs; places on the line don't.
    draws = draws.withColumn("order", F.xxhash64(F.lit(seed + 1), "doc_id", "place", "middle"))
    dealt = draws.mapInPandas(run, "taken long, shard long, order long").checkpoint()
    # The narrow table goes to the texts where it is small, so that they move only once: to the task of their shard.
    mixed = rows.join(sent_whole_if_small(dealt), F.col("row") == F.col("taken"))
    return mixed.repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("order").select("row", "doc")
