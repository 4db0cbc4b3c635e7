"""Exact copies by progressive refinement: length, then a hash of the beginning, then a hash of the whole text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.batches import sent_whole_if_small

PREFIX_CHARS = 128


def _normalised(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def text_digest(text: Column) -> Column:
    """SHA-256 in hex of the normalised text."""
    return F.sha2(_normalised(text), 256)


# Groups of equal texts up to which all of them are sent to every executor, at about 200 bytes each.
BROADCAST_GROUPS = 100_000


def _suspects(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text_sha256)`` of the rows that share their text's length and beginning with another row.

    Only small keys are shuffled: lengths are counted first, then beginnings among the lengths that occur
    twice. The whole text is hashed only where both are shared.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        text.alias("text"),
        F.octet_length(text).alias("length"),
        F.xxhash64(_normalised(F.substring(text, 1, PREFIX_CHARS))).alias("beginning"),
    )
    beginnings = rows.groupBy("length", "beginning").agg(F.count("*").alias("n")).checkpoint()
    lengths = beginnings.groupBy("length").agg(F.sum("n").alias("n")).where("n > 1").select("length")
    shared = beginnings.where("n > 1").join(lengths, "length", "left_semi").select("length", "beginning").checkpoint()
    same_start = rows.join(sent_whole_if_small(shared), ["length", "beginning"], "left_semi")
    return same_start.select("id", text_digest(F.col("text")).alias("text_sha256"))


def _groups(suspects: DataFrame) -> DataFrame:
    groups = suspects.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return sent_whole_if_small(groups.where("group_size > 1").checkpoint(), BROADCAST_GROUPS)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(text_sha256, keep_id, group_size)`` for every text that occurs at least twice.

    Of equal texts the largest id is kept. The groups are sent whole where they are few, so a text with a third of
    all rows does not gather them in one task.
    """
    return _groups(_suspects(docs, id_col, text_col))


def surplus_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id)`` of every row whose text is kept by another row with a larger id. Ids must differ; a struct will do."""
    suspects = _suspects(docs, id_col, text_col).checkpoint()
    return suspects.join(_groups(suspects), "text_sha256").where("id != keep_id").select("id")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Null and empty texts are equal to each other. Rows that repeat an id share its fate. Where no row of a
    group has an id, all of them are kept. Other columns of ``docs`` play no part.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"))
    marked = rows.join(groups, "text_sha256", "left").withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
    marked = marked.withColumn("keep_id", F.when(F.col("group_size") == 1, F.col("doc_id")).otherwise(F.col("keep_id")))
    return marked.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
