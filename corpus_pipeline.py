"""From raw documents to token ids: filter, drop copies and near copies, mix sources, encode.

Each stage takes the session, the documents that the stage before it kept, as read from Parquet files, and the folder
of tables. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import numbered, sent_whole_if_small
from loanlens.llm.byte_pair_encoding import encoded
from loanlens.llm.exact_duplicates import surplus_copies
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.quality_rules import good_documents, prose_limits
from loanlens.llm.queries import vocabulary_path
from loanlens.llm.source_mixing import mixed_documents
from loanlens.session import new_output_path
from loanlens.sources.tables import read_table


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of ``(row, doc)`` whose row number is not among the dropped ones. Ids play no part, since rows may share or lack them."""
    return rows.join(sent_whole_if_small(dropped.checkpoint()), "row", "left_anti").select("doc.*")


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive, incompressible and cluttered documents."""
    return good_documents(docs, limits=prose_limits(docs, read_table(spark, tables_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep the row with the largest id."""
    rows = numbered(docs, stored=True)
    named = rows.select(F.struct("doc.doc_id", "row").alias("key"), "doc.text")
    return _without(rows, surplus_copies(named, "key").select("id.row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep one row."""
    rows = numbered(docs, stored=True)
    return _without(rows, near_duplicates(rows.select("row", "doc.text"), "row").where("not kept").select(F.col("doc_id").alias("row")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents up to its target, some of them twice, shuffled within shards."""
    return mixed_documents(docs, stored=True)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text."""
    return encoded(docs, vocabulary_path(), decode=False).select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
