"""The text operators applied to whole tables: each function takes the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import numbered
from loanlens.llm.byte_pair_encoding import encoded
from loanlens.llm.chat_format import formatted_conversations, read_loss_text, read_turns
from loanlens.llm.exact_duplicates import exact_duplicates
from loanlens.llm.licence_scan import licence_notices
from loanlens.llm.main_text import extracted_pages
from loanlens.llm.near_duplicates import near_duplicates
from loanlens.llm.quality_rules import prose_limits, quality_statistics
from loanlens.llm.secret_scan import KINDS, secret_spans
from loanlens.llm.source_mixing import mixed_rows, row_plan, word_count
from loanlens.llm.toxicity import toxicity_scores, train
from loanlens.llm.url_filter import url_verdicts
from loanlens.llm.whitening import whitened_vectors
from loanlens.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words of it that are in the mix."""
    rows = numbered(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"), stored=True)
    plan = row_plan(rows).checkpoint()
    mixed = mixed_rows(rows, plan).select("row", word_count(F.col("doc.text")).alias("words"))
    taken = mixed.groupBy("row").agg(F.sum("words").alias("taken"), F.count("*").cast("int").alias("times"))
    found = plan.drop("draws").join(taken, "row", "left").na.fill(0, ["taken", "times"])
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", F.col("times").alias("draws"))


def run_quality_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: repetition counts, compression and whether it is kept."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_statistics(docs, limits=prose_limits(docs, read_table(spark, tables_dir, "labels")))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of equal texts and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its group of near copies and whether it is the one that stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def run_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its token ids, and a digest of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    out = encoded(docs, vocabulary_path())
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def run_licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the licence that a passage in it names, and all such passages."""
    return licence_notices(read_table(spark, tables_dir, "documents"))


def run_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: host, path, the rule that fits and whether the page is allowed."""
    return url_verdicts(read_table(spark, tables_dir, "pages"))


def _places(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: secrets of each known kind, a digest of their places, and all places with random strings."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(of_kind, KINDS[:-1]), F.sha2(_places(known), 256).alias("base_sha256"), _places(F.col("secrets")).alias("spans"))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: toxicity by a model that never saw the held-out quarter of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "worst_sentence", "worst_score")


def run_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: its article as plain text."""
    return extracted_pages(read_table(spark, tables_dir, "pages"))


def run_whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector and component: its whitened value. A deviation that 64 bits don't hold is null."""
    out = whitened_vectors(read_table(spark, tables_dir, "embeddings"))
    return out.withColumn("deviation", F.col("deviation").try_cast("long"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what can be read back from its formatted text, as counts and digests."""
    told = formatted_conversations(turns)
    told = told.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
