"""Conversations as one training text each, with typed content parts, reversible escapes and a loss mask.

A turn is written as ``<|im_start|>role``, a line break, its content and ``<|im_end|>``. Attachments stand in
the content as ordered placeholders. Whatever looks like a control string inside a text gets a backslash more,
which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE_BREAK = "<|newline|>"
PART_TYPE = "array<struct<kind: string, text: string, reference: string, amount: double>>"
# Tokens that a model spends on one unit of an attachment: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 1024}


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_parts(text: Column) -> Column:
    """A plain text as the only part of its turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("reference"), F.lit(None).alias("amount"))).cast(PART_TYPE)


def _visited(part: Column) -> Column:
    """What a part leaves in the text: itself, or the placeholder of its kind; unknown kinds leave their name."""
    return F.when(part["kind"] == "text", escaped(part["text"])).otherwise(F.concat(F.lit("<|"), _kind(part), F.lit("|>")))


def _kind(part: Column) -> Column:
    return F.regexp_replace(F.coalesce(part["kind"], F.lit("unknown")), "[^a-z_]", "_")


def _reference(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, per_unit in TOKENS_PER_UNIT.items():
        tokens = F.when(part["kind"] == kind, F.ceil(F.coalesce(part["amount"], F.lit(1.0)) * per_unit)).otherwise(tokens)
    return F.struct(_kind(part).alias("kind"), part["reference"].alias("reference"), tokens.cast("long").alias("tokens"))


def formatted_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", parts: Column | None = None
) -> DataFrame:
    """``(conv_id, formatted, loss_spans, attachments, attachment_tokens)``, one row per conversation.

    ``parts`` is a column of ``PART_TYPE``; without it the column ``text`` is each turn's only part. Turns stand
    in order of ``turn_col``, those with equal numbers by role and content, null first. Null roles and texts are
    empty. ``loss_spans`` holds start and length, in code points, of the contents that assistants wrote.
    ``attachments`` lists kind, reference and expanded tokens in the order of the placeholders.
    """
    parts = F.coalesce(text_parts(F.col("text")) if parts is None else parts, F.array().cast(PART_TYPE))
    attached = F.transform(F.filter(parts, lambda p: ~p["kind"].eqNullSafe(F.lit("text"))), _reference)
    rows = turns.select(
        F.col(conv_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visited), "").alias("content"),
        attached.alias("attached"),
    )
    opening = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(LINE_BREAK)), F.lit("\n"))
    rows = rows.withColumn("opening", opening).withColumn("written", F.concat("opening", "content", F.lit(END + "\n")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    before = F.coalesce(F.sum(F.length("written")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn("start", before + F.length("opening") + 1)
    span = F.when(F.col("role") == "assistant", F.struct("start", F.length("content").cast("long").alias("length")))
    turn = F.struct("place", "written", span.alias("span"), "attached")
    told = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return told.select(
        "conv_id",
        F.array_join("turns.written", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        F.flatten("turns.attached").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda total, n: total + n))


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>`` as it was before formatting; attachments remain placeholders."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1 << 30)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.regexp_extract(piece, r"(?s)^[^\n]*\n(.*)<\|im_end\|>", 1)
        return F.struct(unescaped(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescaped(text).alias("text"))

    return F.transform(pieces, turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
