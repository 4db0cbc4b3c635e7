"""Secrets in texts: known patterns, and strings that look random to character Markov models.

The models learn which character follows which in values that the patterns found and in ordinary long words. A
string is reported when its transitions are much likelier in random values than in ordinary words.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import bound, running
from loanlens.llm.batches import sent_whole_if_small

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, the group whose length counts, and the least length.
PATTERNS = (("assign", ASSIGNED, 2, 12), ("access", "AKIA[A-Z0-9]{14,}", 0, 18), ("hex", "[0-9a-f]{16,}", 0, 16))
KINDS = ("assign", "access", "hex", "random")
# Strings that the models judge, and words that serve as ordinary samples.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]*[A-Za-z_-]{9,}(?![A-Za-z0-9+/_=-])"
FIRST, LETTERS = ord("+"), ord("z") - ord("+") + 1
SPANS = "array<struct<start: int, rank: int, end: int, value: string>>"
SAMPLE_DOCUMENTS = 20_000
# How many observations the expectation for a character weighs against what was seen after the one before it. A
# random value may hold any character anywhere; an ordinary word holds those that ordinary words are made of.
RANDOM_WEIGHT, ORDINARY_WEIGHT = 200.0, 5.0
# Natural logarithm of how much likelier a string must be as a random value, in all and per transition.
MIN_RATIO, MIN_MEAN_RATIO = 15.0, 0.7


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """``array<struct<start, end, value>>`` of all matches from left to right; ``value`` is the given group."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # What lies between the matches; the text behind the last one is cut off.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), F.transform(whole, F.length).alias("size"), values.alias("value")), lambda m: m["size"].isNotNull())

    def placed(matches: Column) -> Column:
        ends = running(F.transform(matches, lambda m: m["gap"] + m["size"]), lambda a, b: a + b)
        return F.zip_with(matches, ends, lambda m, end: F.struct((end - m["size"]).alias("start"), end.alias("end"), m["value"].alias("value")))

    return bound(matches, placed)


def _ranked(text: Column, pattern: str, rank: int, found: Column) -> Column:
    """Matches as ``struct<start, rank, end, value>``; texts without any skip the work of locating them."""
    spans = F.transform(found, lambda m: F.struct(m["start"], F.lit(rank).alias("rank"), m["end"], m["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """What the known patterns find, as an unordered array of ``SPANS``."""

    def found(rank: int, pattern: str, group: int, least: int) -> Column:
        return _ranked(text, pattern, rank, F.filter(located(text, pattern, group), lambda m: F.length(m["value"]) >= least))

    return F.concat(*(found(rank, *rest) for rank, (_, *rest) in enumerate(PATTERNS)))


def _transitions(value: Column) -> Column:
    """The table cell of each pair of neighbouring characters; characters outside the alphabet count as +."""
    code = lambda at: F.greatest(F.least(F.ascii(F.substr(value, at, F.lit(1))) - FIRST, F.lit(LETTERS - 1)), F.lit(0))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: code(i) * LETTERS + code(i + 1))


def transition_ratios(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[float]:
    """Log-likelihood ratio of each transition, random over ordinary, from at most ``documents`` documents.

    ``docs`` has ``doc_id`` and ``text``. The sample takes the smallest hashes of the ids, so it is the same on
    every run. Values that the patterns find are the random samples; long words of letters are the ordinary ones.
    """
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents).distinct().checkpoint()
    texts = docs.join(sent_whole_if_small(ids), "doc_id", "left_semi")
    random = F.transform(pattern_spans(F.col("text")), lambda s: F.struct(F.lit(True).alias("random"), s["value"].alias("value")))
    words = F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))
    ordinary = F.transform(words, lambda w: F.struct(F.lit(False).alias("random"), w.alias("value")))
    samples = texts.select(F.inline(F.concat(random, ordinary)))
    cells = samples.select("random", F.explode(_transitions(F.col("value"))).alias("cell"))
    counts = {(r.random, r.cell): r["count"] for r in cells.groupBy("random", "cell").count().collect()}
    return _log_ratios(counts)


def _log_ratios(counts: dict[tuple[bool, int], int]) -> list[float]:
    logs = []
    for random, weight in ((True, RANDOM_WEIGHT), (False, ORDINARY_WEIGHT)):
        table = np.zeros((LETTERS, LETTERS))
        for (kind, cell), n in counts.items():
            if kind == random:
                table[divmod(cell, LETTERS)] += n
        expected = np.ones(LETTERS) if random else table.sum(axis=0) + 0.5
        table += weight * expected / expected.sum()
        logs.append(np.log(table / table.sum(axis=1, keepdims=True)))
    return [round(float(x), 3) for x in (logs[0] - logs[1]).ravel()]


def random_spans(text: Column, ratios: list[float]) -> Column:
    """Candidates that the models take for random values, as an array of ``SPANS``."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    ratio = lambda value: F.aggregate(_transitions(value), F.lit(0.0), lambda total, cell: total + F.get(table, cell))
    likely = lambda m: ratio(m["value"]) >= F.greatest(F.lit(MIN_RATIO), MIN_MEAN_RATIO * F.length(m["value"]))
    return _ranked(text, CANDIDATE, KINDS.index("random"), F.filter(located(text, CANDIDATE), likely))


def _without_touching(spans: Column) -> Column:
    """Sorted ``SPANS`` without the random ones that touch a known one.

    A known span that begins earlier touches if any such one ends behind the random span's start. One that begins
    inside comes right behind it, since random spans are apart from each other.
    """
    random = KINDS.index("random")
    known_ends = running(F.transform(spans, lambda s: F.when(s["rank"] == random, 0).otherwise(s["end"])), F.greatest)

    def apart(both: Column) -> Column:
        def stays(s: Column, i: Column) -> Column:
            following = F.get(both["spans"], i + 1)
            inside = F.coalesce((following["rank"] != random) & (following["start"] < s["end"]), F.lit(False))
            return (s["rank"] != random) | ((F.get(both["ends"], i) <= s["start"]) & ~inside)

        return F.filter(both["spans"], stays)

    return bound(F.struct(spans.alias("spans"), known_ends.alias("ends")), apart)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, secrets)`` for every row, in one pass after the models are trained.

    ``secrets`` is an ``array<struct<start, end, kind, value>>`` by start, then kind; positions count code points
    and ``end`` is exclusive. Pattern matches always stay; random strings that touch one are left out. Null counts
    as empty. Other columns of ``docs`` play no part.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ratios = transition_ratios(rows)
    found = rows.select("doc_id", pattern_spans(F.col("text")).alias("known"), random_spans(F.col("text"), ratios).alias("random"))
    every = F.sort_array(F.concat("known", "random"))
    spans = bound(every, lambda spans: F.when(F.size("random") > 0, _without_touching(spans)).otherwise(spans))
    kinds = F.array(*map(F.lit, KINDS))
    told = lambda s: F.struct(s["start"], s["end"], F.get(kinds, s["rank"]).alias("kind"), s["value"])
    return found.select("doc_id", F.transform(spans, told).alias("secrets"))
