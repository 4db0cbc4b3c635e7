"""Allow or block URLs by host and path rules, and by path templates learned from what the rules decide.

Below each host, path segments that vary are generalised to wildcards and branches that the rules treat alike are
merged. A template is blocked if the smoothed share of blocked addresses among those with a verdict is high.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Verdict, host, start of the path. A rule holds for the host and all its subdomains; the longest one wins.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Levels of a path that get nodes of their own; what lies deeper is one segment.
LEVELS = 4
# A node with more different segments below it than this has a variable there. Those without a verdict then share
# a wildcard of their own, which no path contains.
MAX_BRANCHES = 12
UNJUDGED = "?"
# Branches differ if their blocked shares lie further apart than this many standard deviations.
DEVIATIONS = 2.0
# A template counts as if it had this many more addresses, half of them blocked; without evidence it is allowed.
PRIOR_ADDRESSES = 4.0
MIN_BLOCKED_SHARE = 0.6


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for addresses without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_verdict(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """``struct<rule, verdict>`` of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, of, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(of + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """The path's segments with numbers and long codes as ``#``; the last one holds all deeper levels."""
    named = F.filter(F.split(path, "/"), lambda s: s != "")
    general = F.transform(named, lambda s: F.regexp_replace(F.regexp_replace(s, "[0-9a-fA-F-]{16,}", "#"), "[0-9]+", "#"))
    deeper = F.array_join(F.slice(general, LEVELS, F.greatest(F.size(general), F.lit(1))), "/")
    return F.when(F.size(general) > LEVELS, F.concat(F.slice(general, 1, LEVELS - 1), F.array(deeper))).otherwise(general)


def path_templates(shapes: DataFrame) -> DataFrame:
    """``(host, shape, template)`` from ``(host, shape, judged, blocked)``, one row per host and shape.

    Going down from the host, a segment becomes ``*`` where its branch is blocked about as often as all judged
    branches of the node together. Branches without a verdict say nothing about likeness: they never join judged
    ones, however many there are. They keep their name, or become ``?`` where the node has too many branches.
    """
    tree = shapes.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        segment = F.get("shape", F.lit(level))
        branches = tree.where(segment.isNotNull()).groupBy("host", "template", segment.alias("segment"))
        branches = branches.agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
        nodes = branches.groupBy("host", "template").agg(
            F.count("*").alias("branches"), F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked")
        )
        share = F.try_divide("all_blocked", "all_judged")
        distance = F.abs(F.try_divide("blocked", "judged") - share)
        alike = (F.col("judged") > 0) & (distance <= DEVIATIONS * F.sqrt(F.try_divide(share * (1 - share), "judged")))
        unjudged = (F.col("judged") == 0) & (F.col("branches") > MAX_BRANCHES)
        general = F.when((F.col("branches") > 1) & alike, "*").when(unjudged, UNJUDGED).otherwise(F.col("segment"))
        named = branches.join(nodes, ["host", "template"], "left").withColumn("next", F.concat("template", F.lit("/"), general))
        named = named.select("host", "template", "segment", "next")
        tree = tree.withColumn("segment", segment).join(named, ["host", "template", "segment"], "left")
        tree = tree.select("host", "shape", "judged", "blocked", F.coalesce("next", "template").alias("template")).checkpoint()
    return tree


def url_verdicts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", labelled: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, blocked_share)`` for every row of ``pages``.

    Where no rule fits, the template decides. Templates are built from counts per host and path shape, so a host
    with any number of pages is reduced before rows meet. Other columns of ``pages`` play no part.

    ``labelled(page_id, blocked)`` names pages that were judged by other means, such as by reading them. They count as
    evidence where no rule fits; a page marked both ways counts as blocked, rows with a null are left out.
    """
    host, path = host_and_path(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    rows = rows.select("*", rule_verdict(F.col("host"), F.col("path")).alias("found"), path_shape(F.col("path")).alias("shape"))
    evidence, blocked = rows, F.col("found.verdict") == "block"
    if labelled is not None:
        marks = labelled.where("page_id is not null and blocked is not null").groupBy("page_id").agg(F.max("blocked").alias("marked"))
        evidence, blocked = rows.join(marks, "page_id", "left"), F.coalesce(blocked, "marked")
    shapes = evidence.groupBy("host", "shape").agg(F.count(blocked).alias("judged"), F.count_if(blocked).alias("blocked"))
    tree = path_templates(shapes.checkpoint())
    purity = (F.sum("blocked") + PRIOR_ADDRESSES / 2) / (F.sum("judged") + PRIOR_ADDRESSES)
    shares = tree.groupBy("host", "template").agg(purity.alias("blocked_share"))
    learned = tree.select("host", "shape", "template").join(shares, ["host", "template"])
    judged = F.when(F.col("blocked_share") >= MIN_BLOCKED_SHARE, "block").otherwise("allow")
    return rows.join(learned, ["host", "shape"], "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", judged).alias("verdict"), "template", "blocked_share"
    )
