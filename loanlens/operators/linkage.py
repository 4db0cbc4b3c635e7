"""People who apply under several applicant ids, found by the identity details that their applications share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import WHITE_SPACE, strip_ws
from loanlens.functions.components import connected_components
from loanlens.operators.identity import MOBILE_PATTERN, PAN_PATTERN
from loanlens.operators.underwriting import birth_date
from loanlens.session import stored


def _packed(column: str) -> Column:
    return F.regexp_replace(column, WHITE_SPACE, "")


def _plain_name(column: str) -> Column:
    return F.regexp_replace(F.lower(strip_ws(column)), f"{WHITE_SPACE}+", " ")


def _without_letter(name: Column, place: Column) -> Column:
    return F.concat(F.substring(name, 1, place - 1), F.substring(name, place + 1, F.length(name)))


def shared_details(apps: DataFrame) -> DataFrame:
    """``(applicant_id, kind, key, exact)``: keys that linked applicants have in common.

    Two names are one replaced letter apart if they are equal without the letter at some place. They are one
    inserted letter apart if one of them equals the other without a letter: ``exact`` marks the whole name there,
    and only a whole and a shortened name are linked.
    """
    tax_id, mobile = F.upper(_packed("pan_number")), F.regexp_replace(_packed("mobile_number"), r"^\+91", "")
    people = apps.select("applicant_id", tax_id.alias("tax_id"), mobile.alias("mobile"), birth_date(F.col("date_of_birth")).alias("born"), _plain_name("full_name").alias("name"))
    no = F.lit(None).cast("boolean")
    ids = people.where(F.col("tax_id").rlike(PAN_PATTERN)).select("applicant_id", F.lit("TAX_ID").alias("kind"), F.col("tax_id").alias("key"), no.alias("exact"))
    phones = people.where(F.col("mobile").rlike(MOBILE_PATTERN)).select("applicant_id", F.lit("MOBILE").alias("kind"), F.col("mobile").alias("key"), no.alias("exact"))
    names = people.where((F.col("name") != "") & F.col("born").isNotNull()).select("applicant_id", "born", "name").distinct()
    places = F.sequence(F.lit(1), F.length("name"))
    shorter = F.transform(places, lambda i: F.struct(_without_letter(F.col("name"), i).alias("rest"), i.alias("place"), F.lit(None).cast("boolean").alias("exact")))
    shortened = F.transform(F.array_distinct(F.transform(shorter, lambda s: s["rest"])), lambda rest: F.struct(rest.alias("rest"), F.lit(0).alias("place"), F.lit(False).alias("exact")))
    whole = F.array(F.struct(F.col("name").alias("rest"), F.lit(0).alias("place"), F.lit(True).alias("exact")))
    variants = names.select("applicant_id", "born", F.inline(F.concat(shorter, shortened, whole)))
    by_name = variants.select("applicant_id", F.lit("NAME_DOB").alias("kind"), F.concat_ws("|", F.col("born").cast("string"), "place", "rest").alias("key"), "exact")
    return ids.unionByName(phones).unionByName(by_name).distinct()


def identity_links(apps: DataFrame) -> DataFrame:
    """``(a, b, kind)``: at least one link for every applicant that shares a detail with another one.

    Each applicant is linked to the first or the last one that bears the key, never to all of them.
    """
    details = shared_details(apps)
    # By the side of the key that a row is compared with: whole names with shortened ones, all others with their like.
    ends = details.groupBy("kind", "key", "exact").agg(F.min("applicant_id").alias("first"), F.max("applicant_id").alias("last"))
    shared = ends.groupBy("kind", "key").agg(F.min("first").alias("least"), F.max("last").alias("most")).where("least < most").select("kind", "key")
    ends = ends.join(shared, ["kind", "key"], "left_semi").withColumn("exact", ~F.col("exact"))
    met = details.join(ends.withColumnRenamed("exact", "other"), ["kind", "key"]).where(F.col("exact").eqNullSafe(F.col("other")))
    partner = F.when(F.col("first") != F.col("applicant_id"), F.col("first")).when(F.col("last") != F.col("applicant_id"), F.col("last"))
    return met.select(F.col("applicant_id").alias("a"), partner.alias("b"), "kind").where(F.col("b").isNotNull()).distinct()


def linked_applicants(apps: DataFrame) -> DataFrame:
    """``(applicant_id, group_id, group_size, linked_by)`` for every applicant that is linked to another one.

    Applicants are linked by the same valid tax id, the same valid mobile number, or the same date of birth and
    names at most one letter apart. A group holds all that links connect and is named by its smallest id. The
    work for a name grows with the square of its length.
    """
    links = stored(identity_links(apps), "identity-links")
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("applicant_id"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    kinds = links.groupBy(F.col("a").alias("applicant_id")).agg(F.sort_array(F.collect_set("kind")).alias("linked_by"))
    return groups.join(sizes, "group_id").join(kinds, "applicant_id").select("applicant_id", "group_id", "group_size", "linked_by")
