"""Likely members behind unknown person ids, one typing error away."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_character_less(ids: DataFrame, column: str) -> DataFrame:
    """Each id as it is and with each of its characters left out: ``near``, and the character's ``place`` and ``letter``."""
    text = F.col(column)
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length(text)),
        lambda i: F.struct(
            F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)).alias("near"),
            i.alias("place"), F.substr(text, i, F.lit(1)).alias("letter"),
        ),
    )
    whole = F.array(F.struct(text.alias("near"), F.lit(0).alias("place"), F.lit("").alias("letter")))
    return ids.select(column, F.inline(F.when(text == "", whole).otherwise(F.concat(whole, shorter))))


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of ids that one typing error turns into each other: ``left`` and ``right``.

    Ids one error apart share a text that is left when at most one character is
    taken out of each, so an equi-join on such texts finds every pair, without
    comparing all ids. Where the characters stood tells the errors apart: one id
    whole (a character more or less), the same place (another character), or
    neighbouring places with the same character (two characters swapped).
    Both tables hold one column of distinct ids, named as the table.

    Shorter texts are many times the ids they come from, so they are joined by
    sorting: a broadcast would put all of them into the driver's memory.
    """
    one = one_character_less(left, "left")
    two = one_character_less(right, "right").withColumnsRenamed({"place": "other_place", "letter": "other_letter"})
    one_whole, two_whole = F.col("place") == 0, F.col("other_place") == 0
    swapped = (F.abs(F.col("place") - F.col("other_place")) == 1) & (F.col("letter") == F.col("other_letter"))
    error = one_whole | two_whole | (F.col("place") == F.col("other_place")) | swapped
    return one.join(two.hint("merge"), "near").where(error & (F.col("left") != F.col("right"))).select("left", "right").distinct()


def orphan_id_matches(contributions: DataFrame, applications: DataFrame, members: DataFrame) -> DataFrame:
    """Person ids that no member has, each with the members it may mean and the rows it concerns.

    An id with a single candidate can be repaired without a second look
    (``is_likely``). Ids are compared as stored, blanks and hyphens included.
    """
    counts = [
        rows.where("cpr_number IS NOT NULL").select("cpr_number", row_id).distinct().groupBy("cpr_number").agg(F.count(row_id).alias(name))
        for rows, row_id, name in ((contributions, "contribution_id", "contributions"), (applications, "application_id", "applications"))
    ]
    known = members.select(F.col("cpr_number").alias("right")).where("right IS NOT NULL").distinct()
    used = counts[0].join(counts[1], "cpr_number", "full").fillna(0, ["contributions", "applications"])
    orphans = used.join(known.hint("merge"), F.col("cpr_number") == F.col("right"), "left_anti")
    pairs = one_error_apart(orphans.select(F.col("cpr_number").alias("left")), known)
    # An id has few neighbours, so they fit in one row.
    found = pairs.groupBy(F.col("left").alias("cpr_number")).agg(F.collect_list("right").alias("found"))
    candidates = F.coalesce(F.size("found"), F.lit(0)).cast("bigint")
    return orphans.join(found, "cpr_number", "left").withColumn("found", F.coalesce("found", F.array())).select(
        "cpr_number", F.explode_outer("found").alias("candidate_cpr_number"), candidates.alias("candidates"),
        (candidates == 1).alias("is_likely"), "contributions", "applications",
    )


# Reference SQL (DuckDB dialect): compares every orphan with every member.
ORPHAN_ID_MATCHES_SQL = """
WITH used AS (
  SELECT cpr_number, contribution_id, NULL AS application_id FROM contributions WHERE cpr_number IS NOT NULL
  UNION ALL SELECT cpr_number, NULL, application_id FROM applications WHERE cpr_number IS NOT NULL
), orphans AS (
  SELECT cpr_number, count(DISTINCT contribution_id) AS contributions, count(DISTINCT application_id) AS applications
  FROM used WHERE cpr_number NOT IN (SELECT cpr_number FROM members WHERE cpr_number IS NOT NULL) GROUP BY cpr_number
), pairs AS (
  SELECT o.cpr_number, m.cpr_number AS candidate FROM orphans o
  JOIN (SELECT DISTINCT cpr_number FROM members) m ON damerau_levenshtein(o.cpr_number, m.cpr_number) = 1
)
SELECT o.cpr_number, candidate AS candidate_cpr_number, count(candidate) OVER (PARTITION BY o.cpr_number) AS candidates,
       count(candidate) OVER (PARTITION BY o.cpr_number) = 1 AS is_likely, contributions, applications
FROM orphans o LEFT JOIN pairs USING (cpr_number)
"""
