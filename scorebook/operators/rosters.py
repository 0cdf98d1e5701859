"""Rosters: which schools form each division in a season and sport.

Classifications are published by the associations and revised; the valid
version of a (school, season, sport) is the latest published one. Picking it
is an aggregation (``max`` over an ordered struct), not a window, so a key
with very many versions is reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLASS_KEY = ["school_id", "season", "sport"]
DIVISION_KEY = ["league_code", "sport", "season", "class_code"]
ROSTER_COLUMNS = ["school_id", "season", "sport", "class_code", "enrollment",
                  "division_uid", "league_code", "team"]


def current_classifications(classifications: DataFrame) -> DataFrame:
    """One row per (school_id, season, sport): the current version.

    Order of preference: latest published_at, then larger enrollment (NULL
    lowest), then larger class_code; the division id breaks any remaining
    tie so the choice is deterministic. Identical repeated rows are the
    same version and count once.
    """
    best = F.max(F.struct("published_at", "enrollment", "class_code", "division_uid")).alias("v")
    return (classifications
            .groupBy(*CLASS_KEY)
            .agg(best)
            .select(*CLASS_KEY, "v.class_code", "v.enrollment", "v.division_uid"))


def division_roster(classifications: DataFrame, schools: DataFrame) -> DataFrame:
    """Current classification of every school with its league and name.

    Schools missing from the school list are left out (inner join). The
    school list is one row per school, small next to any game table; the
    join strategy is left to adaptive execution, which broadcasts it only
    when its measured size is under the broadcast threshold.
    """
    names = schools.select("school_id", "league_code", F.col("school_name").alias("team"))
    return current_classifications(classifications).join(names, "school_id", "inner") \
        .select(*ROSTER_COLUMNS)


def class_changes(classifications: DataFrame) -> DataFrame:
    """Schools whose current class differs from the season before, per sport."""
    cur = current_classifications(classifications)
    prev = cur.select("school_id", "sport", (F.col("season") + 1).alias("season"),
                      F.col("class_code").alias("previous_class"),
                      F.col("enrollment").alias("previous_enrollment"))
    return (cur.join(prev, ["school_id", "sport", "season"], "inner")
            .where(F.col("class_code") != F.col("previous_class"))
            .select("school_id", "sport", "season", "previous_class", "class_code",
                    "previous_enrollment", "enrollment"))


def enrollment_summary(roster: DataFrame) -> DataFrame:
    """Enrollment spread of each division, to check class boundaries."""
    return (roster.groupBy(*DIVISION_KEY)
            .agg(F.count(F.lit(1)).alias("schools"),
                 F.min("enrollment").alias("min_enrollment"),
                 F.max("enrollment").alias("max_enrollment"),
                 F.avg(F.col("enrollment").cast("double")).alias("mean_enrollment"),
                 F.count_if(F.col("enrollment").isNull()).alias("missing_enrollment"))
            .select(*DIVISION_KEY, "schools", "min_enrollment", "max_enrollment",
                    "mean_enrollment", "missing_enrollment"))


def classification_versions(classifications: DataFrame) -> DataFrame:
    """Keys published in more than one differing version.

    The current version is picked in the same aggregation, with the same
    preference order as ``current_classifications``.
    """
    best = F.max(F.struct("published_at", "enrollment", "class_code", "division_uid"))
    return (classifications.distinct()
            .groupBy(*CLASS_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count_distinct("class_code").alias("classes"),
                 F.min("published_at").alias("first_published"),
                 F.max("published_at").alias("last_published"),
                 best.getField("class_code").alias("current_class"))
            .where(F.col("versions") >= 2))


def duplicate_names(schools: DataFrame) -> DataFrame:
    """Names held by two or more schools of one league (NULL league grouped)."""
    return (schools.groupBy("league_code", "school_name")
            .agg(F.count_distinct("school_id").alias("schools"),
                 F.min("school_id").alias("min_school_id"),
                 F.max("school_id").alias("max_school_id"))
            .where(F.col("schools") >= 2))
