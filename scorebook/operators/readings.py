"""Contest texts read with the roster's help.

A finished game's text is away score, away name, home score, home name and a status. Names can
hold digits themselves (``District 9 Prep``), a rank badge (``(#3)``) can stand before them,
and the status can be ``Final (2OT)``, so a text can be cut at more than one of its numbers.
Every cut is tried, and those stay in which a name stands on the roster. A text counts if that
leaves exactly one reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import clean_name

GROUP = ["league_code", "sport", "season"]
ELEMENT = ["page_id", "pos"]
FIELDS = ["away_score", "away_team", "home_score", "home_team"]
READ_COLUMNS = [*ELEMENT, "contest_id", *GROUP, *FIELDS, "recovered"]

# Away score, the rest up to the status, the status.
SHAPE = r"(?Us)\A\s*([0-9]+)(.*?)\s*Final(?: \([0-9]*OT\)|/OT)?\s*\z"
PIECES = r"(?s)([0-9]+|[^0-9]+)"
BADGE = r"\A\(#[0-9]+\)"


def _name(pieces: Column) -> Column:
    name = clean_name(F.array_join(pieces, ""))
    return clean_name(F.regexp_replace(name, BADGE, ""))


def readings(elements: DataFrame, roster: DataFrame) -> DataFrame:
    """Every reading of every element: ``ELEMENT`` and ``FIELDS``.

    ``elements`` has ``ELEMENT``, ``GROUP`` and text.
    """
    body = F.regexp_extract("text", SHAPE, 2)
    pieces = (elements.where(F.col("text").rlike(SHAPE))
              .select(*ELEMENT, *GROUP, F.regexp_extract("text", SHAPE, 1).try_cast("int").alias("away_score"),
                      F.regexp_extract_all(body, F.lit(PIECES), 1).alias("pieces")))
    # The body begins behind a number, so its numbers are the even pieces, counted from 1; a
    # name must follow the last one that is tried.
    at = F.col("at")
    cuts = (pieces.where(F.size("pieces") >= 3)
            .select("*", F.explode(F.expr("sequence(2, size(pieces) - 1, 2)")).alias("at"))
            .select(*ELEMENT, *GROUP, "away_score", _name(F.slice("pieces", 1, at - 1)).alias("away_team"),
                    F.get("pieces", at - 1).try_cast("int").alias("home_score"),
                    _name(F.slice("pieces", at + 1, F.size("pieces"))).alias("home_team"))
            .where((F.length("away_team") > 0) & (F.length("home_team") > 0)
                   & (F.col("away_team") != F.col("home_team"))
                   & F.col("away_score").isNotNull() & F.col("home_score").isNotNull()))
    teams = roster.select(*GROUP, "team").distinct()
    for side in ("away", "home"):
        known = teams.select(*GROUP, F.col("team").alias(f"{side}_team"), F.lit(True).alias(f"{side}_known"))
        cuts = cuts.join(known, [*GROUP, f"{side}_team"], "left")
    return (cuts.where(F.col("away_known").isNotNull() | F.col("home_known").isNotNull())
            .select(*ELEMENT, *FIELDS))


def read_contests(elements: DataFrame, roster: DataFrame) -> DataFrame:
    """Elements with ``readings`` (their number), the fields of one reading, and recovered:
    whether plain parsing doesn't give the same fields.

    ``elements`` also has contest_id and plain (a struct of ``FIELDS``, null if rejected).
    """
    found = (readings(elements, roster).groupBy(*ELEMENT)
             .agg(F.count(F.lit(1)).alias("readings"), F.min(F.struct(*FIELDS)).alias("fields")))
    same = F.col("plain").eqNullSafe(F.col("fields"))
    return (elements.join(found, ELEMENT, "left")
            .withColumn("readings", F.coalesce("readings", F.lit(0).cast("long")))
            .withColumn("recovered", ~same)
            .select(*ELEMENT, "contest_id", *GROUP, "text", "fields.*", "recovered", "readings"))
