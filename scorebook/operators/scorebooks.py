"""Hand-typed score books: team names linked to their schools despite typing slips.

A name may be up to ``MOST_EDITS`` edits away from a school's name. Names aren't compared with
every school of their league: a school's name is cut into one part more than there can be
edits, so one part at least is typed right, at most that many places from where it belongs.
Names and schools meet on such parts, and only then is their distance computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions.text import fold_name

MOST_EDITS = 2
PARTS = MOST_EDITS + 1
KEY = ["league_code", "size", "part", "letters"]
LINE_COLUMNS = ["line_id", "league_code", "sport", "season", "game_date", "away_name", "away_score",
                "home_name", "home_score"]
HISTORY_COLUMNS = [*LINE_COLUMNS, "away_school_id", "home_school_id", "away_distance", "home_distance"]


def _bound(part: str) -> str:
    """Where a part of a name of ``size`` letters begins."""
    return f"(({part}) * size div {PARTS})"


def _school_parts(schools: DataFrame) -> DataFrame:
    rows = (schools.select("league_code", "school_id", fold_name("school_name").alias("school"))
            .withColumn("size", F.length("school"))
            .select("*", F.explode(F.expr(f"sequence(0, {PARTS - 1})")).alias("part")))
    letters = f"substring(school, {_bound('part')} + 1, {_bound('part + 1')} - {_bound('part')})"
    return rows.withColumn("letters", F.expr(letters))


def _name_parts(names: DataFrame) -> DataFrame:
    """Every place where a part of a school's name can stand in a typed name."""
    rows = (names.select("*", F.explode(F.expr(
                f"sequence(greatest(length(name) - {MOST_EDITS}, 0), length(name) + {MOST_EDITS})"))
                         .alias("size"))
            .select("*", F.explode(F.expr(f"sequence(0, {PARTS - 1})")).alias("part"))
            .select("*", F.explode(F.expr(f"sequence(-{MOST_EDITS}, {MOST_EDITS})")).alias("shift"))
            .withColumn("start", F.expr(f"{_bound('part')} + shift"))
            .withColumn("letter_count", F.expr(f"{_bound('part + 1')} - {_bound('part')}"))
            .where("start >= 0 and start + letter_count <= length(name)"))
    return (rows.withColumn("letters", F.expr("substring(name, start + 1, letter_count)"))
            .select("name", *KEY).distinct())


def link_names(names: DataFrame, schools: DataFrame) -> DataFrame:
    """The nearest school of each folded name: league_code, name, school_id, distance, reason.

    ``names`` has league_code and name. Without a school, ``reason`` tells whether no school
    is near enough ('unknown') or several are equally near ('ambiguous').
    """
    names = names.select("league_code", "name").distinct()
    near = (_name_parts(names).join(_school_parts(schools), KEY)
            .select("league_code", "name", "school_id", "school").distinct()
            .withColumn("distance", F.levenshtein("name", "school", MOST_EDITS))
            .where(F.col("distance") >= 0))
    nearest = (near.groupBy("league_code", "name", "distance")
               .agg(F.count(F.lit(1)).alias("schools"), F.min("school_id").alias("school_id"))
               .groupBy("league_code", "name")
               .agg(F.min(F.struct("distance", "schools", "school_id")).alias("n")))
    alone = F.col("n.schools") == 1
    return (names.join(nearest, ["league_code", "name"], "left")
            .select("league_code", "name", F.when(alone, F.col("n.school_id")).alias("school_id"),
                    F.when(alone, F.col("n.distance")).alias("distance"),
                    F.when(F.col("n").isNull(), F.lit("unknown"))
                    .when(~alone, F.lit("ambiguous")).alias("reason")))


def typed_names(lines: DataFrame) -> DataFrame:
    return lines.select("league_code", F.explode(F.array(fold_name("away_name"), fold_name("home_name")))
                        .alias("name")).distinct()


def history_games(lines: DataFrame, links: DataFrame) -> DataFrame:
    """One row for each game: the line typed last (then the larger line_id) of those that agree
    in league, sport, date and both sides. A side is its school, or its folded name without
    one. Lines without both scores, or with equal sides, are left out."""
    rows = lines.where(F.col("away_score").isNotNull() & F.col("home_score").isNotNull())
    for side in ("away", "home"):
        linked = links.select("league_code", F.col("name").alias(f"{side}_folded"),
                              F.col("school_id").alias(f"{side}_school_id"),
                              F.col("distance").alias(f"{side}_distance"))
        rows = (rows.withColumn(f"{side}_folded", fold_name(f"{side}_name"))
                .join(linked, ["league_code", f"{side}_folded"], "left")
                .withColumn(f"{side}_side", F.struct(
                    f"{side}_school_id",
                    F.when(F.col(f"{side}_school_id").isNull(), F.col(f"{side}_folded")).alias("name"))))
    game = ["league_code", "sport", "game_date", "away_side", "home_side"]
    others = [c for c in HISTORY_COLUMNS if c not in (*game, "line_id")]
    return (rows.where(~F.col("away_side").eqNullSafe(F.col("home_side")))
            .groupBy(*game).agg(F.max(F.struct("typed_at", "line_id", *others)).alias("line"))
            .select(*[c if c in game else f"line.{c}" for c in HISTORY_COLUMNS]))
