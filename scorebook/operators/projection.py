"""Wins expected before a season begins, from the results of earlier seasons.

A school's strength is its mean point rating in earlier seasons, recent ones counting more,
drawn towards the average where it rests on few games. The margin of a coming game is expected
to be the home advantage plus a part of the difference in strength. That part (``carry``), the
home advantage and the spread of margins are learned from earlier seasons; the chance of a
home win follows from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.ratings import massey

GROUP = ["league_code", "sport", "season"]
# Weight of a season beside the one after it.
FADING = 0.6
# Games of average play that every school starts with.
AVERAGE_GAMES = 4.0
# Assumed until a second season shows how much strength carries over.
FIRST_CARRY = 0.5
# Turns a normal distribution into a logistic one of nearly the same shape.
LOGISTIC = 1.702


def school_games(history: DataFrame) -> DataFrame:
    """Games between two known schools; a school's id is its team name."""
    return (history.where(F.col("away_school_id").isNotNull() & F.col("home_school_id").isNotNull())
            .select(*GROUP, F.col("line_id").alias("game_id"), "game_date",
                    F.col("away_school_id").cast("string").alias("away_team"), "away_score",
                    F.col("home_school_id").cast("string").alias("home_team"), "home_score"))


def strengths(games: DataFrame) -> DataFrame:
    """``GROUP``, team and strength on entering every season up to the coming one."""
    rated = massey(games).withColumnRenamed("season", "of")
    seasons = games.select("league_code", "sport", F.explode(F.array("season", F.col("season") + 1))
                           .alias("season")).distinct()
    weight = F.pow(F.lit(FADING), F.col("season") - F.col("of") - 1) * F.col("games")
    return (rated.join(seasons, ["league_code", "sport"]).where(F.col("of") < F.col("season"))
            .groupBy(*GROUP, "team")
            .agg((F.sum(weight * F.col("rating")) / (F.sum(weight) + AVERAGE_GAMES)).alias("strength")))


def with_strength(games: DataFrame, strength: DataFrame) -> DataFrame:
    """Adds ``edge``, the home team's strength less the visitor's; new schools are average."""
    for side in ("home", "away"):
        games = games.join(strength.select(*GROUP, F.col("team").alias(f"{side}_team"),
                                           F.col("strength").alias(side)), [*GROUP, f"{side}_team"], "left")
    edge = F.coalesce("home", F.lit(0.0)) - F.coalesce("away", F.lit(0.0))
    return games.withColumn("edge", edge).drop("home", "away")


def fit_model(rated: DataFrame) -> DataFrame:
    """Sport, season, home, carry and spread for every season after a sport's first one, each
    from earlier seasons only. One pass adds up the sums of a season; the rest are few rows."""
    margin = (F.col("home_score") - F.col("away_score")).cast("double")
    sums = rated.withColumn("m", margin).groupBy("sport", "season").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"), F.sum("edge").alias("e"),
        F.sum(F.col("m") * F.col("m")).alias("mm"), F.sum(F.col("edge") * F.col("edge")).alias("ee"),
        F.sum(F.col("edge") * F.col("m")).alias("em"))
    so_far = Window.partitionBy("sport").orderBy("season").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.sum(c).over(so_far) for c in ("n", "m", "e", "mm", "ee", "em")}
    following = F.coalesce(F.lead("season").over(Window.partitionBy("sport").orderBy("season")),
                           F.col("season") + 1)
    mean = F.col("m") / F.col("n")
    shared = F.col("em") - F.col("e") * mean
    varied = F.col("ee") - F.col("e") * F.col("e") / F.col("n")
    carry = F.when(varied > 1e-9, shared / varied).otherwise(F.lit(FIRST_CARRY))
    spread = (F.col("mm") / F.col("n") - mean * mean - F.col("carry") * shared / F.col("n"))
    return (sums.select("sport", following.alias("season"), *[c.alias(name) for name, c in total.items()])
            .withColumn("carry", carry)
            .select("sport", "season", (mean - F.col("carry") * F.col("e") / F.col("n")).alias("home"),
                    "carry", F.sqrt(F.greatest(spread, F.lit(1.0))).alias("spread")))


def projected_wins(rated: DataFrame, model: DataFrame) -> DataFrame:
    """Games, wins and expected wins of each school and season after the sport's first one. A
    game gives its two schools one expected win together."""
    expected = (F.col("home") + F.col("carry") * F.col("edge")) / F.col("spread")
    chance = 1 / (1 + F.exp(-LOGISTIC * expected))
    h, a = F.col("home_score"), F.col("away_score")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), (h > a).alias("won"), F.col("chance").alias("share")),
        F.struct(F.col("away_team").alias("team"), (a > h).alias("won"), (1 - F.col("chance")).alias("share")))
    return (rated.join(model, ["sport", "season"]).withColumn("chance", chance)
            .select(*GROUP, F.inline(sides))
            .groupBy(F.col("team").cast("long").alias("school_id"), "sport", "season", "league_code")
            .agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"),
                 F.sum("share").alias("expected_wins")))
