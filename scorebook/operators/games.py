"""Typed games: the archive of reported results and the outcome of each game.

``archive_games`` is the common input of every archive statistic: one row
per game_id (identical copies collapse in a map-side aggregation, so even a
heavily repeated game costs one row per task), names cleaned, unreported or
self-played games left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions.dates import season_of
from scorebook.functions.text import clean_name

GAME_COLUMNS = ["game_id", "league_code", "sport", "season", "game_date",
                "away_team", "away_score", "home_team", "home_score"]


def distinct_games(game_scores: DataFrame) -> DataFrame:
    """One row per game_id.

    The copies of a game_id are identical rows, so a row ``distinct`` gives
    one row per game_id; it plans as a hash aggregate that collapses copies
    map-side, even for a game repeated very many times.
    """
    return game_scores.distinct()


def cleaned_games(game_scores: DataFrame) -> DataFrame:
    """Distinct game_ids with cleaned names; NULL scores kept."""
    return (distinct_games(game_scores.select(*GAME_COLUMNS))
            .withColumn("away_team", clean_name("away_team"))
            .withColumn("home_team", clean_name("home_team")))


def archive_games(game_scores: DataFrame) -> DataFrame:
    """Games that count: both scores reported and two different cleaned names.

    The NULL-score filter is pushed to the Parquet scan.
    """
    reported = game_scores.where(F.col("away_score").isNotNull() & F.col("home_score").isNotNull())
    return cleaned_games(reported).where(F.col("away_team") != F.col("home_team"))


def outcomes(games: DataFrame) -> DataFrame:
    """Winner, loser, venue labels and margin; scores compared as numbers.

    A tie has no winner and no loser.
    """
    a, h = F.col("away_score"), F.col("home_score")
    at, ht = F.col("away_team"), F.col("home_team")
    winner = F.when(a > h, at).when(a < h, ht)
    loser = F.when(a < h, at).when(a > h, ht)
    return (games
            .withColumn("winner", winner)
            .withColumn("loser", loser)
            .withColumn("home_w", F.when(h > a, ht))
            .withColumn("home_l", F.when(h < a, ht))
            .withColumn("away_w", F.when(a > h, at))
            .withColumn("away_l", F.when(a < h, at))
            .withColumn("won_by", F.abs(h - a)))


def text_greater(left: Column, right: Column) -> Column:
    """Scores compared as their decimal text by code point (58 beats 101)."""
    return left.cast("string") > right.cast("string")


def outcomes_compat(games: DataFrame) -> DataFrame:
    """Outcomes by the legacy rules: text comparison, tie = home both ways.

    Labels carry the text 'NA' instead of NULL, as legacy outputs do.
    """
    a_txt, h_txt = F.col("away_score").cast("string"), F.col("home_score").cast("string")
    at, ht = F.col("away_team"), F.col("home_team")
    winner = F.when(a_txt > h_txt, at).otherwise(ht)
    loser = F.when(a_txt < h_txt, at).otherwise(ht)
    na = F.lit("NA")
    return (games
            .withColumn("winner", winner)
            .withColumn("loser", loser)
            .withColumn("home_w", F.when(F.col("winner") == ht, ht).otherwise(na))
            .withColumn("home_l", F.when(F.col("loser") == ht, ht).otherwise(na))
            .withColumn("away_w", F.when(F.col("winner") == at, at).otherwise(na))
            .withColumn("away_l", F.when(F.col("loser") == at, at).otherwise(na))
            .withColumn("won_by", F.abs(F.col("home_score") - F.col("away_score"))))


def team_sides(games: DataFrame, keys: list[str], compat: bool = False) -> DataFrame:
    """Two rows per game, one from each side's view.

    Columns: ``keys``, game_id, game_date, team, opp, is_home, pf (points
    for), pa (points against), won, lost. Default mode compares scores as
    numbers and a tie is neither won nor lost; compat mode compares them as
    text and books a tie as a home win and a home loss.
    """
    a, h = F.col("away_score"), F.col("home_score")
    if compat:
        a_txt, h_txt = a.cast("string"), h.cast("string")
        home_won, home_lost = ~(a_txt > h_txt), ~(a_txt < h_txt)
        away_won, away_lost = a_txt > h_txt, a_txt < h_txt
    else:
        home_won, home_lost = h > a, h < a
        away_won, away_lost = a > h, a < h
    home = F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opp"),
                    F.lit(True).alias("is_home"), h.alias("pf"), a.alias("pa"),
                    home_won.alias("won"), home_lost.alias("lost"))
    away = F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opp"),
                    F.lit(False).alias("is_home"), a.alias("pf"), h.alias("pa"),
                    away_won.alias("won"), away_lost.alias("lost"))
    return games.select(*keys, "game_id", "game_date", F.inline(F.array(home, away)))


def valid_archive_rows(game_scores: DataFrame) -> DataFrame:
    """Distinct rows with names cleaned and a reason when a row is invalid.

    A row is valid when both scores are present and at least 0, both
    cleaned names are non-empty and differ, and the date lies in the season.
    """
    rows = game_scores.distinct() \
        .withColumn("away_team", clean_name("away_team")) \
        .withColumn("home_team", clean_name("home_team"))
    a, h = F.col("away_score"), F.col("home_score")
    reason = (F.when(a.isNull() | h.isNull(), F.lit("missing_score"))
              .when((a < 0) | (h < 0), F.lit("negative_score"))
              .when((F.length("away_team") == 0) | (F.length("home_team") == 0), F.lit("empty_name"))
              .when(F.col("away_team") == F.col("home_team"), F.lit("same_team"))
              .when(F.col("season") != season_of("game_date"), F.lit("wrong_season")))
    return rows.withColumn("reason", reason)
