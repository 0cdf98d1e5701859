"""Standings as they were known at the end of each month, beside those known now.

Results come in late and are corrected. A month's standings are formed twice: from the
messages that had arrived when the month was over, and from all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions.contest import with_parsed_contest
from scorebook.functions.dates import season_of
from scorebook.functions.rounding import share_2dp
from scorebook.operators import feed as FD
from scorebook.operators.games import team_sides

GROUP = ["league_code", "sport", "season"]
TEAM = ["school_id", "season", "sport", "as_of", "league_code", "class_code", "team"]
STANDING = ["wins", "losses", "win_pct", "position"]
MESSAGE = ["seq", "received_at", "msg_id", "text", "league_code", "sport", "game_date"]


def month_cuts(games: DataFrame) -> DataFrame:
    """The first day after each month in which a season has a game: season, as_of."""
    return games.select(season_of("game_date").alias("season"),
                        F.add_months(F.trunc("game_date", "month"), 1).alias("as_of")).distinct()


def games_known_then(feed: DataFrame, cuts: DataFrame) -> DataFrame:
    """The finished games of a season as they resulted from messages received before each cut.

    A message only meets the cuts of seasons that one of its contest's finals names, so that
    the rows grow with the months of a season and not with all months.
    """
    finals = feed.where(F.col("status") == FD.FINAL).select("contest_id", *MESSAGE)
    seasons = finals.select("contest_id", season_of("game_date").alias("season")).distinct()
    chosen = (finals.join(seasons, "contest_id").join(cuts, "season")
              .where(F.col("received_at") < F.col("as_of").cast("timestamp"))
              .groupBy("contest_id", F.col("season").alias("of"), "as_of")
              .agg(F.max(F.struct(*MESSAGE)).alias("m")).select("contest_id", "of", "as_of", "m.*"))
    return (with_parsed_contest(chosen).where("accepted").withColumn("season", season_of("game_date"))
            .where((F.col("season") == F.col("of")) & (F.col("game_date") < F.col("as_of"))))


def _standings(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Record and position of every row of ``teams`` (roster rows with ``as_of``)."""
    played = games.where(F.col("away_team") != F.col("home_team")).withColumnRenamed("contest_id", "game_id")
    key = [*GROUP, "as_of", "team"]
    record = team_sides(played, [*GROUP, "as_of"]).groupBy(*key).agg(
        F.count_if("won").alias("wins"), F.count_if("lost").alias("losses"),
        F.count(F.lit(1)).alias("games"))
    zero = F.lit(0).cast("long")
    division = Window.partitionBy(*GROUP, "class_code", "as_of") \
        .orderBy(F.desc("win_pct"), F.asc("team"), F.asc("school_id"))
    return (teams.join(record, key, "left")
            .select(*TEAM, F.coalesce("wins", zero).alias("wins"), F.coalesce("losses", zero).alias("losses"),
                    F.coalesce(share_2dp(F.col("wins"), F.col("games")), F.lit(0.0)).alias("win_pct"))
            .withColumn("position", F.row_number().over(division)))


def restated_standings(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """One row for each cut and roster team of its season: the record and position then and
    now, and whether they differ."""
    games = FD.final_games(FD.chosen_finals(feed)).withColumn("season", season_of("game_date"))
    cuts = month_cuts(games)
    teams = roster.join(cuts, "season").select(*TEAM)
    now = games.join(cuts, "season").where(F.col("game_date") < F.col("as_of"))
    both = [_standings(rows, teams).select(*TEAM, *[F.col(c).alias(f"{c}_{when}") for c in STANDING])
            for when, rows in (("then", games_known_then(feed, cuts)), ("now", now))]
    changed = F.lit(False)
    for c in ("wins", "losses", "position"):
        changed = changed | (F.col(f"{c}_then") != F.col(f"{c}_now"))
    return both[0].join(both[1], TEAM).withColumn("changed", changed)
