"""Standings jobs over the archive of typed results.

All of them share one plan: archive games (one row per game_id, cleaned
names, reported scores) joined to the current division rosters and reduced
by the single standings aggregation of ``operators.standings``. The partial
queries project that aggregation; Catalyst prunes the aggregates a
projection does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.operators import games as G
from scorebook.operators import standings as S
from scorebook.operators.publish import published, write_published
from scorebook.plans.rosters import roster_frame
from scorebook.session import dataset_dir
from scorebook.sources.sinks import read_csv, write_and_read, write_csv
from scorebook.sources.tables import read_table

KEY = ["school_id", "season", "sport", "league_code", "class_code", "team"]


def archive_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.archive_games(read_table(spark, data_dir, "game_scores"))


def standings_frame(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    """Full standings over the archive (computed, not written)."""
    return S.standings(archive_frame(spark, data_dir), roster_frame(spark, data_dir),
                       compat=compat)


def team_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses, games played and win share per roster team."""
    return standings_frame(spark, data_dir).select(*KEY, *S.RECORD_COLUMNS)


def venue_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away wins and losses per roster team."""
    return standings_frame(spark, data_dir).select(*KEY, *S.VENUE_RECORD_COLUMNS)


def venue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded per-game points scored and allowed at each venue, and differentials."""
    return standings_frame(spark, data_dir).select(*KEY, *S.VENUE_SCORING_COLUMNS)


def season_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season point totals, points allowed, per-game rates and differentials."""
    return standings_frame(spark, data_dir).select(*KEY, *S.SEASON_POINTS_COLUMNS)


def class_schedule_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games against teams of the team's own division and their schedule share."""
    return standings_frame(spark, data_dir).select(*KEY, *S.CLASS_SCHEDULE_COLUMNS)


def standings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full standings table, written as the standings table."""
    return write_and_read(standings_frame(spark, data_dir),
                          f"{dataset_dir(spark, data_dir)}/standings")


def standings_full_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full standings table by the legacy rules."""
    return standings_frame(spark, data_dir, compat=True)


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner, loser, venue labels and margin of every archived game."""
    return G.outcomes(archive_frame(spark, data_dir)).select(*OUTCOME_COLUMNS)


def game_outcomes_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game outcomes by the legacy rules (text comparison, tie = home both)."""
    return G.outcomes_compat(archive_frame(spark, data_dir)).select(*OUTCOME_COLUMNS)


OUTCOME_COLUMNS = ["game_id", "league_code", "sport", "season", "game_date",
                   "away_team", "away_score", "home_team", "home_score",
                   "winner", "loser", "home_w", "home_l", "away_w", "away_l", "won_by"]


def roster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each side of every archived game, and whether it is in-class."""
    games = G.cleaned_games(read_table(spark, data_dir, "game_scores"))
    roster = roster_frame(spark, data_dir)
    classes = (roster.groupBy("league_code", "sport", "season", "team")
               .agg(F.min("class_code").alias("class_code")))
    keys = ["league_code", "sport", "season"]
    home = classes.select(*keys, F.col("team").alias("home_team"),
                          F.col("class_code").alias("home_class_code"))
    away = classes.select(*keys, F.col("team").alias("away_team"),
                          F.col("class_code").alias("away_class_code"))
    out = (games.join(home, [*keys, "home_team"], "left")
           .join(away, [*keys, "away_team"], "left"))
    in_class = F.coalesce(F.col("home_class_code") == F.col("away_class_code"), F.lit(False))
    return out.select("game_id", "home_class_code", "away_class_code", in_class.alias("in_class"))


def ordered_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each division's standings ordered by win share, with a position number.

    The window is partitioned by division, whose size is bounded by the
    number of schools of one class in one league.
    """
    st = standings_frame(spark, data_dir)
    division = Window.partitionBy("league_code", "sport", "season", "class_code") \
        .orderBy(F.desc("win_pct"), F.asc("team"), F.asc("school_id"))
    return st.select(*KEY, "win_pct", F.row_number().over(division).alias("position"))


def division_leaders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """The ``top`` teams of each division by win share (the top of
    ``ordered_standings``). Spark plans the ranked window with a limit as a
    per-partition top-k before the shuffle, so only ``top`` rows per
    division and task are exchanged."""
    return ordered_standings(spark, data_dir).where(F.col("position") <= top)


def standings_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings written as CSV files with a header, one folder per season and
    sport, and read back with the standings schema (an exact round trip)."""
    st = standings_frame(spark, data_dir)
    path = f"{dataset_dir(spark, data_dir)}/standings_export"
    write_csv(st, path, partition_by=["season", "sport"])
    body = T.StructType([f for f in st.schema.fields if f.name not in ("season", "sport")])
    back = read_csv(spark, path, body)
    return back.select(*[F.col(f.name).cast(f.dataType) for f in st.schema.fields])


def published_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published table of the archive standings, written beside them."""
    st = standings_frame(spark, data_dir)
    return write_published(published(st), f"{dataset_dir(spark, data_dir)}/published")

