"""Rating and model jobs over the archive of typed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import models as M
from scorebook.operators import ratings as RT
from scorebook.plans.rosters import roster_frame
from scorebook.plans.standings import archive_frame, standings_frame


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean win share of each roster team's roster opponents."""
    return RT.strength_of_schedule(archive_frame(spark, data_dir), roster_frame(spark, data_dir),
                                   standings_frame(spark, data_dir))


def rpi_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating percentage index of every roster team that played."""
    return RT.rpi_for_roster(archive_frame(spark, data_dir), roster_frame(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential Elo ratings per league, sport and season."""
    return RT.elo(archive_frame(spark, data_dir))


def colley_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colley matrix ratings per league, sport and season."""
    return RT.colley(archive_frame(spark, data_dir))


def massey_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Massey least-squares point ratings per league, sport and season."""
    return RT.massey(archive_frame(spark, data_dir))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home-win probability learned from earlier seasons, scored on the
    latest season."""
    return M.win_probability(archive_frame(spark, data_dir))


def computer_ranking_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computer ranking of every roster team fitted from standings statistics."""
    return M.ranking_model(archive_frame(spark, data_dir), standings_frame(spark, data_dir))
