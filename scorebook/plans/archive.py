"""Jobs over the archive of typed results: history, game logs, pairings,
home advantage, margins, name checks and the archive load itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import archive as A
from scorebook.plans.rosters import roster_frame
from scorebook.plans.standings import archive_frame, standings_frame
from scorebook.session import dataset_dir
from scorebook.sources.sinks import write_and_read, write_parquet
from scorebook.sources.tables import read_table


def team_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's record over all archived seasons, per sport."""
    return A.season_history(standings_frame(spark, data_dir))


def team_schedule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game log of every roster team with result and running record."""
    return A.schedule_results(archive_frame(spark, data_dir), roster_frame(spark, data_dir))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time head-to-head record of every pair of teams that met."""
    return A.head_to_head(archive_frame(spark, data_dir))


def class_vs_class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each class fares against each other class, per sport and season."""
    return A.class_vs_class(archive_frame(spark, data_dir), roster_frame(spark, data_dir))


def home_court_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home advantage per league, sport and season."""
    return A.home_court_edge(archive_frame(spark, data_dir))


def margin_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning margins per sport and season in fixed buckets."""
    return A.margin_distribution(archive_frame(spark, data_dir))


def non_roster_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names in games that match no roster team of the game's league."""
    return A.non_roster_opponents(archive_frame(spark, data_dir), roster_frame(spark, data_dir))


def name_variant_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-roster names equal to a roster team's name up to case and spacing."""
    return A.name_variants(archive_frame(spark, data_dir), roster_frame(spark, data_dir))


def archive_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games reported more than once with disagreeing scores."""
    return A.source_conflicts(read_table(spark, data_dir, "game_scores"))


def archive_games_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated archive: invalid rows quarantined with a reason, the clean
    games table written and returned."""
    out = dataset_dir(spark, data_dir)
    checked = A.load_checked(read_table(spark, data_dir, "game_scores"))
    write_parquet(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine/archive_rows")
    clean = checked.where(F.col("reason").isNull()).dropDuplicates(["game_id"]) \
        .select(*A.LOAD_COLUMNS)
    return write_and_read(clean, f"{out}/archive_games")


def archive_games_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per real game, written as the merged games table."""
    merged = A.merged_reports(read_table(spark, data_dir, "game_scores")).select(*A.DEDUP_COLUMNS)
    return write_and_read(merged, f"{dataset_dir(spark, data_dir)}/merged_games")


def approx_distinct_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct opponents of every team."""
    return A.distinct_opponents(archive_frame(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of total points per game."""
    return A.score_quantiles(archive_frame(spark, data_dir))
