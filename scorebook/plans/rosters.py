"""Roster jobs: current divisions and checks on the published school lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import rosters as R
from scorebook.session import dataset_dir
from scorebook.sources.sinks import write_and_read
from scorebook.sources.tables import read_table


def roster_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current division rosters, computed (not written)."""
    return R.division_roster(read_table(spark, data_dir, "classifications"),
                             read_table(spark, data_dir, "schools"))


def division_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current roster of every division, written as the roster table."""
    return write_and_read(roster_frame(spark, data_dir),
                          f"{dataset_dir(spark, data_dir)}/roster")


def reclassified_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools whose class changed from one season to the next, per sport."""
    return R.class_changes(read_table(spark, data_dir, "classifications"))


def enrollment_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollment spread of each division's roster."""
    return R.enrollment_summary(roster_frame(spark, data_dir))


def classification_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """School-season-sport keys published in more than one differing version."""
    return R.classification_versions(read_table(spark, data_dir, "classifications"))


def duplicate_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names used by more than one school in a league."""
    return R.duplicate_names(read_table(spark, data_dir, "schools"))
