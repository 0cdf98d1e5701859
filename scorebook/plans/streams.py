"""Streaming jobs run over the stored tables: every file present is taken as
arrived, processed in micro-batches, and the maintained table returned.

Each job keeps its stream checkpoint and tables under the output folder of
its input folder, so running it again continues where it stopped (with no
new files it returns the table as it is).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.plans.rosters import roster_frame
from scorebook.session import checkpoint_dir, dataset_dir
from scorebook.sources.sinks import write_and_read
from scorebook.sources.tables import table_path
from scorebook.streaming import feed as SF
from scorebook.streaming import pages as SP


def _source(data_dir: str, name: str) -> str:
    # A glob, so the stream source accepts a table stored as one file or as
    # a folder of part files.
    return table_path(data_dir, name) + "*"


# Version of the streaming state layout. A stream checkpoint only resumes
# with the aggregation that wrote it, so a change to a streaming job's state
# bumps this number and starts its tables afresh in a new folder.
STATE_VERSION = 4


def _dirs(spark: SparkSession, data_dir: str, job: str) -> str:
    checkpoint_dir(spark)
    return f"{dataset_dir(spark, data_dir)}/streams/{job}-v{STATE_VERSION}"


def feed_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contest state table upserted from the feed stream."""
    out = _dirs(spark, data_dir, "feed_latest_state")
    stream = SF.feed_stream(spark, _source(data_dir, "score_feed"))
    state = SF.run_latest_state(stream, f"{out}/messages", f"{out}/_checkpoint")
    return write_and_read(state, f"{out}/table")


def _final_games(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    out = _dirs(spark, data_dir, job)
    stream = SF.feed_stream(spark, _source(data_dir, "score_feed"))
    games = SF.run_final_games(stream, f"{out}/changes", f"{out}/_checkpoint")
    return write_and_read(games, f"{out}/table")


def feed_final_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished-games table upserted from the feed stream, corrections applied."""
    return _final_games(spark, data_dir, "feed_final_games")


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated feed table maintained from the feed stream."""
    out = _dirs(spark, data_dir, "feed_dedupe")
    stream = SF.feed_stream(spark, _source(data_dir, "score_feed"))
    messages = SF.run_dedupe(stream, f"{out}/messages", f"{out}/_checkpoint")
    return write_and_read(messages, f"{out}/table")


def feed_contest_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of messages about each contest, pauses of more than 30 minutes between them."""
    out = _dirs(spark, data_dir, "feed_contest_bursts")
    stream = SF.feed_stream(spark, _source(data_dir, "score_feed"))
    return SF.run_bursts(stream, f"{out}/messages", f"{out}/_checkpoint")


def live_standings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Division win-loss records kept current from the feed stream."""
    out = _dirs(spark, data_dir, "live_standings")
    stream = SF.feed_stream(spark, _source(data_dir, "score_feed"))
    return SF.run_live_standings(stream, roster_frame(spark, data_dir), f"{out}/finals",
                                 f"{out}/standings", f"{out}/_checkpoint")


def feed_standings_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """All standings columns from the finished games of the feed, written as a table."""
    table = SF.season_standings(_final_games(spark, data_dir, "feed_standings"),
                                roster_frame(spark, data_dir))
    return write_and_read(table, f"{dataset_dir(spark, data_dir)}/feed_standings")


def incremental_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games table loaded incrementally from newly stored pages."""
    out = _dirs(spark, data_dir, "page_ingest")
    return SP.run_ingest(SP.pages_stream(spark, _source(data_dir, "scoreboard_pages")), out)
