"""Maintained tables kept current from the live score feed.

Each job is a Structured Streaming query whose micro-batches are written as changes
(``sources.changes``):

* Where messages are counted, the changes are the batch's different messages. Redeliveries
  are told by their id when the table is read, however late they come; no state is kept.
* Finished games come from a streaming aggregation that keeps each contest's newest final (an
  ordered-struct ``max``, so arrival order and batch boundaries don't matter). ``update``
  mode hands each micro-batch the contests whose final changed.

The stream checkpoint records which input files are done, and a replayed micro-batch replaces
its own changes: a restart neither loses nor repeats messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions.contest import with_parsed_contest
from scorebook.functions.dates import season_of
from scorebook.operators import feed as FD
from scorebook.operators import standings as S
from scorebook.sources import changes
from scorebook.sources.tables import SCHEMAS

RECORD_COLUMNS = ["school_id", "season", "sport", "league_code", "class_code", "team",
                  "wins", "losses", "games_played", "win_pct"]


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """Feed rows arriving as Parquet files under ``source`` (a folder or a
    glob pattern)."""
    reader = spark.readStream.schema(SCHEMAS["score_feed"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(rows: DataFrame, checkpoint: str, on_batch) -> None:
    query = (rows.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def collect_messages(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """All messages that have arrived, those of each micro-batch once."""
    _run(stream, checkpoint, lambda batch, batch_id: changes.append(batch.distinct(), log, batch_id))
    return changes.read(stream.sparkSession, log, stream.schema).drop(changes.BATCH)


def run_latest_state(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Contest state: newest message per contest and its message count."""
    return FD.latest_state(collect_messages(stream.drop("sent_at"), log, checkpoint))


def run_dedupe(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Deduplicated feed: first arrival of every message content and its copies."""
    return FD.dedupe(collect_messages(stream.drop("sent_at"), log, checkpoint))


def run_bursts(stream: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Bursts of each contest's messages. A late message can join two bursts into one, so they
    are formed from all messages that have arrived, not kept as state behind a watermark."""
    rows = stream.select("msg_id", "contest_id", "status", "seq", "sent_at", "received_at")
    return FD.bursts(collect_messages(rows, log, checkpoint))


def _final_summary(stream: DataFrame) -> DataFrame:
    """Each contest's newest final. A redelivered copy doesn't change a maximum, so no
    message ids are kept for it."""
    best = F.max(F.struct("seq", "received_at", "msg_id", "text", "league_code", "sport",
                          "game_date"))
    return stream.where(F.col("status") == FD.FINAL).groupBy("contest_id").agg(best.alias("m"))


FINAL_CHANGE = [*FD.FINAL_GAME_COLUMNS, "accepted"]


def _chosen(batch: DataFrame) -> DataFrame:
    """The parsed finals of a batch; a rejected one takes back its contest's game."""
    chosen = batch.select("contest_id", "m.league_code", "m.sport", "m.game_date", "m.msg_id",
                          "m.seq", "m.text")
    return with_parsed_contest(chosen).select(*FINAL_CHANGE)


def _current_games(finals: DataFrame) -> DataFrame:
    return changes.newest(finals, ["contest_id"]).where("accepted").select(*FD.FINAL_GAME_COLUMNS)


def run_final_games(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Finished games: each contest's newest final, corrections applied."""
    summary = _final_summary(stream)
    _run(summary, checkpoint,
         lambda batch, batch_id: changes.append(_chosen(batch), table, batch_id))
    return _current_games(changes.read(stream.sparkSession, table, _chosen(summary).schema))


def season_standings(finals: DataFrame, roster: DataFrame) -> DataFrame:
    """Standings of the roster teams of every season present in the finished
    games; games without a league match no roster, and a game of a team against
    itself doesn't count."""
    games = finals.withColumn("season", season_of("game_date"))
    teams = roster.join(games.select("season").distinct(), "season", "left_semi")
    played = games.where(F.col("away_team") != F.col("home_team"))
    return S.standings(played.withColumnRenamed("contest_id", "game_id"), teams)


def season_records(finals: DataFrame, roster: DataFrame) -> DataFrame:
    """The win-loss columns of ``season_standings``."""
    return season_standings(finals, roster).select(*RECORD_COLUMNS)


def run_live_standings(stream: DataFrame, roster: DataFrame, finals_table: str,
                       standings_table: str, checkpoint: str) -> DataFrame:
    """Division records kept current as finals and corrections arrive.

    Each micro-batch recomputes the seasons it touches: those of its contests, now and in
    earlier finals, since a correction can move a game. The newest batch of a season holds all
    its records, and one row without a school, so that a season can also become empty.
    """
    spark = stream.sparkSession
    summary = _final_summary(stream)
    schema = _chosen(summary).schema
    records = season_records(_chosen(summary), roster).schema

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        changes.append(_chosen(batch), finals_table, batch_id)
        finals = (changes.read(spark, finals_table, schema)
                  .withColumn("season", season_of("game_date")))
        touched = (finals.join(finals.where(F.col(changes.BATCH) == batch_id).select("contest_id"),
                               "contest_id", "left_semi").select("season").distinct())
        games = (_current_games(finals).withColumn("season", season_of("game_date"))
                 .join(touched, "season", "left_semi").drop("season"))
        changes.append(season_records(games, roster).unionByName(touched, allowMissingColumns=True),
                       standings_table, batch_id)

    _run(summary, checkpoint, on_batch)
    stored = changes.read(spark, standings_table, records)
    current = stored.groupBy("season").agg(F.max(changes.BATCH).alias(changes.BATCH))
    return (stored.join(current, ["season", changes.BATCH], "left_semi")
            .where(F.col("school_id").isNotNull()).select(*RECORD_COLUMNS))
