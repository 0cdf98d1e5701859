"""Incremental, restart-safe load of newly stored scoreboard pages.

Stored fetches arrive as Parquet files; a Structured Streaming query picks up new files and
writes each micro-batch as changes (``sources.changes``): the best good fetch of every url in
the batch, and the games on these pages. A url's current games are those of its latest fetch
(fetched_at, then page_id) over all batches. That doesn't depend on the order of arrival, so
the games equal the batch result whatever the batch boundaries. Rejected contests and failed
or empty fetches go to quarantine tables, one folder per micro-batch. A replayed micro-batch
replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import pages as PG
from scorebook.session import cut_lineage
from scorebook.sources import changes
from scorebook.sources.sinks import write_parquet
from scorebook.sources.tables import SCHEMAS


def pages_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["scoreboard_pages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_batch(batch: DataFrame, batch_id: int, games_table: str, fetches_table: str,
                 quarantine: str) -> None:
    elements = cut_lineage(PG.page_elements(batch))
    write_parquet(PG.fetch_facts(batch).where(~F.col("good")).drop("good"),
                  f"{quarantine}/fetches/batch={batch_id}")
    parsed = PG.selected_boxscores(elements)
    write_parquet(PG.rejected_contests(parsed), f"{quarantine}/contests/batch={batch_id}")
    changes.append(PG.page_games(parsed), games_table, batch_id)
    changes.append(PG.selected_fetches(PG.headers(elements)), fetches_table, batch_id)


def current_games(games: DataFrame, fetches: DataFrame) -> DataFrame:
    """Games on the latest fetch of every url."""
    latest = (fetches.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("f"))
              .select("url", "f.page_id"))
    # A page that was delivered twice stands in two batches.
    return (games.select(*PG.PAGE_GAME_COLUMNS).distinct()
            .join(latest, ["url", "page_id"], "left_semi").select(*PG.PAGE_GAME_COLUMNS))


def run_ingest(stream: DataFrame, out_dir: str) -> DataFrame:
    """Run the incremental load over all available files; return the games
    table."""
    games_table = f"{out_dir}/games"
    fetches_table = f"{out_dir}/current_fetches"
    quarantine = f"{out_dir}/quarantine"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, games_table, fetches_table, quarantine)

    query = (stream.writeStream
             .option("checkpointLocation", f"{out_dir}/_checkpoint")
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    spark = stream.sparkSession
    elements = PG.page_elements(spark.createDataFrame([], SCHEMAS["scoreboard_pages"]))
    games = changes.read(spark, games_table, PG.page_games(PG.selected_boxscores(elements)).schema)
    fetches = changes.read(spark, fetches_table, PG.selected_fetches(PG.headers(elements)).schema)
    return current_games(games, fetches)
