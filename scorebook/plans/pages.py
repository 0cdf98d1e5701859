"""Crawl and page jobs: manifest, fetch selection, contest extraction and
parsing, and crawler monitoring.

Pages are parsed once (``operators.pages.page_elements``): the first job that needs page
content writes the small result as a table, and later jobs add the files that have come since.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.operators import pages as PG
from scorebook.session import cut_lineage, dataset_dir
from scorebook.sources import changes
from scorebook.sources.html import extract_elements
from scorebook.sources.sinks import write_and_read, write_parquet
from scorebook.sources.tables import read_table


FILE = ["file", "modified"]
PARSED_FILES = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("modified", T.TimestampType())])


def scoreboard_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed elements and fetch facts of every stored scoreboard page.

    They are kept as changes, with a list of the files they come from. Only new and rewritten
    files are parsed. Several jobs may do so at the same time: each writes a batch of its own,
    and one batch counts for each file. The list is written last, so a stopped batch never counts.
    """
    out = f"{dataset_dir(spark, data_dir)}/parsed_pages"
    pages = read_table(spark, data_dir, "scoreboard_pages").select(
        "*", F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time").alias("modified"))
    files = pages.select(*FILE).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    parsed = changes.read(spark, f"{out}/files", PARSED_FILES)
    fresh = cut_lineage(files.join(parsed, FILE, "left_anti"))
    if not fresh.isEmpty():
        batch = uuid4().int >> 65
        changes.append(PG.page_elements(pages.join(fresh, FILE, "left_semi"), FILE),
                       f"{out}/elements", batch)
        changes.append(fresh, f"{out}/files", batch)
        parsed = changes.read(spark, f"{out}/files", PARSED_FILES)
    counted = cut_lineage(parsed.join(files, FILE, "left_semi").groupBy(*FILE)
                          .agg(F.max(changes.BATCH).alias(changes.BATCH)))
    files.unpersist()
    elements = changes.read(spark, f"{out}/elements", PG.page_elements(pages, FILE).schema)
    return (elements.join(F.broadcast(counted), [*FILE, changes.BATCH], "left_semi")
            .drop(*FILE, changes.BATCH))


def manifest_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.manifest(read_table(spark, data_dir, "crawl_dates"))


def crawl_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoreboard url of every division and date, written as the manifest."""
    return write_and_read(manifest_frame(spark, data_dir),
                          f"{dataset_dir(spark, data_dir)}/manifest")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.fetch_facts(read_table(spark, data_dir, "scoreboard_pages"))


def load_scoreboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch to use for each manifest url; failed and empty fetches are
    written to a quarantine table."""
    out = dataset_dir(spark, data_dir)
    facts = _facts(spark, data_dir)
    write_parquet(facts.where(~F.col("good")).drop("good"), f"{out}/quarantine/fetches")
    loaded = PG.manifest_pages(manifest_frame(spark, data_dir), PG.selected_fetches(facts))
    return write_and_read(loaded.select("division_uid", "game_date", "url", "page_id", "fetched_at"),
                          f"{out}/selected_pages")


def extract_contest_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every boxscore element of every stored page, whatever its status."""
    return PG.boxscores(scoreboard_elements(spark, data_dir)) \
        .select("page_id", "pos", "contest_id", "text")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return PG.selected_boxscores(scoreboard_elements(spark, data_dir))


def page_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed games from each url's selected page, default parsing."""
    return PG.page_games(_parsed(spark, data_dir))


def page_games_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed games from selected pages, compatibility parsing."""
    return PG.page_games_compat(_parsed(spark, data_dir))


def rejected_page_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxscore elements of selected pages that default parsing rejects,
    written to the quarantine table."""
    rejected = PG.rejected_contests(_parsed(spark, data_dir))
    return write_and_read(rejected, f"{dataset_dir(spark, data_dir)}/quarantine/contests")


def element_text_by_attribute(spark: SparkSession, data_dir: str,
                              attribute: str = "class", value: str = "ad") -> DataFrame:
    """Text of every element whose ``attribute`` equals ``value`` in the stored
    web pages."""
    pages = read_table(spark, data_dir, "pages")
    return extract_elements(pages, attribute, value, keep=["page_id"]) \
        .select("page_id", "pos", "text")


def page_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per league, sport and season of the manifest."""
    return PG.fetch_health(manifest_frame(spark, data_dir), _facts(spark, data_dir))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest dates whose page was never fetched successfully."""
    return PG.missing_pages(manifest_frame(spark, data_dir), _facts(spark, data_dir))


def contests_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element counts by contest state on each selected manifest page."""
    elements = scoreboard_elements(spark, data_dir)
    loaded = PG.manifest_pages(manifest_frame(spark, data_dir),
                               PG.selected_fetches(PG.headers(elements)))
    counts = PG.state_counts(elements)
    return loaded.join(counts, "page_id", "left").select(
        "division_uid", "game_date", "page_id",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c)
          for c in ["boxscore", "live", "pregame", "postponed", "other"]])


def unfinished_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements of selected manifest pages whose state is not boxscore."""
    elements = scoreboard_elements(spark, data_dir)
    loaded = PG.manifest_pages(manifest_frame(spark, data_dir),
                               PG.selected_fetches(PG.headers(elements)))
    rows = PG.element_rows(elements).where(F.col("state") != PG.FINISHED)
    return loaded.select("division_uid", "game_date", "page_id").join(rows, "page_id").select(
        "division_uid", "game_date", "page_id", "pos", "contest_id", "state", "text")


def page_games_by_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One league-wide row per contest. The contest games table is replaced whole, so
    contests that the selected pages no longer list are gone from it."""
    return write_and_read(PG.games_by_contest(_parsed(spark, data_dir)),
                          f"{dataset_dir(spark, data_dir)}/contest_games")


def cross_division_contests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contests listed on selected pages of more than one division."""
    elements = scoreboard_elements(spark, data_dir)
    loaded = PG.manifest_pages(manifest_frame(spark, data_dir),
                               PG.selected_fetches(PG.headers(elements)))
    parsed = PG.selected_boxscores(elements)
    with_division = parsed.join(loaded.select("page_id", "division_uid"), "page_id")
    return PG.cross_division(with_division)


def page_refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each refetched page changed between its first and last good fetch."""
    return PG.refetch_changes(scoreboard_elements(spark, data_dir))
