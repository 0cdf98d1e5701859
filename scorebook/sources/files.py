"""Inputs kept as plain files rather than tables.

* A roster file: one row per school with its team name and enrollment (CSV
  with a header, or Parquet), for a single division given by the caller.
* Saved pages: loose HTML files, one page per file, read whole.
* A list of dates with a url prefix and suffix, for sites whose scoreboard
  urls differ from the crawl list's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROSTER_FILE_SCHEMA = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("enrollment", T.IntegerType()),
])


def read_roster(spark: SparkSession, path: str, league_code: str, sport: str, season: int,
                class_code: str, fmt: str = "csv") -> DataFrame:
    """A division roster from a file of (team, enrollment) rows.

    The result has the division-roster columns; ``school_id`` is a stable
    64-bit hash of the league and team name, and ``division_uid`` names the
    division. Repeated team names count once.
    """
    reader = spark.read.schema(ROSTER_FILE_SCHEMA)
    rows = reader.option("header", "true").csv(path) if fmt == "csv" else reader.parquet(path)
    division = F.concat_ws("/", F.lit(league_code), F.lit(sport), F.lit(str(season)),
                           F.lit(class_code))
    return (rows.where(F.col("team").isNotNull())
            .groupBy("team").agg(F.max("enrollment").alias("enrollment"))
            .select(F.xxhash64(F.lit(league_code), F.col("team")).alias("school_id"),
                    F.lit(season).cast("int").alias("season"), F.lit(sport).alias("sport"),
                    F.lit(class_code).alias("class_code"), "enrollment",
                    division.alias("division_uid"), F.lit(league_code).alias("league_code"),
                    "team"))


def read_html_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved pages, one per file, as (page_id, url, html): ``url`` is the
    file's path and ``page_id`` a 64-bit hash of it."""
    pages = spark.read.text(path, wholetext=True)
    source = F.input_file_name()
    return pages.select(F.xxhash64(source).alias("page_id"), source.alias("url"),
                        F.col("value").alias("html"))


def date_urls(dates: DataFrame, prefix: str, suffix: str, date_col: str = "game_date",
              date_format: str = "M/d/yyyy") -> DataFrame:
    """One url per distinct date: prefix, the date as month/day/year without
    zero padding, then suffix."""
    url: Column = F.concat(F.lit(prefix), F.date_format(date_col, date_format), F.lit(suffix))
    return dates.select(date_col).distinct().withColumn("url", url)
