"""Typed readers for the stored tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading
with a declared schema skips schema inference over the footers, and the
callers select only the columns they use, so the scan's ReadSchema stays
narrow and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "schools": T.StructType([
        T.StructField("school_id", T.LongType()),
        T.StructField("school_name", T.StringType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("mascot", T.StringType()),
    ]),
    "classifications": T.StructType([
        T.StructField("school_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sport", T.StringType()),
        T.StructField("class_code", T.StringType()),
        T.StructField("enrollment", T.IntegerType()),
        T.StructField("division_uid", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]),
    "crawl_dates": T.StructType([
        T.StructField("division_uid", T.StringType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("class_code", T.StringType()),
    ]),
    "scoreboard_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]),
    "score_feed": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("contest_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "game_scores": T.StructType([
        T.StructField("game_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sport", T.StringType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    # Decisions that move a school to another class during a season.
    "class_rulings": T.StructType([
        T.StructField("ruling_id", T.LongType()),
        T.StructField("school_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sport", T.StringType()),
        T.StructField("class_code", T.StringType()),
        T.StructField("effective_on", T.DateType()),
        T.StructField("decided_at", T.TimestampType()),
    ]),
    # Paper score books of older seasons, one row per typed line.
    "scorebook_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("away_name", T.StringType()),
        T.StructField("away_score", T.IntegerType()),
        T.StructField("home_name", T.StringType()),
        T.StructField("home_score", T.IntegerType()),
        T.StructField("typed_at", T.TimestampType()),
    ]),
    # Generic stored web pages (any site), used by element extraction.
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """The stored tables of one input folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
