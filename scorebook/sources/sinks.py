"""Writing result tables.

Each job owns the folders it writes under its output folder and replaces
them whole on every run (``mode("overwrite")``), so a rerun after a stop
never appends twice. Reading a written table back cuts the lineage of what
follows, which also makes a later stage restart from files rather than
recompute the whole plan after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, same column order."""
    columns = df.columns
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns) \
        if not partition_by else df.sparkSession.read.parquet(path).select(*columns)


# Quotes are doubled and line breaks stay inside quotes, so that any text comes back as it was.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "lineSep": "\n"}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Delimited text with a header row. NULL is written as an empty field, empty text
    as a pair of quotes."""
    writer = (df.write.mode("overwrite")
              .options(**CSV_OPTIONS)
              .option("nullValue", "")
              .option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by ``write_csv``. Fields without quotes and text are NULL: the
    reader gives them the null value below, which no written text equals."""
    return (spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path))
