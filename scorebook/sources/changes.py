"""Maintained tables as plain Parquet changes: one folder for each micro-batch.

A job appends what a micro-batch changes and reads the newest row of every key, so an
update costs what it changes. A replayed micro-batch replaces its own folder, and nothing is
repeated after a stop. Rows stay when newer ones follow, which also keeps a key's history.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def append(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All changes with the number of their batch; no rows before the first one."""
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from its newest batch. A batch holds a key once at most."""
    others = [c for c in changes.columns if c not in (*keys, BATCH)]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("row"))
            .select(*keys, "row.*"))
