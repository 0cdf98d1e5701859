"""Results that later steps read more than once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from scorebook.session import checkpoint_dir


def store(df: DataFrame, folders_by: str | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read from there.

    Unlike a checkpoint it takes a single pass and compressed columns. The files live
    as long as the session's checkpoint folder. With ``folders_by``, each value of that
    column has its own folder, so that reading one value leaves the others alone.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=folders_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
