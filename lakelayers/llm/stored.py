"""Intermediate tables kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakelayers.sinks.storage import work_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder below `spark.checkpoint.dir` and read it back.

    Cuts lineage without depending on any executor's disk. Joins over stored
    tables shuffle scans directly, which lets adaptive execution split a hot key.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
