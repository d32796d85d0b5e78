"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanlens.session import run_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then neither repeat the work nor depend on any one executor.
    """
    path = f"{run_dir(frame.sparkSession, 'corpus')}/{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
