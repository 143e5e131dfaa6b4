"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeworks.session import job_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later jobs and retried tasks then read the written rows instead of
    repeating the work, also after an executor is lost.  The files stay in
    the working folder, because returned DataFrames read them lazily.
    """
    path = f"{job_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
