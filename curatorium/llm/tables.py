"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import work_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, safe from lost executors."""
    path = f"{work_path(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
