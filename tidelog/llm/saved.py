"""Intermediate results kept in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelog import session


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, so a
    later step neither repeats the work nor depends on one executor's disk."""
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved`, as a Parquet table: later steps read only the columns
    that they need."""
    folder = session.work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
