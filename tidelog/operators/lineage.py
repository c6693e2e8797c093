"""Turning parsed staged records into events of the log.

An event is a source row plus its operation code and six lineage columns:

``cdc_filename``       full URI of the source file
``cdc_file_seq``       stamp + 64-digit record ordinal; orders a table's events
``cdc_last_modified``  the stamp as ``yyyy-MM-dd HH:mm:ss.SSS`` (not an mtime)
``cdc_year/month/day`` the stamp's date, the log's partition values
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import names

LINEAGE = ["cdc_filename", "cdc_file_seq", "cdc_last_modified", "cdc_year", "cdc_month", "cdc_day"]
PARTITIONS = ["cdc_year", "cdc_month", "cdc_day"]


def tag_full_load(df: DataFrame) -> DataFrame:
    """Mark rows of a full-load file as ``L`` events, replacing any ``Op``."""
    return df.withColumn("Op", F.lit("L"))


def lineage_columns(file_path="file_path", stamp="stamp", ordinal="record_no") -> dict:
    day = names.day_parts(stamp)
    return {
        "cdc_filename": F.col(file_path) if isinstance(file_path, str) else file_path,
        "cdc_file_seq": names.sequence_key(stamp, ordinal),
        "cdc_last_modified": names.change_timestamp(stamp),
        **day,
    }


def enrich(df: DataFrame, source_columns: list[str]) -> DataFrame:
    """Events from parsed records (``file_path, record_no, kind, stamp`` plus
    source columns): ``Op`` is ``L`` for load files and the record's own
    ``Op`` field otherwise, then the source columns and lineage."""
    op = F.when(F.col("kind") == "load", F.lit("L"))
    if "Op" in source_columns:
        op = op.otherwise(F.col("Op"))
    cols = [c for c in source_columns if c != "Op"]
    lin = lineage_columns()
    return df.select(
        op.alias("Op"), *[F.col(c) for c in cols], *[v.alias(k) for k, v in lin.items()]
    )
