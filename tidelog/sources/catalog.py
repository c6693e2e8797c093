"""The primary-key catalog and lake listings.

The catalog has one ``(TABLE_NAME, COLUMN_NAME)`` row per key column; the
row order is the key order.  A table is matched by the last segment of its
path, exactly (case-sensitive); a table without rows is keyless.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import names
from tidelog.operators.sequence import with_position


def read_key_catalog(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The catalog as stored, with ``position`` = 1-based row position.

    Parquet and CSV (header line, all strings) are read.  Row order is the
    file order: the scan's row ids increase with file position.
    """
    fmt = fmt or ("csv" if path.endswith(".csv") else "parquet")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.load(path).select("TABLE_NAME", "COLUMN_NAME")
    ordered = df.withColumn("_order", F.monotonically_increasing_id())
    numbered = with_position(ordered, [(F.col("_order"), True)])
    return numbered.select(F.col("position").cast("int"), "TABLE_NAME", "COLUMN_NAME")


def primary_keys(catalog: DataFrame) -> DataFrame:
    """``table_name, key_columns``: key columns in catalog order, a repeated
    catalog row counted once."""
    return catalog.groupBy(F.col("TABLE_NAME").alias("table_name")).agg(
        F.array_distinct(
            F.transform(
                F.array_sort(F.collect_list(F.struct("position", "COLUMN_NAME"))),
                lambda x: x["COLUMN_NAME"],
            )
        ).alias("key_columns")
    )


def resolve_keys(tables: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``table_name`` and ``key_columns`` (``[]`` when keyless) to a
    DataFrame of ``table_path`` values.  The catalog side is one row per
    table name."""
    keys = primary_keys(catalog)
    with_name = tables.withColumn("table_name", names.table_name("table_path"))
    return with_name.join(keys, "table_name", "left").withColumn(
        "key_columns", F.coalesce("key_columns", F.array().cast("array<string>"))
    )


def key_status(key_columns: str = "key_columns", table_columns: str = "table_columns"):
    """``keyless``, ``unknown_column`` (a key column the table lacks) or
    ``keyed``."""
    kc = F.col(key_columns)
    missing = F.size(F.array_except(kc, F.col(table_columns))) > 0
    return (
        F.when(F.size(kc) == 0, F.lit("keyless"))
        .when(missing, F.lit("unknown_column"))
        .otherwise(F.lit("keyed"))
    )


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    """Committed Parquet files under a lake root with their table path
    (relative to the root) and change day.  Spark's listing leaves out
    ``_temporary`` leftovers, markers and other hidden files; only paths are
    read, not file contents."""
    files = session.listing(spark, root, "*.parquet")
    inside = re.escape(re.sub(r"^[A-Za-z][\w+.-]*:/*|^/+", "", root).rstrip("/"))
    rel = F.regexp_extract("path", r"^(?:[A-Za-z][\w+.-]*:)?/*" + inside + r"/(.*)/cdc_year=", 1)
    day = F.regexp_extract("path", r"/cdc_year=(\d+)/cdc_month=(\d+)/cdc_day=(\d+)/", 0)
    return files.select(
        "path",
        rel.alias("table_path"),
        F.make_date(
            F.regexp_extract(day, r"cdc_year=(\d+)", 1).cast("int"),
            F.regexp_extract(day, r"cdc_month=(\d+)", 1).cast("int"),
            F.regexp_extract(day, r"cdc_day=(\d+)", 1).cast("int"),
        ).alias("change_day"),
    ).where(F.col("table_path") != "")


def lake_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per table of a lake root that holds committed log data:
    ``table_path, day_count, first_day, last_day``.  A table is the path
    prefix before ``/cdc_year=``."""
    return (
        lake_files(spark, root)
        .groupBy("table_path")
        .agg(
            F.countDistinct("change_day").cast("int").alias("day_count"),
            F.min("change_day").alias("first_day"),
            F.max("change_day").alias("last_day"),
        )
    )
