"""Tables of a dataset folder laid out as ``<root>/<name>.parquet``.

The three event logs belong to the lake tables below; the staging zone is
described by ``staged_files`` (one row per landed object) and
``staged_records`` (one row per CSV record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog import session
from tidelog.sources import staging

# Which lake table each stored log belongs to.
LOG_TABLES = {
    "account_events": "erp/sales/ACCOUNT",
    "order_line_events": "erp/sales/ORDER_LINE",
    "audit_events": "erp/audit/ACCOUNT_LOG",
}

ACCOUNT = "erp/sales/ACCOUNT"
ORDER_LINE = "erp/sales/ORDER_LINE"
ACCOUNT_LOG = "erp/audit/ACCOUNT_LOG"
ACCOUNT_KEY = ["ID"]
ORDER_LINE_KEY = ["ORDER_ID", "LINE_NO"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = f"{root.rstrip('/')}/{name}.parquet"
    return session.in_small_splits(spark, lambda own: own.read.parquet(path))


def log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored log with ``Op`` first and lineage last."""
    from tidelog.sources.eventlog import in_log_order

    return in_log_order(table(spark, root, name))


def staged(spark: SparkSession, root: str) -> staging.Staging:
    return staging.from_tables(table(spark, root, "staged_files"), table(spark, root, "staged_records"))
