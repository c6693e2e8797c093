"""The staging zone: landed CSV objects, their classification and parsing.

Staging is described by two DataFrames:

``objects``
    one row per landed object: ``file_path`` (full URI), ``size_bytes``,
    ``landed_at`` (timestamp) and ``header`` (the first line, NULL when the
    object is empty or not CSV);
``records``
    one row per CSV record: ``file_path``, ``record_no`` (0-based position
    in the file, header excluded) and ``text`` (the record as written; it may
    span lines).

They come either from a landing service that already lists objects and
splits records (:func:`from_tables`), or straight from files in storage
(:func:`from_directory`).  Everything downstream is a Spark job over them:
no file is opened on the driver.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog import session
from tidelog.functions import csv, names
from tidelog.sources import splits

ACCEPTED_KINDS = ("load", "change")
#: Files read at once from a directory: their names pass through the driver.
GROUP_FILES = 10_000
LISTED = ("file_path", "size_bytes", "landed_at", "_source")


@dataclass(frozen=True)
class Staging:
    objects: DataFrame
    records: DataFrame
    #: Whether there are files that a limit left for the next time.
    more: bool = False


def from_tables(objects: DataFrame, records: DataFrame) -> Staging:
    """Staging given as an object listing and a record table."""
    return Staging(
        objects.select("file_path", "size_bytes", "landed_at", "header"),
        records.select("file_path", "record_no", "text"),
    )


def from_directory(spark: SparkSession, root: str, uri_root: str | None = None,
                   done: DataFrame | None = None, limit: int = GROUP_FILES) -> Staging:
    """Staging read from CSV files under ``root`` (any depth), without the files
    whose ``file_path`` is in ``done``: those are listed, but never opened.

    At most ``limit`` files are read, those that landed first; ``more`` tells
    whether others are left, so that a backlog of any size is worked off in groups.
    ``uri_root``, when given, replaces ``root`` at the start of each path so
    that lineage records the canonical URI of a mirrored or mounted bucket.

    Hidden objects (``_SUCCESS``, ``_temporary/...``) are not listed by
    Spark's file index and so never appear here.
    """
    listing = listed(session.listing(spark, root), root, uri_root)
    if done is not None:
        listing = listing.join(done.select("file_path"), "file_path", "left_anti")
    listing = classify(listing).withColumn("_read", F.col("kind").isin(*ACCEPTED_KINDS))
    group = [r["_source"] for r in listing.where("_read").orderBy("landed_at", "file_path").limit(limit + 1).select("_source").collect()]
    more, group = len(group) > limit, group[:limit]
    listing = listing.where(~F.col("_read") | F.col("_source").isin(group)) if more else listing
    return from_files(spark, root, listing.select(*LISTED), group, uri_root, more)


def listed(files: DataFrame, root: str, uri_root: str | None) -> DataFrame:
    """``file_path, size_bytes, landed_at`` of a listing by the binaryFile source,
    and the name that other sources have for the file."""
    path = F.col("path") if uri_root is None else rebase(F.col("path"), root, uri_root)
    return files.select(path.alias("file_path"), F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("landed_at"), F.col("_metadata.file_path").alias("_source"))


def from_files(spark: SparkSession, root: str, listing: DataFrame, group: list[str], uri_root: str | None = None,
               more: bool = False) -> Staging:
    """The objects of ``listing``, with the records of the files in ``group``.

    Files are read as lines, so a large file is split over many tasks like
    any text file; :func:`tidelog.sources.splits.records` puts records back
    together where they were read."""
    files = spark.read.format("text").option("recursiveFileLookup", True).option("lineSep", "\n").load(root)
    lines = files.where(F.col("_metadata.file_path").isin(group)).select(
        plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )
    path = F.col("file_path") if uri_root is None else rebase(F.col("file_path"), root, uri_root)
    recs = splits.records(lines).withColumn("file_path", path)
    headers = recs.where(F.col("record_no") == -1).select("file_path", F.col("text").alias("header"))
    return Staging(listing.drop("_source").join(headers, "file_path", "left"), recs.where(F.col("record_no") >= 0), more)


def file_lines(raw: DataFrame, root: str, uri_root: str | None = None) -> DataFrame:
    """One row per file: ``file_path, size_bytes, landed_at, lines`` (its
    records, header first) from whole-file text rows (``value`` plus the
    ``_metadata`` of a file source); works on streaming DataFrames too."""
    files = raw.select(
        plain_path(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        csv.records("value").alias("lines"),
    )
    if uri_root is not None:
        files = files.withColumn("file_path", rebase(F.col("file_path"), root, uri_root))
    return files


def plain_path(path: Column) -> Column:
    """A file source's path as listings spell it: without percent codes."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def rebase(path: Column, root: str, uri_root: str) -> Column:
    """Replace the local ``root`` prefix of a file URI by ``uri_root``."""
    local = root
    if "://" not in local and not local.startswith("file:"):
        local = os.path.abspath(local)
    local = re.sub(r"^file:/*", "/", local).rstrip("/")
    prefix = r"^(?:file:)?/*" + re.escape(local.lstrip("/")) + "/"
    return F.regexp_replace(path, prefix, uri_root.rstrip("/") + "/")


def classify(objects: DataFrame) -> DataFrame:
    """Add ``table_path``, ``kind``, ``stamp``, ``reason`` and ``load_part``.

    ``kind`` is ``ignored`` for empty or hidden objects, ``load`` or
    ``change`` for the two file-name forms with a real calendar stamp, and
    ``rejected`` for anything else, with ``reason`` ``bad_stamp`` (right form,
    impossible date-time) or ``bad_name``.
    """
    fp = F.col("file_path")
    # Intermediate columns keep each regex evaluated once per row.
    staged = objects.withColumn("_form", names.name_kind(fp)).withColumn("_stamp", names.name_stamp(fp))
    form, stamp = F.col("_form"), F.col("_stamp")
    valid = names.stamp_instant(stamp).isNotNull()
    ignored = (F.col("size_bytes") == 0) | names.is_hidden(fp)
    kind = (
        F.when(ignored, F.lit("ignored"))
        .when(form.isNotNull() & valid, form)
        .otherwise(F.lit("rejected"))
    )
    return (
        staged.withColumn("kind", kind)
        .withColumn("table_path", names.table_path(fp))
        .withColumn("stamp", F.when(F.col("kind").isin(*ACCEPTED_KINDS), stamp))
        .withColumn(
            "reason",
            F.when(
                F.col("kind") == "rejected",
                F.when(form.isNotNull(), F.lit("bad_stamp")).otherwise(F.lit("bad_name")),
            ),
        )
        .withColumn("load_part", F.when(F.col("kind") == "load", names.load_part(fp)))
        .drop("_form", "_stamp")
    )


def accepted(objects: DataFrame) -> DataFrame:
    """Objects that will be ingested: loads and changes with valid stamps."""
    return classify(objects).where(F.col("kind").isin(*ACCEPTED_KINDS))


def parsed(staging: Staging, files: DataFrame | None = None) -> DataFrame:
    """Records of accepted files in a schema-independent long form:
    ``table_path, file_path, record_no, kind, stamp, names, fields`` where
    ``names`` is the parsed header and ``fields`` the parsed record.

    ``files`` (accepted objects, already filtered to a table or batch) may be
    passed to restrict the records; the join is on ``file_path``.
    """
    if files is None:
        files = accepted(staging.objects)
    meta = files.select(
        "file_path", "table_path", "kind", "stamp", csv.header_names("header").alias("names"), "header"
    )
    return staging.records.join(meta, "file_path").select(
        "table_path", "file_path", "record_no", "kind", "stamp", "names",
        csv.fields(csv.without_line_end("text", "header")).alias("fields"),
    )


def named(column: str) -> Column:
    """Value of header column ``column`` in a long-form record: matched by
    name, NULL when the file lacks the column or the record is cut short."""
    pos = F.array_position(F.col("names"), F.lit(column))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def to_columns(long_df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project long-form records onto named string columns."""
    keep = keep if keep is not None else ["file_path", "record_no", "kind", "stamp"]
    return long_df.select(*keep, *[named(c).alias(c) for c in columns])


def header_columns(files: DataFrame) -> list[str]:
    """Union of the header names of ``files``, in order of first appearance
    by stamp; a file that reorders columns adds no new order.

    Only the distinct headers (a handful per table) reach the driver.
    """
    return header_columns_by_table(files.withColumn("table_path", F.lit(""))).get("", [])


def header_columns_by_table(files: DataFrame) -> dict[str, list[str]]:
    """:func:`header_columns` for every table of ``files`` in one job."""
    rows = (
        files.groupBy("table_path", "header")
        .agg(F.min("stamp").alias("first"))
        .where(F.col("header").isNotNull())
        .select("table_path", csv.header_names("header").alias("names"), "first")
        .collect()
    )
    out: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["table_path"], r["first"] or "")):
        cols = out.setdefault(r["table_path"], [])
        for n in r["names"]:
            if n is not None and n not in cols:
                cols.append(n)
    return out


def accepted_records(files: DataFrame) -> DataFrame:
    """Long-form records (as :func:`parsed`) of accepted files straight from
    per-file rows with ``lines``; no join, so it also runs on a stream."""
    objects = files.withColumn("header", F.when(F.size("lines") > 0, F.element_at("lines", 1)))
    acc = accepted(objects)
    return acc.select(
        "table_path", "file_path", "kind", "stamp", csv.header_names("header").alias("names"),
        "header", F.posexplode("lines").alias("pos", "text"),
    ).where("pos > 0").select(
        "table_path", "file_path", (F.col("pos") - 1).cast("long").alias("record_no"), "kind", "stamp",
        "names", csv.fields(csv.without_line_end("text", "header")).alias("fields"),
    )
