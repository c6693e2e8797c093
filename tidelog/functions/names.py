"""Column expressions over staged file paths and their stamps.

Every staged object is addressed by a URI such as
``s3a://bucket/erp/sales/ACCOUNT/20240401-012921008.csv``.  Its base name
carries an 18-character *stamp* ``yyyyMMdd-HHmmssSSS`` that dates every
record of the file; the directory between the bucket and the base name is
the *table path*.  All helpers here are native Spark expressions, so they
run inside whole-stage codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name forms.  A full load is split into numbered parts that share one
# stamp; a change file is named by its stamp alone.  Matching is
# case-sensitive.
LOAD_NAME = r"^FULLLOAD-(\d{8}-\d{9})-LOAD(\d{8})\.csv$"
CHANGE_NAME = r"^(\d{8}-\d{9})\.csv$"

_URI = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/]*/"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def base_name(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_c(path), "/", -1)


def object_key(path: str | Column) -> Column:
    """Path after ``scheme://bucket/``."""
    return F.regexp_extract(_c(path), _URI + r"(.*)$", 1)


def table_path(path: str | Column) -> Column:
    """Text between ``scheme://bucket/`` and the base name."""
    return F.regexp_extract(_c(path), _URI + r"(.*)/[^/]*$", 1)


def table_name(tpath: str | Column) -> Column:
    """Last segment of a table path."""
    return F.substring_index(_c(tpath), "/", -1)


def is_hidden(path: str | Column) -> Column:
    """True when a segment after the bucket starts with ``_`` (``_SUCCESS``,
    ``_temporary/...``): such objects are work files, not data."""
    return object_key(path).rlike(r"(^|/)_")


def name_stamp(path: str | Column) -> Column:
    """The stamp of a load or change file name, else NULL (validity unchecked)."""
    name = base_name(path)
    load = F.regexp_extract(name, LOAD_NAME, 1)
    change = F.regexp_extract(name, CHANGE_NAME, 1)
    return (
        F.when(load != "", load).when(change != "", change).otherwise(F.lit(None).cast("string"))
    )


def name_kind(path: str | Column) -> Column:
    """``'load'``, ``'change'`` or NULL by the form of the base name."""
    name = base_name(path)
    return (
        F.when(name.rlike(LOAD_NAME), F.lit("load"))
        .when(name.rlike(CHANGE_NAME), F.lit("change"))
        .otherwise(F.lit(None).cast("string"))
    )


def load_part(path: str | Column) -> Column:
    """The 8-digit part number of a load file as an int, else NULL."""
    part = F.regexp_extract(base_name(path), LOAD_NAME, 2)
    return F.when(part != "", part.cast("int"))


def stamp_text(stamp: str | Column) -> Column:
    """``yyyyMMdd-HHmmssSSS`` rewritten as ``yyyy-MM-dd HH:mm:ss.SSS``
    (textually; no validation)."""
    return F.regexp_replace(
        _c(stamp),
        r"^(\d{4})(\d{2})(\d{2})-(\d{2})(\d{2})(\d{2})(\d{3})$",
        "$1-$2-$3 $4:$5:$6.$7",
    )


def stamp_instant(stamp: str | Column) -> Column:
    """The stamp as a zone-free ``timestamp_ntz``; NULL unless it is a real
    calendar date-time.  No lenient roll-over (month 13, Feb 30, hour 24 and
    second 60 are NULL) and no daylight-saving shift, because no zone is
    involved."""
    s = _c(stamp)
    secs = F.concat(F.substring(s, 14, 2), F.lit("."), F.substring(s, 16, 3))
    ts = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
        F.substring(s, 10, 2).cast("int"),
        F.substring(s, 12, 2).cast("int"),
        secs.cast("decimal(5,3)"),
    )
    return F.when(s.rlike(r"^\d{8}-\d{9}$") & (F.substring(s, 14, 2) < "60"), ts)


def stamp_hour(stamp: str | Column) -> Column:
    """The stamp truncated to its hour, as a zone-free ``timestamp_ntz``."""
    text = F.concat(F.substring(stamp_text(stamp), 1, 13), F.lit(":00:00"))
    return F.when(stamp_instant(stamp).isNotNull(), text.try_cast("timestamp_ntz"))


def change_timestamp(stamp: str | Column) -> Column:
    """``cdc_last_modified`` for a stamp: its text form when valid, else NULL."""
    ts = stamp_instant(stamp)
    return F.when(ts.isNotNull(), stamp_text(stamp))


def sequence_key(stamp: str | Column, ordinal: str | Column) -> Column:
    """The 82-character ordering key: the stamp, then the record's 0-based
    ordinal in its file as 64 zero-padded digits.  String order of the key is
    event order within a table."""
    return F.concat(_c(stamp), F.lpad(_c(ordinal).cast("string"), 64, "0"))


def day_parts(stamp: str | Column) -> dict[str, Column]:
    """Change-day partition values (integers, no padding) of a stamp."""
    s = _c(stamp)
    return {
        "cdc_year": F.substring(s, 1, 4).cast("int"),
        "cdc_month": F.substring(s, 5, 2).cast("int"),
        "cdc_day": F.substring(s, 7, 2).cast("int"),
    }


def change_day(year: str | Column = "cdc_year", month: str | Column = "cdc_month",
               day: str | Column = "cdc_day") -> Column:
    """The change day as a date from the partition columns; an impossible
    combination raises an error instead of rolling over."""
    return F.make_date(_c(year), _c(month), _c(day))


def date_text(year: str | Column = "cdc_year", month: str | Column = "cdc_month",
              day: str | Column = "cdc_day") -> Column:
    """Zero-padded ``yyyy-MM-dd`` text of a change day."""
    return F.date_format(change_day(year, month, day), "yyyy-MM-dd")
