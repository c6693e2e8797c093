"""CSV record and field splitting as native column expressions.

Staged files follow RFC-4180 style CSV: ``,`` separates fields, ``"``
quotes a field, a doubled ``""`` inside quotes is a literal quote, and a
quoted field may contain commas and newlines.  An empty field, quoted or
not, is NULL; everything else is kept byte for byte (no trimming).

The patterns use the "unrolled loop" form (``"[^"]*(?:""[^"]*)*"``) so the
JVM regex engine consumes long quoted text iteratively instead of recursing
per character: a field of tens of kilobytes parses without stack growth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted field: opening quote, any text with doubled quotes, closing quote.
QUOTED = r'"[^"]*(?:""[^"]*)*"'

# One field of a record, matched after its leading comma (the record gets
# one prepended, so every match consumes at least one character): a quoted
# field (with any junk up to the next comma, as lenient readers keep it),
# an unquoted field, or nothing.
FIELD = r',(' + QUOTED + r'[^,]*|[^,"][^,]*|)'

# A field inside a file's text.  Only a quote at its start opens quotes; they may
# span lines, and without a closing quote they last to the end of the text.  The
# possessive forms never take half of a doubled quote for a closing one.
CLOSED = r'"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^",\n][^,\n]*+'
RECORD_FIELD = r'(?:' + CLOSED + r'|"[\s\S]*(?=\n\z)|)'

# One record of a file: fields up to a newline outside quotes.
RECORD = r'(' + RECORD_FIELD + r'(?:,' + RECORD_FIELD + r')*+)\n'

# A line whose quoted fields all close on it.
CLOSED_LINE = r'^(?:' + CLOSED + r'|)(?:,(?:' + CLOSED + r'|))*+\z'


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def raw_fields(text: str | Column) -> Column:
    """The fields of one record as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), _c(text)), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Value of one raw field: quotes removed, ``""`` turned into ``"``,
    and an empty field (``` `` ``` or ``""``) NULL."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(value != "", value)


def fields(text: str | Column) -> Column:
    """``array<string>`` of parsed values of one CSV record."""
    return F.transform(raw_fields(text), unquote)


def field_count(text: str | Column) -> Column:
    """Number of fields of a record; commas inside quotes do not count."""
    return F.size(raw_fields(text))


def records(content: str | Column) -> Column:
    """``array<string>`` of the records of a whole file's text, header first.
    A missing final newline is tolerated."""
    c = _c(content)
    terminated = F.when(c.endswith("\n") | (c == ""), c).otherwise(F.concat(c, F.lit("\n")))
    return F.regexp_extract_all(terminated, F.lit(RECORD), 1)


def header_names(header: str | Column) -> Column:
    """Column names of a header line, parsed like a record; a carriage return
    before its line end belongs to no name."""
    return fields(F.regexp_replace(header, r"\r$", ""))


def without_line_end(text: str | Column, header: str | Column) -> Column:
    """A record of a file whose lines end in carriage return and newline, as its
    header tells, without the carriage return."""
    text, header = (F.col(c) if isinstance(c, str) else c for c in (text, header))
    return F.when(header.endswith("\r"), F.regexp_replace(text, r"\r$", "")).otherwise(text)


def leaves_open(line: Column) -> Column:
    """Whether a quoted field is still open at the end of ``line``, which starts
    outside quotes.  For a line inside quotes, put a quote before it."""
    return F.contains(line, F.lit('"')) & ~line.rlike(CLOSED_LINE)
