"""What was appended to a log, and when, so that nobody has to list its files.

The journal is a tree of empty folders beside the log's day folders::

    <log>/_journal/columns/<number>,<name>,<type>
    <log>/_journal/appends/<date>/<time>,<append>                        begun
    <log>/_journal/appends/<date>/<time>,<append>,<first day>,<last day>  finished

Names hold all that there is to know: a reader lists the folders since its last
visit and opens no file.  An append that was begun but never finished may have
stored events all the same, so it sends the reader back to the file listing.
Marks are only ever added, so appends need no lock.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from tidelog import session

#: No append is expected to run longer than this.
LONGEST_APPEND = dt.timedelta(days=7)
#: Storage may keep times in whole seconds; two more milliseconds count as earlier.
CLOCK_STEP = 2000


def _date(time: int) -> dt.date:
    return dt.datetime.fromtimestamp(time / 1000, dt.timezone.utc).date()


def _mark(spark: SparkSession, log: str, *facts) -> None:
    time = session.storage_time(spark, log)
    session.make_folder(spark, f"{log}/_journal/appends/{_date(time)}/" + ",".join(map(str, (time, *facts))))


def recorded(spark: SparkSession, log: str, columns: Iterable[tuple[str, str]],
             append: Callable[[], Iterable[dt.date]]) -> None:
    """Runs ``append``, which stores events of ``columns`` (name and type) in
    ``log`` and returns the change days that it touched."""
    log = log.rstrip("/")
    known = column_types(spark, log)
    for name, kind in columns:
        if name not in known:
            session.make_folder(spark, f"{log}/_journal/columns/{len(known):05d},{session.quoted(name)},{session.quoted(kind)}")
            known[name] = kind
    append_id = uuid.uuid4().hex
    _mark(spark, log, append_id)
    days = sorted(append())
    _mark(spark, log, append_id, *((days[0], days[-1]) if days else ("", "")))


def column_types(spark: SparkSession, log: str) -> dict[str, str]:
    """The columns of all appends in the order in which they came, with their types."""
    found: dict[str, str] = {}
    for part in sorted(session.child_dirs(spark, f"{log.rstrip('/')}/_journal/columns")):
        _, name, kind = part.split(",")
        found.setdefault(session.unquoted(name), session.unquoted(kind))
    return found


def first_day_since(spark: SparkSession, log: str, since: int) -> tuple[bool, dt.date | None]:
    """Whether the journal knows all appends since the storage time ``since``,
    and the earliest change day that they touched."""
    root = f"{log.rstrip('/')}/_journal/appends"
    dates = session.child_dirs(spark, root)
    oldest = (_date(since) - LONGEST_APPEND).isoformat()
    begun, finished, first = set(), set(), None
    for date in (d for d in dates if d >= oldest):
        for part in session.child_dirs(spark, f"{root}/{date}"):
            time, append_id, *days = part.split(",")
            (finished if days else begun).add(append_id)
            if days and days[0] and int(time) >= since - CLOCK_STEP:
                day = dt.date.fromisoformat(days[0])
                first = min(first or day, day)
    return bool(dates) and begun <= finished, first
