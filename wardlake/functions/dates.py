"""Date parsing that never fails a job.

Spark 4 runs with ANSI mode on, where ``to_date`` and ``CAST('' AS DATE)``
raise on bad input. These helpers use the ``try_`` forms and an explicit shape
check, so a malformed value becomes NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Admission date layouts accepted by staging, in priority order: the first one that
# fits the whole text wins. Each entry is (shape the text must match, parse pattern).
ADMISSION_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_admission_date(c: str | Column, formats=ADMISSION_DATE_FORMATS) -> Column:
    """Parse mixed-format date text: the first layout whose shape matches the whole
    text and that names a real calendar date wins; anything else is NULL.

    No trimming is done, so padded, unpadded or otherwise irregular text is NULL.
    """
    text = _col(c)
    parsed = [
        F.when(text.rlike(shape), F.try_to_date(text, pattern))
        for shape, pattern in formats
    ]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def birth_date(c: str | Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; any other text gives NULL."""
    return parse_admission_date(c, ADMISSION_DATE_FORMATS[:1])


def iso_date(c: str | Column) -> Column:
    """Read text as a date the way a SQL cast does (surrounding blanks ignored);
    NULL, empty or unreadable text gives NULL instead of an error."""
    return F.trim(_col(c)).try_cast("date")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def age_in_years(birth: str | Column, on: str | Column) -> Column:
    """Completed years from ``birth`` to ``on`` (both dates); NULL if either is NULL."""
    b, d = _col(birth), _col(on)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return years - F.when(before_birthday, 1).otherwise(0)
