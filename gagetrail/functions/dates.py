"""Calibration date parsing under the formats each loader accepts.

Each format must match the whole stripped text. Month and day take one or two
digits (a leading zero is allowed) and the day may also be a space followed by
one digit; ``yyyy`` is exactly four digits and at least 0001, ``yy`` exactly
two, read as 19yy for 69-99 and 20yy otherwise. The result must be a real
calendar date, so ``2/30/2024`` gives null. A value with a time of day matches
no format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gagetrail.functions.text import strip

_MONTH = r"(0?[1-9]|1[0-2])"
_DAY = r"(0?[1-9]|[12][0-9]|3[01]| [1-9])"
_YEAR4 = r"([0-9]{4})"
_YEAR2 = r"([0-9]{2})"

# Format name -> (whole-text pattern, meaning of the three groups).
_PATTERNS = {
    "M/d/yyyy": (f"^{_MONTH}/{_DAY}/{_YEAR4}$", ("month", "day", "year")),
    "yyyy-M-d": (f"^{_YEAR4}-{_MONTH}-{_DAY}$", ("year", "month", "day")),
    "M-d-yyyy": (f"^{_MONTH}-{_DAY}-{_YEAR4}$", ("month", "day", "year")),
    "M/d/yy": (f"^{_MONTH}/{_DAY}/{_YEAR2}$", ("month", "day", "year2")),
}

# The formats of the normalised sheet import, the flat sync and the nested entry.
IMPORT_FORMATS = ("M/d/yyyy", "yyyy-M-d", "M-d-yyyy")
SYNC_FORMATS = ("M/d/yyyy", "yyyy-M-d", "M-d-yyyy", "M/d/yy")
ENTRY_FORMATS = ("M/d/yyyy",)


def _one_format(text: Column, name: str) -> Column:
    pattern, roles = _PATTERNS[name]
    parts = {
        role: F.regexp_extract(text, pattern, i + 1) for i, role in enumerate(roles)
    }
    month = parts["month"].cast("int")
    day = F.btrim(parts["day"]).cast("int")
    if "year" in parts:
        year = parts["year"].cast("int")
    else:
        yy = parts["year2"].cast("int")
        year = F.when(yy >= 69, yy + 1900).otherwise(yy + 2000)
    canonical = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(
        text.rlike(pattern) & (year >= 1),
        F.try_to_date(canonical, "yyyy-MM-dd"),
    )


def parse_date(c: Column | str, formats: tuple[str, ...] = IMPORT_FORMATS,
               stripped: bool = False) -> Column:
    """Strip the text and try each format in order; no match, null or '' gives null.

    ``stripped`` says the text is already stripped of white space.
    """
    text = F.col(c) if isinstance(c, str) else c
    if not stripped:
        text = strip(text)
    return F.coalesce(*[_one_format(text, name) for name in formats], F.lit(None).cast("date"))


def upload_date(text: Column) -> Column:
    """The date of an upload sheet's text cell: year first, or month, day and a year of four or two digits.

    The parts take the same separator (``-``, ``/`` or ``.``), and a time of day
    after them is dropped. Two-digit years below 70 are 20yy, the others 19yy.
    """
    time = r"(?:\s+([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
    found = None
    for pattern, (y, m, d) in ((r"^([0-9]{4})([-/.])([0-9]{1,2})\2([0-9]{1,2})" + time, (1, 3, 4)),
                               (r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4}|[0-9]{2})" + time, (4, 1, 3))):
        part = lambda i: F.regexp_extract(text, pattern, i)
        short = part(y).try_cast("int")
        year = F.when(F.length(part(y)) > 2, short).when(short < 70, short + 2000).otherwise(short + 1900)
        date = F.when(text.rlike(pattern) & (year >= 1), F.try_to_date(
            F.format_string("%04d-%02d-%02d", year, part(m).try_cast("int"), part(d).try_cast("int")), "yyyy-MM-dd"))
        found = date if found is None else F.coalesce(found, date)
    return found


def datetime_cell_date(c: Column | str) -> Column:
    """The date of a workbook date-time cell, written ``yyyy-MM-dd HH:mm:ss[.f]``."""
    text = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
