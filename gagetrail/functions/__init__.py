"""Column expressions shared by the calibration jobs: text, dates and readings.

Every function here returns a native Spark ``Column`` so that cleaning stays
inside whole-stage code generation.
"""

from gagetrail.functions.dates import (
    ENTRY_FORMATS,
    IMPORT_FORMATS,
    SYNC_FORMATS,
    datetime_cell_date,
    parse_date,
)
from gagetrail.functions.readings import PLAIN_DECIMAL, reading_error, reading_value
from gagetrail.functions.text import WHITESPACE, blank_to_null, is_blank, strip

__all__ = [
    "ENTRY_FORMATS", "IMPORT_FORMATS", "SYNC_FORMATS", "datetime_cell_date", "parse_date",
    "PLAIN_DECIMAL", "reading_error", "reading_value",
    "WHITESPACE", "blank_to_null", "is_blank", "strip",
]
