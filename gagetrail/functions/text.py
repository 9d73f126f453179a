"""Text cleaning that matches Python's ``str.strip()`` on Unicode white space."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point Python's str.isspace() accepts (tab, line breaks, no-break and
# ideographic spaces and the like); Spark's trim() alone removes only U+0020.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null, blank becomes ''."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Strip, then turn an empty result into null."""
    return F.nullif(strip(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is null or holds only white space."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))
