"""Distributed scan of XLSX workbooks into one row per sheet row.

Files are listed by Spark's ``binaryFile`` source and decoded on the executors
with ``mapInPandas``, one workbook per task step, so many workbooks are read
in parallel and nothing passes through the driver. Decoding uses only the
standard library (``zipfile`` and ``xml.etree``): sheet lookup by name or the
active sheet, shared and inline strings, cached formula values, sparse cells
padded to the sheet's width, date styles and both date epochs.

A workbook is one unsplittable unit, so scale comes from many files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Tags met once per cell, spelt out: looking them up by prefix takes most of the time of a scan.
CELL, VALUE, INLINE = (f"{{{NS['m']}}}{tag}" for tag in ("c", "v", "is"))
# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}

#: Small workbooks are handed over together, in frames of about so many rows.
ROWS_PER_FRAME = 5_000

SCAN_SCHEMA = T.StructType([
    T.StructField("_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("_row", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
    T.StructField("_missing_sheet", T.BooleanType()),
    T.StructField("_problem", T.StringType()),
])


@lru_cache(maxsize=None)  # a sheet has at most 16,384 columns
def _column(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_index(ref: str) -> int:
    return _column(ref.rstrip("0123456789"))


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code).lower()
    return bool(re.search(r"[dmyhs]", plain))


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{NS['m']}}}t"))


def _serial_to_text(v: str, date1904: bool) -> str:
    epoch = datetime(1904, 1, 1) if date1904 else datetime(1899, 12, 30)
    micros = round(float(v) * 86_400_000_000)
    dt = epoch + timedelta(microseconds=micros)
    return dt.strftime("%Y-%m-%d %H:%M:%S.%f") if dt.microsecond else dt.strftime("%Y-%m-%d %H:%M:%S")


def decode_workbook(content: bytes, sheet: str | None, fallback_active: bool
                    ) -> tuple[str | None, bool, list[tuple[list, list]]]:
    """Rows of one sheet: (sheet name, sheet missing, [(cells, kinds)] from row 1).

    ``sheet`` names the sheet to read; when the workbook lacks it and
    ``fallback_active`` is set, the active sheet is read instead.
    """
    z = zipfile.ZipFile(io.BytesIO(content))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
    sheets = [(s.get("name"), s.get(f"{{{NS['r']}}}id")) for s in wb.find("m:sheets", NS)]
    view = wb.find("m:bookViews/m:workbookView", NS)
    active = int(view.get("activeTab", "0")) if view is not None else 0
    names = [n for n, _ in sheets]
    missing = sheet is not None and sheet not in names
    if missing and not fallback_active:
        return None, True, []
    chosen = sheets[active] if (sheet is None or missing) else sheets[names.index(sheet)]
    strings = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        strings = [_text(si) for si in sst.findall("m:si", NS)]
    date_styles = set()
    if "xl/styles.xml" in z.namelist():
        st = ET.fromstring(z.read("xl/styles.xml"))
        custom = {int(f.get("numFmtId")): f.get("formatCode", "")
                  for f in st.findall("m:numFmts/m:numFmt", NS)}
        xfs = st.find("m:cellXfs", NS)
        for i, xf in enumerate(xfs if xfs is not None else []):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
                date_styles.add(i)
    target = targets[chosen[1]].lstrip("/")
    path = target if target.startswith("xl/") else f"xl/{target}"
    rows: dict[int, dict[int, tuple[str, str]]] = {}
    for row in ET.fromstring(z.read(path)).iter(f"{{{NS['m']}}}row"):
        r = int(row.get("r"))
        cells = {}
        for c in row.findall(CELL):
            t = c.get("t", "n")
            v = c.find(VALUE)
            if t == "inlineStr":
                is_ = c.find(INLINE)
                value, kind = (_text(is_) if is_ is not None else None), "text"
            elif v is None or v.text is None:
                continue
            elif t == "s":
                value, kind = strings[int(v.text)], "text"
            elif t in ("str", "e"):
                value, kind = v.text, "text"
            elif t == "b":
                value, kind = ("True" if v.text == "1" else "False"), "boolean"
            elif t == "d":
                value, kind = v.text.replace("T", " "), "datetime"
            elif int(c.get("s", "0")) in date_styles:
                value, kind = _serial_to_text(v.text, date1904), "datetime"
            else:
                value, kind = v.text, "number"
            if value is not None:
                cells[_col_index(c.get("r"))] = (value, kind)
        if cells:
            rows[r] = cells
    if not rows:
        return chosen[0], missing, []
    width = max(max(c) + 1 for c in rows.values())
    out = []
    for r in range(1, max(rows) + 1):
        cells = rows.get(r, {})
        out.append(([cells.get(i, (None, None))[0] for i in range(width)],
                     [cells.get(i, (None, None))[1] for i in range(width)]))
    return chosen[0], missing, out


def _decoder(sheet: str | None, fallback_active: bool):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple] = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    name, missing, rows = decode_workbook(bytes(content), sheet, fallback_active)
                except Exception as e:  # a damaged file is reported, whatever is wrong with it
                    found.append((path, None, None, None, None, False, f"{type(e).__name__}: {e}"))
                    continue
                if missing and not rows:
                    found.append((path, name, None, None, None, True, None))
                found += [(path, name, i + 1, cells, kinds, missing, None) for i, (cells, kinds) in enumerate(rows)]
                if len(found) >= ROWS_PER_FRAME:
                    yield pd.DataFrame(found, columns=SCAN_SCHEMA.fieldNames())
                    found = []
        if found:
            yield pd.DataFrame(found, columns=SCAN_SCHEMA.fieldNames())
    return decode


def scan_workbooks(spark: SparkSession, root: str, sheet: str | None = "MAIN_INPUT",
                   fallback_active: bool = False, glob: str = "*.[xX][lL][sS][xX]") -> DataFrame:
    """One row per sheet row of every workbook under ``root``.

    ``glob`` selects the files by name; by default any ``.xlsx`` extension, in
    any letter case.

    Files lacking ``sheet`` give one row with ``_missing_sheet`` set (and no
    cells) unless ``fallback_active`` reads their active sheet instead. Files that
    cannot be read give one row that names the ``_problem``. The lock files that
    spreadsheet programs leave beside an open workbook (``~$`` names) are skipped.
    """
    from gagetrail.session import ship_package

    ship_package(spark)
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true").load(root)
        .filter(~F.substring_index("path", "/", -1).startswith("~$"))
        .select("path", "content")
    )
    return files.mapInPandas(_decoder(sheet, fallback_active), SCAN_SCHEMA)


def sheet_rows(scanned: DataFrame) -> DataFrame:
    """The decoded sheet rows, without the markers of missing sheets and damaged files."""
    return scanned.filter(F.col("_row").isNotNull()).drop("_missing_sheet", "_problem")


def unreadable_files(scanned: DataFrame) -> DataFrame:
    """Files that could not be read, with what was wrong."""
    return scanned.filter(F.col("_problem").isNotNull()).select("_file", "_problem")


def missing_sheets(scanned: DataFrame) -> DataFrame:
    """Files that lack the requested sheet."""
    return scanned.filter(F.col("_missing_sheet")).select("_file").distinct()
