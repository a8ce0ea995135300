"""Parallel decoding of uploaded ``.xlsx`` workbooks into sheet rows of cell texts.

``read_workbooks`` lists the files with Spark's ``binaryFile`` source and decodes
each file's first sheet inside ``mapInPandas``, so files are read in parallel on
executors and never pass through the driver.  The decoder handles shared and
inline strings, rich-text runs, cached values of formula cells, boolean cells,
and numbers with date formats in both the 1900 and 1904 date systems.  Gaps
between cells become nulls; every sheet row from the first to the last appears,
a row without cells as ``[null]``.  A file that cannot be decoded gives one row without
cells that names the problem.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from demandlab.session import ship_code_by_value

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30), and those with a time.
DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
TIME_FORMAT_IDS = {18, 19, 20, 21, 22, 45, 46, 47}
EPOCH_1900 = dt.datetime(1899, 12, 30)
EPOCH_1904 = dt.datetime(1904, 1, 1)

SHEET_ROWS = "file string, row_idx int, cells array<string>, problem string, date1904 boolean"
# What decoding a damaged, encrypted or incomplete file raises.
DAMAGED = (
    zipfile.BadZipFile, zlib.error, struct.error, ET.ParseError, EOFError, LookupError, ValueError, TypeError,
    AttributeError, OverflowError, StopIteration, RuntimeError,
)


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text(el) -> str:
    """Plain or partly formatted text; phonetic hints above it are no part of it."""
    runs = [part.find(f"{MAIN}t") if part.tag == f"{MAIN}r" else part for part in el if part.tag in (f"{MAIN}t", f"{MAIN}r")]
    return "".join(t.text or "" for t in runs if t is not None)


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml")):
        if el.tag == f"{MAIN}si":
            out.append(_text(el))
            el.clear()
    return out


def _date_styles(zf: zipfile.ZipFile) -> dict[int, bool]:
    """Cell style index -> whether its number format shows a time, for date-formatted styles."""
    if "xl/styles.xml" not in zf.namelist():
        return {}
    root = ET.parse(zf.open("xl/styles.xml")).getroot()
    custom: dict[int, bool] = {}
    fmts = root.find(f"{MAIN}numFmts")
    for nf in fmts if fmts is not None else []:
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", nf.get("formatCode", "")).lower()
        if re.search(r"[ymdhs]", code):
            custom[int(nf.get("numFmtId"))] = bool(re.search(r"[hs]", code))
    xfs = root.find(f"{MAIN}cellXfs")
    styles: dict[int, bool] = {}
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS:
            styles[i] = fid in TIME_FORMAT_IDS
        elif fid in custom:
            styles[i] = custom[fid]
    return styles


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.parse(zf.open("xl/workbook.xml")).getroot()
    pr = wb.find(f"{MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "0") in ("1", "true")
    sheet = wb.find(f"{MAIN}sheets")[0]
    rid = sheet.get(f"{REL}id")
    rels = ET.parse(zf.open("xl/_rels/workbook.xml.rels")).getroot()
    target = next(r.get("Target") for r in rels.iter(f"{PKG_REL}Relationship") if r.get("Id") == rid)
    path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
    return path, date1904


def _serial_text(value: str, date1904: bool, with_time: bool) -> str:
    days = float(value)
    when = (EPOCH_1904 if date1904 else EPOCH_1900) + dt.timedelta(seconds=round(days * 86400))
    if with_time or days != int(days):
        return when.strftime("%Y-%m-%d %H:%M:%S")
    return when.strftime("%Y-%m-%d")


def decode_sheet(content: bytes) -> tuple[list[list[str | None]], bool]:
    """Cell texts of the first sheet, one list per sheet row from row 0 to the last row, and whether days count from 1904."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(zf)
    dates = _date_styles(zf)
    sheet_path, date1904 = _first_sheet(zf)
    rows: dict[int, dict[int, str | None]] = {}
    next_row = 0
    for _, el in ET.iterparse(zf.open(sheet_path)):
        if el.tag != f"{MAIN}row":
            continue
        r = int(el.get("r")) - 1 if el.get("r") else next_row
        next_row = r + 1
        cells: dict[int, str | None] = {}
        next_col = 0
        for c in el.iter(f"{MAIN}c"):
            ref = c.get("r")
            col = _col_index(ref) if ref else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(f"{MAIN}v")
            if kind == "inlineStr":
                is_el = c.find(f"{MAIN}is")
                value = _text(is_el) if is_el is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "s":
                value = strings[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text.strip() == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            elif kind == "d":
                value = v.text.replace("T", " ")
            elif int(c.get("s", "0")) in dates:
                value = _serial_text(v.text, date1904, dates[int(c.get("s", "0"))])
            else:
                value = v.text
            cells[col] = value
        rows[r] = cells
        el.clear()
    out = []
    for r in range(max(rows) + 1 if rows else 0):
        cells = rows.get(r, {})
        width = max(cells) + 1 if cells else 1
        out.append([cells.get(i) for i in range(width)])
    return out, date1904


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows, date1904 = decode_sheet(bytes(content))
            except DAMAGED as error:
                problem = f"{type(error).__name__}: {error}"
                yield pd.DataFrame({"file": [path], "row_idx": [None], "cells": [None], "problem": [problem], "date1904": [None]})
            else:
                yield pd.DataFrame({"file": path, "row_idx": range(len(rows)), "cells": rows, "problem": None, "date1904": date1904})


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """``(file, row_idx, cells, problem, date1904)`` for the first sheet of every workbook given as ``(path, content)``.

    ``problem`` is null for decoded rows; a file that cannot be decoded has one row with nothing else.
    Date cells are written as dates; ``date1904`` says how to read days that the file stores as plain numbers.
    """
    ship_code_by_value()
    return workbooks.select("path", "content").mapInPandas(_decode_batches, SHEET_ROWS)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """``(file, row_idx, cells, problem, date1904)`` for the first sheet of every workbook under ``folder``."""
    return decode_workbooks(spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder))
