"""Spreadsheet workbooks (.xlsx) read into raw text rows.

A workbook cannot be split, so each workbook is parsed whole inside one
task and the parallelism is across workbooks.  Parsing uses the standard
library only: the workbook is a zip of XML parts.  Formula cells keep their
formula as text (``=Sheet!B9``), so broken formulas arrive visibly.
"""

from __future__ import annotations

import sys

import io
import re
import zipfile
from collections.abc import Iterable, Sequence
from xml.etree import ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.text import file_name
from comptoir.sources.csv_files import sanitize_columns

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "p": "http://schemas.openxmlformats.org/package/2006/relationships",
}
# Functions of this module run in Python workers; ship them by value so
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "_source_file string, _ingested_at timestamp, ligne int, valeurs array<struct<colonne:string,valeur:string>>"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and "e" not in v.lower() else repr(f)


def workbook_rows(data: bytes, sheet: str | None = None) -> list[list[str | None]]:
    """Rows of one sheet (named, or the active one) as lists of text cells."""
    z = zipfile.ZipFile(io.BytesIO(data))
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    sheets = wb.findall("m:sheets/m:sheet", _NS)
    if sheet is None:
        view = wb.find("m:bookViews/m:workbookView", _NS)
        chosen = sheets[int(view.get("activeTab", "0")) if view is not None else 0]
    else:
        chosen = next(s for s in sheets if s.get("name") == sheet)
    target = targets[chosen.get(f"{{{_NS['r']}}}id")].lstrip("/")
    part = target if target.startswith("xl/") else f"xl/{target}"
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in sst.findall("m:si", _NS)]
    ws = ET.fromstring(z.read(part))
    rows: dict[int, dict[int, str | None]] = {}
    width = 0
    for row in ws.findall("m:sheetData/m:row", _NS):
        r = int(row.get("r")) - 1
        cells = rows.setdefault(r, {})
        for c in row.findall("m:c", _NS):
            idx = _col_index(c.get("r"))
            width = max(width, idx + 1)
            f, v, kind = c.find("m:f", _NS), c.find("m:v", _NS), c.get("t")
            if f is not None:
                cells[idx] = "=" + (f.text or "")
            elif kind == "inlineStr":
                cells[idx] = _text(c.find("m:is", _NS))
            elif v is None:
                cells[idx] = None
            elif kind == "s":
                cells[idx] = shared[int(v.text)]
            elif kind in ("str", "e"):
                cells[idx] = v.text or ""
            elif kind == "b":
                cells[idx] = "True" if v.text == "1" else "False"
            else:
                cells[idx] = _number_text(v.text or "")
    last = max(rows) + 1 if rows else 0
    return [[rows.get(i, {}).get(j) for j in range(width)] for i in range(last)]


def _parse(frames: Iterable, sheet: str | None, header_row: int) -> Iterable:
    import pandas as pd

    for pdf in frames:
        out = []
        for path, arrived, data in zip(pdf["path"], pdf["recu_le"], pdf["contenu"]):
            rows = workbook_rows(bytes(data), sheet)[header_row - 1:]
            if not rows:
                continue
            headers = [h if h is not None else f"col{i}" for i, h in enumerate(rows[0])]
            for n, row in enumerate(rows[1:], start=header_row + 1):
                if all(v is None for v in row):
                    continue
                out.append((path, arrived, n, [{"colonne": h, "valeur": v} for h, v in zip(headers, row)]))
        yield pd.DataFrame(out, columns=["_source_file", "_ingested_at", "ligne", "valeurs"])


def scan_workbooks(files: DataFrame, sheet: str | None = None, header_row: int = 1) -> DataFrame:
    """One row per non-empty sheet row below ``header_row`` of each workbook.

    ``files`` holds ``path``, ``recu_le`` and ``contenu`` (the bytes).  The
    result has ``_source_file`` (file name), ``_ingested_at``, the sheet row
    number ``ligne`` and ``valeurs``, a map from header text to cell text.
    """
    parsed = files.select("path", "recu_le", "contenu").mapInPandas(
        lambda it: _parse(it, sheet, header_row), ROW_SCHEMA
    )
    return parsed.select(
        file_name(F.col("_source_file")).alias("_source_file"),
        "_ingested_at",
        "ligne",
        F.map_from_entries("valeurs").alias("valeurs"),
    )


def workbook_columns(rows: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Raw landing shape: one text column per header, names sanitised."""
    names = sanitize_columns(headers)
    return rows.select(
        *[F.col("valeurs")[h].alias(n) for h, n in zip(headers, names)],
        "_source_file",
        "_ingested_at",
    )
