"""Spreadsheet workbooks (``.xlsx``): awards and yearly box scores.

Spark has no workbook source, so files are listed with the ``binaryFile``
source and decoded on the executors by ``mapInPandas``; each task decodes
whole files, so the work spreads by file count.  A sheet is parsed row by row
and passed on in frames of bounded size, however long it is.  Only the first sheet is
read; its first row is the header.  Cell values come from shared strings,
inline strings and numeric cells; skipped cells are null.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
FRAME_ROWS = 10_000
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

BOX_SCORE_COLUMNS = ("player STRING, nation STRING, pos STRING, squad STRING, age INT, born INT, mp INT, "
                     "starts INT, min INT, gls INT, ast INT, pk INT, pkatt INT, crdy INT, crdr INT")
KEEPER_COLUMNS = "player STRING, nation STRING, squad STRING, mp INT, starts INT, min INT, sota INT, ga INT, saves INT"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    # Concatenate every <t> below a string item (plain or rich text runs).
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rid = first.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("rel:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target").lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    raise ValueError("workbook has no first sheet relationship")


def _elements(file, parent: str, name: str) -> Iterator[ET.Element]:
    """The ``name`` elements directly below ``parent``, each dropped once it has been used."""
    wanted, holder = f"{{{_NS['m']}}}{name}", None
    for event, element in ET.iterparse(file, ("start", "end")):
        if event == "start" and element.tag == f"{{{_NS['m']}}}{parent}":
            holder = element
        elif event == "end" and element.tag == wanted:
            yield element
            holder.clear()


def sheet_rows(content: bytes) -> Iterator[list[object]]:
    """Cell values of the first sheet, row by row (None for skipped cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as texts:
                shared = [_text_of(si) for si in _elements(texts, "sst", "si")]
        with z.open(_first_sheet_path(z)) as sheet:
            for row in _elements(sheet, "sheetData", "row"):
                yield _cell_values(row, shared)


def _cell_values(row: ET.Element, shared: list[str]) -> list[object]:
    values: dict[int, object] = {}
    for pos, cell in enumerate(row.findall("m:c", _NS)):
        ref = cell.get("r")
        col = _column_index(_CELL_REF.match(ref).group(1)) if ref else pos
        kind = cell.get("t", "n")
        v = cell.find("m:v", _NS)
        if kind == "inlineStr":
            node = cell.find("m:is", _NS)
            values[col] = _text_of(node) if node is not None else None
        elif v is None or v.text is None:
            values[col] = None
        elif kind == "s":
            values[col] = shared[int(v.text)]
        elif kind in ("str", "e"):
            values[col] = v.text
        elif kind == "b":
            values[col] = v.text == "1"
        else:
            num = float(v.text)
            values[col] = int(num) if num.is_integer() else num
    width = max(values) + 1 if values else 0
    return [values.get(i) for i in range(width)]


def _decode(schema: StructType, extra: list[str]):
    names = [f.name for f in schema.fields if f.name not in extra]
    integral = {f.name for f in schema.fields if isinstance(f.dataType, (IntegerType, LongType, ShortType))}

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = sheet_rows(content)
                index = {"" if h is None else str(h): i for i, h in enumerate(next(rows, []))}
                places = [index.get(n) for n in names]
                while part := list(islice(rows, FRAME_ROWS)):
                    frame = pd.DataFrame({n: pd.Series([r[i] if i is not None and i < len(r) else None for r in part],
                                                       dtype="Int64" if n in integral else object)
                                          for n, i in zip(names, places)}, columns=names)
                    frame["_path"] = path
                    yield frame

    return decode


def _listing(spark: SparkSession, path: str, file_glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", file_glob)
            .option("recursiveFileLookup", "true").load(path))


def decode_workbooks(files: DataFrame, columns: str) -> DataFrame:
    """Decode ``binaryFile`` rows (path, content) into typed sheet rows plus ``_path``."""
    schema = StructType.fromDDL(columns)
    out_schema = StructType([*schema.fields, StructField("_path", StringType())])
    return files.select("path", "content").mapInPandas(_decode(schema, []), out_schema)


def read_workbooks(spark: SparkSession, path: str, columns: str, file_glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook below ``path``, columns
    picked by header name and typed by the DDL list ``columns``.

    The output also carries ``_path``, the file each row came from.
    """
    return decode_workbooks(_listing(spark, path, file_glob), columns)


def workbook_years(spark: SparkSession, path: str, file_glob: str = "*.xlsx") -> dict[int, str]:
    """Year (the four-digit number in the file name) of every workbook below ``path``.

    Only file paths reach the driver, one per workbook.
    """
    listing = _listing(spark, path, file_glob).select("path").collect()
    years: dict[int, str] = {}
    for row in listing:
        m = re.search(r"(\d{4})[^/\d]*$", row["path"])
        if m:
            years[int(m.group(1))] = row["path"]
    return years


def read_yearly_workbooks(spark: SparkSession, path: str, years: Iterable[int] | None = None,
                          columns: str = BOX_SCORE_COLUMNS, file_glob: str = "*.xlsx") -> DataFrame:
    """Yearly box-score workbooks with ``season`` from the file name.

    A requested year without a workbook raises ``ValueError`` before any
    rows are read.
    """
    present = workbook_years(spark, path, file_glob)
    wanted = sorted(present) if years is None else [int(y) for y in years]
    missing = [y for y in wanted if y not in present]
    if missing:
        raise ValueError(f"no workbook for year(s) {missing} below {path}")
    year = F.regexp_extract("path", r"(\d{4})[^/\d]*$", 1).cast("int")
    # Choose the files before decoding, so unrequested workbooks are never opened.
    files = _listing(spark, path, file_glob).filter(year.isin(wanted))
    rows = decode_workbooks(files, columns)
    season = F.regexp_extract("_path", r"(\d{4})[^/\d]*$", 1).cast("int")
    names = StructType.fromDDL(columns).fieldNames()
    return rows.select(season.alias("season"), *names)
