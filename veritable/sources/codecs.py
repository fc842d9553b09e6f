"""Per-file decoders used inside Spark tasks (standard library only).

Each function turns the bytes of one uploaded file into plain Python values; the Spark
side (:mod:`veritable.sources.uploads`) distributes files over tasks and explodes the
results into rows. Nothing here touches Spark.
"""

from __future__ import annotations

import csv
import io
import json
import posixpath
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from itertools import chain
from typing import BinaryIO

# Field texts read as missing in CSV files (the pandas default NA tokens).
NA_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

SUPPORTED_MEMBER_TYPES = ("csv", "xlsx", "json")

# Stands for a CR that ends no record while a CSV text is parsed; valid text never holds a lone surrogate.
LONE_CR = "\udc0d"

csv.field_size_limit(2 ** 31 - 1)  # the module's own limit is 131,072 characters


class ParseError(ValueError):
    """A file that does not parse as its type."""


def decode_text(data: bytes) -> tuple[str, str]:
    """UTF-8 when the whole content is valid UTF-8, else Latin-1 for the whole file."""
    try:
        return data.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        return data.decode("latin-1"), "latin-1"


def extension_of(name: str) -> str:
    base = posixpath.basename(name)
    return base.rsplit(".", 1)[1].lower() if "." in base else ""


# ---------------------------------------------------------------- CSV

def parse_csv(data: bytes) -> tuple[list[str], list[list[str | None]], str]:
    """Header names (stripped), data records (NA tokens as None, padded to the header) and encoding."""
    text, encoding = decode_text(data)
    marked = re.sub(r"\r(?!\n)", LONE_CR, text)
    try:
        records = [r for r in csv.reader(io.StringIO(marked, newline=""), delimiter=",", quotechar='"',
                                         doublequote=True, strict=False) if r]
    except csv.Error as exc:
        raise ParseError(str(exc)) from exc
    if LONE_CR in marked:
        records = [[v.replace(LONE_CR, "\r") for v in r] for r in records]
    if not records:
        raise ParseError("no header record")
    header = [h.strip() for h in records[0]]
    width = len(header)
    rows = []
    for rec in records[1:]:
        cells = [None if v in NA_TOKENS else v for v in rec[:width]]
        cells += [None] * (width - len(cells))
        rows.append(cells)
    return header, rows, encoding


# ---------------------------------------------------------------- JSON

class Number(str):
    """A JSON number as its source text, which floats would round."""


def _no_constant(name: str):
    raise ParseError(f"{name} is not JSON")


def compact_json(value) -> str:
    if isinstance(value, Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{compact_json(k)}:{compact_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def json_text(value) -> str | None:
    """Strings as is, JSON null as None, anything else as compact JSON text."""
    if value is None:
        return None
    if isinstance(value, str):
        return str(value)
    return compact_json(value)


def _flatten(obj: dict, prefix: str, out: list[tuple[str, str | None]]) -> None:
    for key, value in obj.items():
        path = f"{prefix}{key}"
        if isinstance(value, dict) and value:
            _flatten(value, path + ".", out)
        else:
            out.append((path, json_text(value)))


def parse_json_records(data: bytes, nested_last: bool = False) -> list[list[tuple[str, str | None]]]:
    """Records as ``(field, value)`` lists: a root array is one record per element with nested
    objects flattened to dotted paths; a root object is one record with nested values kept whole.
    With ``nested_last``, the fields of nested objects follow the others of their record."""
    try:
        doc = json.loads(data.decode("utf-8"), parse_int=Number, parse_float=Number, parse_constant=_no_constant)
    except (UnicodeDecodeError, json.JSONDecodeError) as exc:
        raise ParseError(str(exc)) from exc
    if isinstance(doc, list):
        records = []
        for element in doc:
            if not isinstance(element, dict):
                raise ParseError("array element is not an object")
            fields: list[tuple[str, str | None]] = []
            if nested_last:
                element = dict(sorted(element.items(), key=lambda item: isinstance(item[1], dict) and bool(item[1])))
            _flatten(element, "", fields)
            records.append(fields)
        return records
    if isinstance(doc, dict):
        return [[(k, json_text(v)) for k, v in doc.items()]]
    raise ParseError("root is neither an array nor an object")


# ---------------------------------------------------------------- XML, YAML, text

def parse_xml_records(data: bytes) -> list[list[tuple[str, str | None]]]:
    """Each child of the root is a record; its child elements are text fields (first tag wins)."""
    try:
        root = ET.fromstring(data)
    except ET.ParseError as exc:
        raise ParseError(str(exc)) from exc
    records = []
    for record in root:
        seen: dict[str, str | None] = {}
        for field in record:
            if field.tag not in seen:
                seen[field.tag] = field.text if field.text else None
        records.append(list(seen.items()))
    return records


def _yaml_default(value):
    if hasattr(value, "isoformat"):
        return value.isoformat()
    if isinstance(value, bytes):
        return value.decode("latin-1")
    return str(value)


def parse_yaml_records(data: bytes) -> list[list[tuple[str, str]]]:
    """A root list is one record per item, anything else one record; values as compact JSON."""
    import yaml

    try:
        docs = list(yaml.safe_load_all(data.decode("utf-8")))
    except (UnicodeDecodeError, yaml.YAMLError) as exc:
        raise ParseError(str(exc)) from exc
    if len(docs) != 1:
        raise ParseError("not a single YAML document")
    root = docs[0]
    items = root if isinstance(root, list) else [root]

    def as_json(v) -> str:
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False, default=_yaml_default)

    records = []
    for item in items:
        if isinstance(item, dict):
            records.append([(k if isinstance(k, str) else as_json(k), as_json(v)) for k, v in item.items()])
        else:
            records.append([("value", as_json(item))])
    return records


# ---------------------------------------------------------------- XLSX and DOCX (Office Open XML)

_NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_NS_WORD = "{http://schemas.openxmlformats.org/wordprocessingml/2006/main}"


def number_text(raw: str) -> str:
    """A stored number in shortest round-trip positional decimal form (no trailing '.0')."""
    text = format(Decimal(repr(float(raw))), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _check_xml(file: BinaryIO) -> None:
    """Read a file of XML to its end without keeping anything; an error if it is broken."""
    parser = ET.XMLParser(target=object())
    while data := file.read(1 << 20):
        parser.feed(data)
    parser.close()


def _elements(file: BinaryIO, tag: str) -> Iterator[ET.Element]:
    """The elements of a kind, one at a time; each is dropped when the next one is asked for."""
    around: list[ET.Element] = []
    for event, element in ET.iterparse(file, ("start", "end")):
        if event == "start":
            around.append(element)
            continue
        around.pop()
        if element.tag == tag:
            yield element
            if around:
                around[-1].clear()


def _row_values(row: ET.Element, shared: list[str]) -> list[str | None]:
    cells: dict[int, str | None] = {}
    for pos, c in enumerate(row.iter(f"{_NS_MAIN}c")):
        ref = c.get("r")
        idx = _column_index(ref) if ref else pos
        kind = c.get("t", "n")
        v = c.find(f"{_NS_MAIN}v")
        if kind == "inlineStr":
            value = "".join(t.text or "" for t in c.iter(f"{_NS_MAIN}t"))
        elif v is None or v.text is None:
            value = None
        elif kind == "s":
            value = shared[int(v.text)]
        elif kind == "b":
            value = "TRUE" if v.text == "1" else "FALSE"
        elif kind in ("str", "e"):
            value = v.text
        else:
            value = number_text(v.text)
        cells[idx] = value
    width = max(cells) + 1 if cells else 0
    return [cells.get(i) for i in range(width)]


def first_sheet_rows(file: BinaryIO) -> Iterator[list[str | None]]:
    """Rows of the first worksheet of an XLSX workbook as text cells (None for empty cells), read one at a time.

    The sheet is checked to its end before the first row comes, so a broken workbook gives an error and no rows.
    """
    try:
        z = zipfile.ZipFile(file)
        workbook = ET.fromstring(z.read("xl/workbook.xml"))
        sheets = workbook.find(f"{_NS_MAIN}sheets")
        if sheets is None or len(sheets) == 0:
            raise ParseError("workbook has no sheet")
        rel_id = sheets[0].get(f"{_NS_REL}id")
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels if r.get("Id") == rel_id)
        sheet_path = target.lstrip("/") if target.startswith("/") else posixpath.normpath("xl/" + target)
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as strings:
                shared = ["".join(t.text or "" for t in si.iter(f"{_NS_MAIN}t")) for si in _elements(strings, f"{_NS_MAIN}si")]
        with z.open(sheet_path) as sheet:
            _check_xml(sheet)
    except (zipfile.BadZipFile, KeyError, StopIteration, ET.ParseError) as exc:
        raise ParseError(f"not a readable workbook: {exc}") from exc
    return (_row_values(row, shared) for row in _elements(z.open(sheet_path), f"{_NS_MAIN}row"))


def open_xlsx(file: BinaryIO) -> tuple[list[str], Iterator[list[str | None]]]:
    """First sheet as a table: first row is the header (names stripped), the others come one at a time."""
    rows = first_sheet_rows(file)
    header = [(h or "").strip() for h in next(rows, [])]
    width = len(header)
    return header, (r[:width] + [None] * (width - len(r)) for r in rows)


def parse_xlsx(data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """First sheet as a table: first row is the header (names stripped)."""
    header, rows = open_xlsx(io.BytesIO(data))
    return header, list(rows)


def _cell_ref(col: int, row: int) -> str:
    letters = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        letters = chr(65 + rem) + letters
    return f"{letters}{row}"


def _xml_escape(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace('"', "&quot;"))


_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def write_sheet(file: BinaryIO, header: list[str], rows: Iterable[Sequence]) -> int:
    """Write a worksheet row by row; return the number of rows below the header."""
    def cell(ci: int, ri: int, value) -> str:
        ref = _cell_ref(ci, ri)
        if value is None:
            return ""
        if isinstance(value, bool):
            return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, (int, float)):
            if value != value:
                return ""
            return f'<c r="{ref}"><v>{repr(float(value)) if isinstance(value, float) else value}</v></c>'
        text = _xml_escape(_ILLEGAL_XML.sub("", str(value)))
        return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    file.write(b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
    for ri, r in enumerate(chain([header], rows), start=1):
        file.write((f'<row r="{ri}">' + "".join(cell(i, ri, v) for i, v in enumerate(r)) + "</row>").encode())
    file.write(b"</sheetData></worksheet>")
    return ri - 1


def write_xlsx(header: list[str], sheets_rows: list[list[list]]) -> bytes:
    """A minimal XLSX workbook: one sheet per row list, each with the header row first."""
    buf = io.BytesIO()
    write_xlsx_to(buf, header, sheets_rows)
    return buf.getvalue()


def write_xlsx_to(file: BinaryIO, header: list[str], sheets_rows: Sequence[Iterable[Sequence]]) -> None:
    """Write a minimal XLSX workbook to a file, taking the rows of each sheet one at a time."""
    names = [f"Sheet{i + 1}" for i in range(len(sheets_rows))]
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as z:
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i + 1}.xml" '
            'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            for i in range(len(names)))
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/xl/workbook.xml" '
                   'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                   f"{overrides}</Types>")
        z.writestr("_rels/.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheets = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f"<sheets>{sheets}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/'
                       f'2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(names)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}'
                   "</Relationships>")
        for i, rows in enumerate(sheets_rows):
            with z.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as sheet:
                write_sheet(sheet, header, rows)


def write_xlsx_from_parts(path: str, sheet_parts: list[str]) -> None:
    """Write a workbook whose sheets are finished sheet XML files, streamed into the archive."""
    import shutil

    placeholder = write_xlsx([], [[] for _ in sheet_parts])
    with zipfile.ZipFile(io.BytesIO(placeholder)) as src, zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for item in src.infolist():
            if not item.filename.startswith("xl/worksheets/"):
                z.writestr(item, src.read(item))
        for i, part in enumerate(sheet_parts):
            with open(part, "rb") as fh, z.open(f"xl/worksheets/sheet{i + 1}.xml", "w", force_zip64=True) as dst:
                shutil.copyfileobj(fh, dst, 1 << 20)


def docx_paragraphs(data: bytes) -> list[str]:
    """Paragraph texts of a DOCX document in order, empty paragraphs included."""
    try:
        with zipfile.ZipFile(io.BytesIO(data)) as z:
            body = ET.fromstring(z.read("word/document.xml"))
    except (zipfile.BadZipFile, KeyError, ET.ParseError) as exc:
        raise ParseError(f"not a readable document: {exc}") from exc
    return ["".join(t.text or "" for t in p.iter(f"{_NS_WORD}t")) for p in body.iter(f"{_NS_WORD}p")]


def write_docx(paragraphs: list[str]) -> bytes:
    """A minimal DOCX document with one paragraph per text."""
    body = "".join(f'<w:p><w:r><w:t xml:space="preserve">{_xml_escape(_ILLEGAL_XML.sub("", p))}</w:t></w:r></w:p>'
                   if p else "<w:p/>" for p in paragraphs)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                   '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                   '<Default Extension="xml" ContentType="application/xml"/>'
                   '<Override PartName="/word/document.xml" ContentType="application/vnd.openxmlformats-'
                   'officedocument.wordprocessingml.document.main+xml"/></Types>')
        z.writestr("_rels/.rels",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/officeDocument" Target="word/document.xml"/></Relationships>')
        z.writestr("word/document.xml",
                   '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                   '<w:document xmlns:w="http://schemas.openxmlformats.org/wordprocessingml/2006/main">'
                   f"<w:body>{body}</w:body></w:document>")
    return buf.getvalue()


# ---------------------------------------------------------------- ZIP archives

def parse_member(name: str, data: bytes) -> tuple[list[str], list[list[str | None]]]:
    """A supported archive member as a table: header and rows of text cells."""
    ext = extension_of(name)
    if ext == "csv":
        header, rows, _ = parse_csv(data)
        return header, rows
    if ext == "json":
        records = parse_json_records(data, nested_last=True)
        fields: dict[str, None] = {}
        for rec in records:
            for f, _ in rec:
                fields.setdefault(f, None)
        header = list(fields)
        return header, [[rec.get(f) for f in header] for rec in map(dict, records)]
    if ext == "xlsx":
        return parse_xlsx(data)
    raise ParseError(f"unsupported member type: {ext}")


def archive_members(data: bytes):
    """Yield one dict per member file of a ZIP (directories and dot-files skipped).

    Each dict has ``relative_path``, ``size``, ``extension``, ``status``, ``error`` and, for
    processed members, ``header`` and ``rows``. Raises :class:`ParseError` when the archive
    itself does not open. Nested archives are members with status ``unsupported``.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except (zipfile.BadZipFile, OSError, ValueError) as exc:
        raise ParseError(str(exc)) from exc
    with archive:
        for info in archive.infolist():
            if info.is_dir() or posixpath.basename(info.filename).startswith("."):
                continue
            ext = extension_of(info.filename)
            member = {"relative_path": info.filename, "size": info.file_size, "extension": ext,
                      "status": "unsupported", "error": None, "header": None, "rows": None}
            if ext in SUPPORTED_MEMBER_TYPES:
                try:
                    header, rows = parse_member(info.filename, archive.read(info))
                    member.update(status="processed", header=header, rows=rows)
                except Exception as exc:  # any decoding failure marks only this member
                    member.update(status="failed", error=f"{type(exc).__name__}: {exc}" or "unreadable")
            yield member
