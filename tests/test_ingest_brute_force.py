"""The file ingest agrees with a line-by-line parse by Python's csv module on the sf0.01 delivery lines."""

from __future__ import annotations

import csv
import re
from decimal import Decimal, InvalidOperation

import pytest

from jobstar.schema import RAW_FIELDS, SKILL_COLUMNS
from jobstar.sources import posting_files
from jobstar.sources.postings import read_lines

NAMES = [f.name for f in RAW_FIELDS]
DECIMALS = {f.name for f in RAW_FIELDS if f.dataType.typeName() == "decimal"}
WELL_FORMED = re.compile(r'^(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*$')


def fields(line: str) -> list[str | None]:
    """Fields of one line; an empty unquoted field is None."""
    raw = next(csv.reader([line], strict=True))
    # csv cannot tell "" from an empty field; look at the raw text for that.
    spans = re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)', line)
    return [None if s == "" else v for v, s in zip(raw, spans)]


def verdict(header: list[str] | None, line: str):
    if header is None or any(n not in header for n in NAMES):
        return "header", None
    if not WELL_FORMED.match(line):
        return "quote", None
    values = fields(line)
    if len(values) != len(header):
        return "field_count", None
    row = {n: values[header.index(n)] for n in NAMES}
    for n in NAMES:
        v = row[n]
        if v is None:
            continue
        if n == "posting_year" and not (re.fullmatch(r"[+-]?[0-9]+", v) and -(2**31) <= int(v) < 2**31):
            return "bad_number", None
        if n in DECIMALS:
            try:
                d = Decimal(v)
            except InvalidOperation:
                return "bad_number", None
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) or abs(d) >= Decimal(10) ** 10:
                return "bad_number", None
        if n in SKILL_COLUMNS and v not in ("0", "1"):
            return "bad_number", None
    if row["posting_year"] is None:
        return "missing_year", None
    return None, row


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_ingest_matches_python_csv(spark, data_root, folder):
    path = data_root / folder
    if not path.exists():
        pytest.skip(f"no {folder} tables")
    lines = read_lines(spark, str(path))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    expected_rejects, expected_rows = {}, {}
    for name, numbered in by_file.items():
        head = numbered.get(1)
        header = None if head is None else [h.lower() for h in next(csv.reader([head.lstrip("\ufeff")]))]
        for no, text in numbered.items():
            if no == 1 or text == "":
                continue
            reason, row = verdict(header, text)
            if reason:
                expected_rejects[(name, no)] = reason
            else:
                expected_rows[(name, no)] = row
    parsed = posting_files.parsed_lines(lines)
    got_rejects = {(r["file_name"], r["line_no"]): r["reason"] for r in posting_files.rejected(parsed).collect()}
    assert got_rejects == expected_rejects
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in posting_files.accepted(parsed).collect()}
    assert set(got) == set(expected_rows)
    for key, row in expected_rows.items():
        for n in NAMES:
            g, e = got[key][n], row[n]
            if e is None:
                assert g is None, (key, n)
            elif n in DECIMALS:
                assert g == Decimal(e), (key, n)
            elif n == "posting_year" or n in SKILL_COLUMNS:
                assert g == int(e), (key, n)
            else:
                assert g == e, (key, n)
