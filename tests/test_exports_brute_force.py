"""Export jobs against a line-by-line Python implementation of the same rules."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from tarmac.columns import CODE_COLUMNS, EXPORT_FIELDS, EXPORT_TEXT_FIELDS
from tarmac.plans import exports
from tarmac.sources.tables import read_export_lines, read_replace_rules

INT_RE = re.compile(r"^[ \t]*[+-]?[0-9]+(\.0*)?[ \t]*$")


def split_fields(line: str) -> list[str] | None:
    """Split at commas outside double quotes; None for an unclosed quote."""
    if line.count('"') % 2:
        return None
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            current.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    out = []
    for f in fields:
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def to_int(text: str):
    if not INT_RE.match(text):
        return "bad"
    value = int(text.strip(" \t").split(".")[0])
    return value if -2**31 <= value < 2**31 else "bad"


def parse(file_name: str, line: str, header: str):
    """(reason, typed fields, text fields) of one non-header line."""
    line = line[:-1] if line.endswith("\r") else line
    header = header[:-1] if header.endswith("\r") else header
    if line == header:
        return "header", None, None
    if line == "":
        return "empty", None, None
    expected = 15 if file_name.startswith("cleanFlights") else 14
    fields = split_fields(line)
    if fields is None or len(fields) != expected:
        return "field_count", None, None
    fields = fields[1:] if expected == 15 else fields
    typed = []
    for name, f in zip(EXPORT_FIELDS, fields):
        if f in ("NA", ""):
            typed.append(None)
        elif name in EXPORT_TEXT_FIELDS:
            typed.append(f)
        else:
            v = to_int(f)
            if v == "bad":
                return "bad_number", None, None
            typed.append(v)
    return None, typed, fields


def _expected_by_line(folder):
    table = pq.read_table(os.path.join(folder, "flight_lines.parquet")).to_pylist()
    headers = {r["file_name"]: r["line"] for r in table if r["line_no"] == 1}
    out = {}
    for r in table:
        if r["line_no"] == 1:
            continue
        out[(r["file_name"], r["line_no"])] = parse(r["file_name"], r["line"], headers.get(r["file_name"]) or "\0")
    return out


def _ascii(v):
    return v is None or all("\x01" <= ch <= "\x7f" for ch in v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, medium_dir):
    folder = os.path.join(os.path.dirname(medium_dir), request.param)
    return folder, _expected_by_line(folder)


def test_validate_matches_expected_by_line(spark, case, scratch):
    folder, ref = case
    got = {(r.file_name, r.line_no): r.reason
           for r in exports.run_validate_flight_lines(spark, folder).collect()}
    want = {k: v[0] for k, v in ref.items() if v[0] is not None}
    assert got == want


def test_csv_scan_matches_expected_by_line(spark, case):
    folder, ref = case
    got = {(r.file_name, r.line_no): list(r)[2:] for r in exports.run_csv_scan(spark, folder).collect()}
    want = {k: v[1] for k, v in ref.items() if v[0] is None}
    assert got == want


def test_clean_jobs_match_expected_by_line(spark, case):
    folder, ref = case
    idx = {name: i for i, name in enumerate(EXPORT_FIELDS)}
    want_plain = {}
    want_sheet = {}
    for (file_name, line_no), (reason, typed, _) in ref.items():
        if reason is not None:
            continue
        if file_name.startswith("flights_"):
            filled = [(("0" if name in EXPORT_TEXT_FIELDS else 0) if v is None else v)
                      for name, v in zip(EXPORT_FIELDS, typed)]
            if all(_ascii(filled[idx[c]]) for c in CODE_COLUMNS):
                want_plain[(file_name, line_no)] = filled
        elif file_name.startswith("cleanFlights"):
            if _ascii(typed[idx["TailNum"]]):
                want_sheet[(file_name, line_no)] = typed
    lines = read_export_lines(spark, folder)
    got_plain = {(r.file_name, r.line_no): list(r)[2:] for r in exports.clean_export_rows(lines).collect()}
    got_sheet = {(r.file_name, r.line_no): list(r)[2:] for r in exports.tail_number_rows(lines).collect()}
    assert got_plain == want_plain
    assert got_sheet == want_sheet


def test_text_jobs_match_expected_by_line(spark, case):
    folder, ref = case
    key_fields = ("ArrDelay", "DepDelay", "TaxiOut", "DepTime", "Month", "Distance")
    idx = {name: i for i, name in enumerate(EXPORT_FIELDS)}
    plain = {k: v[2] for k, v in ref.items() if v[0] is None and k[0].startswith("flights_")}
    want_kept = {k for k, f in plain.items() if all(f[idx[c]] not in ("NA", "") for c in key_fields)}
    got_kept = {(r.file_name, r.line_no) for r in exports.run_drop_sentinel_rows(spark, folder).collect()}
    assert got_kept == want_kept
    want_values = {k: ("0.0" if f[idx["CRSElapsedTime"]] == "" else f[idx["CRSElapsedTime"]]) for k, f in plain.items()}
    got_values = {(r.file_name, r.line_no): r.CRSElapsedTime for r in exports.run_replace_values(spark, folder).collect()}
    assert got_values == want_values


def test_text_replace_files_matches_expected_by_line(spark, medium_dir, scratch):
    lines = read_export_lines(spark, medium_dir)
    rules = read_replace_rules(spark, medium_dir)
    result = exports.replace_in_files(lines, rules, f"{scratch}/out")
    got = {(r.rule_id, r.file_name, r.line_no): r.line for r in result.lines.collect()}
    want = {}
    all_lines = [(r.file_name, r.line_no, r.line) for r in lines.collect()]
    for rule in rules.collect():
        old, new = rule.old_text, rule.new_text
        if not old or new is None or old in new:
            continue
        for file_name, line_no, line in all_lines:
            while old in line:
                i = line.index(old)
                line = line[:i] + new + line[i + len(old):]
            want[(rule.rule_id, file_name, line_no)] = line
    assert got == want


def test_export_file_counts_match_expected_by_line(spark, case):
    folder, ref = case
    got = [tuple(r) for r in exports.run_export_file_counts(spark, folder).collect()]
    counts = {}
    for (file_name, _), (reason, _, _) in ref.items():
        accepted, rejected = counts.get(file_name, (0, 0))
        counts[file_name] = (accepted + (reason is None), rejected + (reason is not None))
    assert got == [(f, a, r) for f, (a, r) in sorted(counts.items())]
