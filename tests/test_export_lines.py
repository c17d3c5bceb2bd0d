"""Line-level parsing of CSV exports, with the quarantine reasons."""

from __future__ import annotations

from tarmac.sources.export_lines import (
    parse_export_lines, read_export_files, rejected_lines, text_rows, typed_rows,
)

HEADER = "Month,DayOfWeek,DepTime,CRSDepTime,CRSArrTime,UniqueCarrier,TailNum,CRSElapsedTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiOut"
SHEET_HEADER = '"","Month","DayOfWeek","DepTime","CRSDepTime","CRSArrTime","UniqueCarrier","TailNum","CRSElapsedTime","ArrDelay","DepDelay","Origin","Dest","Distance","TaxiOut"'

# Invented export lines covering every outcome.
PLAIN = [
    HEADER,
    "1,2,855,900,1100,AA,N1,120,-7,-5,JFK,ORD,740,12",          # 2 plain
    "1,2,NA,900,1100,AA,NA,120,,NA,JFK,ORD,740,",               # 3 missing markers
    " 3 ,2,855,900,1100,AA,N 1 ,120,12.0,-5.00,JFK,ORD,740,+4",  # 4 blanks, decimals, sign
    "",                                                         # 5 empty
    HEADER,                                                     # 6 repeated header
    "1,2,855,900,1100,AA,N1,120",                               # 7 too few fields
    "1,2,855,900,1100,AA,N1,120,99999999999,-5,JFK,ORD,740,12", # 8 beyond INT
    "1,2,855,900,1100,AA,N1,120,12a,-5,JFK,ORD,740,12",         # 9 not a number
    '1,2,855,900,1100,"A,A",N1,120,1,-5,JFK,ORD,740,12\r',     # 10 quoted comma, CR
    '1,2,855,900,1100,"AA,N1,120,1,-5,JFK,ORD,740,12',          # 11 unclosed quote
    '1,2,855,900,1100,"say ""hi""",N1,120,1,-5,JFK,ORD,740,12', # 12 doubled quotes
    "1,2,855,900,1100,AA,N1,120,1.5,-5,JFK,ORD,740,12",         # 13 fractional
]
SHEET = [
    SHEET_HEADER,
    '1,12,3,547,510,746,"US","N6672JL",156,NA,37,"JLZ","OKI",987,14',
    '2,12,3,547,510,746,"US","N6672JL",156,NA,37,"JLZ","OKI",987',
]


def _lines(spark):
    rows = [("flights_a.csv", i + 1, line) for i, line in enumerate(PLAIN)]
    rows += [("cleanFlights_b.csv", i + 1, line) for i, line in enumerate(SHEET)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_reasons(spark):
    parsed = parse_export_lines(_lines(spark))
    reasons = {(r.file_name, r.line_no): r.reason for r in rejected_lines(parsed).collect()}
    assert reasons == {
        ("flights_a.csv", 5): "empty",
        ("flights_a.csv", 6): "header",
        ("flights_a.csv", 7): "field_count",
        ("flights_a.csv", 8): "bad_number",
        ("flights_a.csv", 9): "bad_number",
        ("flights_a.csv", 11): "field_count",
        ("flights_a.csv", 13): "bad_number",
        ("cleanFlights_b.csv", 3): "field_count",
    }
    # accepted + rejected + one header per file = all lines
    assert parsed.count() + 2 == len(PLAIN) + len(SHEET)


def test_typed_values(spark):
    rows = {(r.file_name, r.line_no): r for r in typed_rows(parse_export_lines(_lines(spark))).collect()}
    assert rows[("flights_a.csv", 2)].ArrDelay == -7
    missing = rows[("flights_a.csv", 3)]
    assert missing.DepTime is None and missing.TailNum is None and missing.ArrDelay is None
    assert missing.TaxiOut is None and missing.DepDelay is None
    padded = rows[("flights_a.csv", 4)]
    assert (padded.Month, padded.ArrDelay, padded.DepDelay, padded.TaxiOut) == (3, 12, -5, 4)
    assert padded.TailNum == "N 1 "
    assert rows[("flights_a.csv", 10)].UniqueCarrier == "A,A"
    assert rows[("flights_a.csv", 10)].TaxiOut == 12
    assert rows[("flights_a.csv", 12)].UniqueCarrier == 'say "hi"'
    sheet = rows[("cleanFlights_b.csv", 2)]
    assert (sheet.Month, sheet.UniqueCarrier, sheet.ArrDelay, sheet.TaxiOut) == (12, "US", None, 14)


def test_text_rows_keep_markers(spark):
    rows = {r.line_no: r for r in text_rows(parse_export_lines(_lines(spark))).collect()
            if r.file_name == "flights_a.csv"}
    assert rows[3].DepTime == "NA" and rows[3].ArrDelay == "" and rows[4].ArrDelay == "12.0"
    assert rows[4].Month == " 3 "


def test_read_export_files(spark, scratch):
    path = f"{scratch}/flights_x.csv"
    with open(path, "w", newline="") as f:
        f.write(HEADER + "\r\n" + "1,2,855,900,1100,AA,N1,120,-7,-5,JFK,ORD,740,12\r\n\n")
    lines = read_export_files(spark, path).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no) for r in lines] == [("flights_x.csv", 1), ("flights_x.csv", 2), ("flights_x.csv", 3)]
    assert lines[1].line.endswith("\r") and lines[2].line == ""
    parsed = parse_export_lines(read_export_files(spark, path))
    assert [r.reason for r in parsed.orderBy("line_no").collect()] == [None, "empty"]


def test_header_reason_uses_the_lines_own_file(spark):
    # Invented files: one without a header whose first line is a data line,
    # and one whose body repeats that data line and another file's header.
    data_line = "1,2,855,900,1100,AA,N1,120,-7,-5,JFK,ORD,740,12"
    rows = [
        ("flights_noheader.csv", 1, data_line),
        ("flights_noheader.csv", 2, data_line),
        ("flights_c.csv", 1, HEADER),
        ("flights_c.csv", 2, data_line),
        ("flights_c.csv", 3, SHEET_HEADER),
        ("flights_c.csv", 4, HEADER + "\r"),
        ("flights_d.csv", 2, HEADER),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    parsed = parse_export_lines(lines)
    reasons = {(r.file_name, r.line_no): r.reason for r in parsed.collect()}
    assert reasons == {
        ("flights_noheader.csv", 2): "header",
        ("flights_c.csv", 2): None,
        ("flights_c.csv", 3): "field_count",
        ("flights_c.csv", 4): "header",
        ("flights_d.csv", 2): "bad_number",
    }
