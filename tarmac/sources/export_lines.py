"""Parsing CSV export files line by line, with a fixed schema and a quarantine.

Exports arrive as text lines tagged with their file name and line number
(``file_name``, ``line_no``, ``line``). Two layouts exist:

* ``flights_*`` files: 14 comma-separated fields in ``EXPORT_FIELDS`` order;
* ``cleanFlights_*`` files: spreadsheet-style, with a leading row-number field
  (ignored), quoted header and text fields.

Rules, applied with built-in Spark expressions only:

* a trailing carriage return is removed; line 1 of each file is its header;
* fields split at commas outside double quotes; a field wholly in double
  quotes loses them and a doubled quote inside stands for one;
* ``NA`` or an empty field is missing;
* integer fields accept blanks around an optional sign and digits, optionally
  followed by a point and zeros, within the INT range.

A line that cannot become a typed row gets a reason, checked in this order:
``header`` (equals its file's header), ``empty``, ``field_count`` (wrong count
or an unclosed quote), ``bad_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.columns import EXPORT_FIELDS, EXPORT_TEXT_FIELDS
from tarmac.sources.tables import spread
from tarmac.workspace import fresh_dir

# One field after its leading comma: quoted segments or characters other than comma and quote.
FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+)'
# A whole integer field: blanks, optional sign, digits, optional point and
# zeros, blanks. Group 1 is the sign and group 2 the digits without leading
# zeros; more than ten such digits can never fit an INT.
INT_FIELD_PATTERN = r"^[ \t]*([+-]?)0*([0-9]{1,10})(?:\.0*)?[ \t]*\z"
MISSING_MARKERS = ("NA", "")
SPREADSHEET_PREFIX = "cleanFlights_"
PLAIN_PREFIX = "flights_"

REASONS = ("header", "empty", "field_count", "bad_number")

TYPED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [
        T.StructField(name, T.StringType() if name in EXPORT_TEXT_FIELDS else T.IntegerType())
        for name in EXPORT_FIELDS
    ]
)


def _strip_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def _unquote(f: Column) -> Column:
    wholly_quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(wholly_quoted, inner).otherwise(f)


def _int_value(f: Column) -> Column:
    """The INT value of an integer field, or NULL when it is not one.

    The pattern comes first, as a failing cast costs far more than the match;
    after it only values beyond the INT range can fail.
    """
    signed_digits = F.substring_index(F.trim(f, F.lit(" \t")), ".", 1)
    return F.when(f.rlike(INT_FIELD_PATTERN), signed_digits.try_cast("int"))


def is_spreadsheet_file(file_name: Column | str = "file_name") -> Column:
    """True for spreadsheet-style exports, which carry a leading row number."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.startswith(SPREADSHEET_PREFIX)


def is_plain_file(file_name: Column | str = "file_name") -> Column:
    """True for plain exports of 14 fields."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return c.startswith(PLAIN_PREFIX)


def _attach_headers(lines: DataFrame) -> DataFrame:
    """Lines other than line 1, as (file_name, line_no, text, header), where
    header is the file's first line if the text equals it, else NULL."""
    base = lines.select("file_name", "line_no", _strip_cr(F.col("line")).alias("text"))
    headers = base.filter(F.col("line_no") == 1).select("file_name", "text", F.col("text").alias("header"))
    if not lines.isStreaming:
        # One row per file. Written first, its size is known, so Spark
        # broadcasts it while it is small and joins on both columns otherwise.
        path = fresh_dir(lines.sparkSession, "export_headers")
        headers.write.parquet(path)
        headers = lines.sparkSession.read.parquet(path)
    body = spread(base.filter(F.col("line_no") != 1))
    return body.join(headers, ["file_name", "text"], "left").select("file_name", "line_no", "text", "header")


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Split and check every non-header line.

    Returns one row per line other than line 1 of a file: ``file_name``,
    ``line_no``, ``text`` (the line without its trailing CR), ``reason`` (NULL
    when accepted), ``fields`` (the 14 unquoted field texts, NA kept) and the 14
    typed columns (meaningful when ``reason`` is NULL).

    A line is a repeated header when it equals its own file's first line.
    """
    if "header" in lines.columns:
        # The caller already knows each file's first line (whole-file reads).
        body = spread(lines).filter(F.col("line_no") != 1).select(
            "file_name", "line_no", _strip_cr(F.col("line")).alias("text"),
            _strip_cr(F.col("header")).alias("header"),
        )
    else:
        body = _attach_headers(lines)

    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_PATTERN), 1)
    quotes = F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit("")))
    expected = F.when(is_spreadsheet_file(), F.lit(15)).otherwise(F.lit(14))
    # The split is produced by a one-row generator: later filters on the
    # outcome cannot be pushed below a generator, so each line is split once
    # instead of once per use of its fields.
    split = F.inline(F.array(F.struct(
        (quotes % 2 == 1).alias("_open_quote"),
        F.transform(raw, _unquote).alias("_all"),
        expected.alias("_expected"),
    )))
    parsed = body.select("file_name", "line_no", "text", "header", split).withColumn(
        "fields",
        F.when(F.col("_expected") == 15, F.slice("_all", 2, 14)).otherwise(F.col("_all")),
    )
    # A second one-row generator converts all fields, so that the value and the
    # bad-number test share one conversion.
    parsed = parsed.select("*", F.inline(F.array(F.struct(F.transform("fields", _int_value).alias("_numbers")))))

    typed: list[Column] = []
    bad: list[Column] = []
    for i, name in enumerate(EXPORT_FIELDS):
        f = F.try_element_at(F.col("fields"), F.lit(i + 1))
        present = f.isNotNull() & ~f.isin(*MISSING_MARKERS)
        if name in EXPORT_TEXT_FIELDS:
            typed.append(F.when(present, f).alias(name))
        else:
            value = F.try_element_at(F.col("_numbers"), F.lit(i + 1))  # NULL for NA and empty fields too
            typed.append(value.alias(name))
            bad.append(value.isNull() & present)

    any_bad = bad[0]
    for b in bad[1:]:
        any_bad = any_bad | b
    reason = (
        F.when(F.col("text") == F.col("header"), F.lit("header"))
        .when(F.col("text") == "", F.lit("empty"))
        .when(F.col("_open_quote") | (F.size("_all") != F.col("_expected")), F.lit("field_count"))
        .when(any_bad, F.lit("bad_number"))
    )
    return parsed.select("file_name", "line_no", "text", reason.alias("reason"), "fields", *typed)


def _where(df: DataFrame, cond: Column) -> DataFrame:
    """Keep rows where ``cond`` holds, without a filter the optimizer could
    push below the parse.

    A pushed-down filter would repeat every field conversion inside its
    condition; exploding a zero- or one-element array keeps the parse in one
    projection, evaluated once per line.
    """
    keep = F.when(cond, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>"))
    return df.select("*", F.explode(keep).alias("_keep")).drop("_keep")


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines as typed rows: file_name, line_no and the 14 columns."""
    return _where(parsed, F.col("reason").isNull()).select("file_name", "line_no", *EXPORT_FIELDS)


def text_rows(parsed: DataFrame) -> DataFrame:
    """Accepted lines with every field kept as text: quotes removed, NA and
    empty fields left as they are, numbers not parsed."""
    cols = [F.try_element_at(F.col("fields"), F.lit(i + 1)).alias(name) for i, name in enumerate(EXPORT_FIELDS)]
    return _where(parsed, F.col("reason").isNull()).select("file_name", "line_no", *cols)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines: file_name, line_no, the line text and why it failed."""
    return _where(parsed, F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason"
    )


def file_name_of(path: Column) -> Column:
    """The last part of a file's path, with characters that the path encodes restored."""
    return F.url_decode(F.replace(F.element_at(F.split(path, "/"), -1), F.lit("+"), F.lit("%2B")))


def file_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode whole-file rows (``file_name``, ``value``) into numbered lines.

    Each line also carries its file's first line as ``header``, so parsing
    needs no join. Lines split at ``\\n`` only, so a carriage return stays part
    of its line; the empty piece after a final newline is not a line. The
    file is split once, before the explode, so the work stays linear in its size.
    """
    pieces = files.select(
        *keep, "file_name",
        F.split(F.col("value"), "\n", -1).alias("pieces"),
        F.col("value").endswith("\n").alias("ends_in_newline"),
    ).select(
        *keep, "file_name", "pieces", "ends_in_newline",
        F.size("pieces").alias("n"), F.col("pieces")[0].alias("header"),
    )
    exploded = pieces.select(
        *keep, "file_name", "ends_in_newline", "n", "header",
        F.posexplode("pieces").alias("pos", "line"),
    )
    last_piece = F.col("ends_in_newline") & (F.col("pos") == F.col("n") - 1)
    return exploded.filter(~last_piece).select(
        *keep, "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line", "header"
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV export files into (file_name, line_no, line, header) rows.

    Each file is read whole so that its lines keep their numbers; a file is one
    task, which suits exports of bounded size.
    """
    files = spark.read.text(path, wholetext=True).select(
        file_name_of(F.input_file_name()).alias("file_name"), "value"
    )
    return file_lines(files)
