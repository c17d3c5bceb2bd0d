"""Jobs over the raw CSV exports.

The exports reach the jobs as a table of lines (``file_name``, ``line_no``,
``line``); ``tarmac.sources.export_lines.read_export_files`` builds the same
table from files on disk. Every job parses lines with the fixed schema, never
inferring types, and writes its results under a folder it is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.columns import EXPORT_FIELDS
from tarmac.functions.text import rule_problem, single_pass_is_exact, replace_by_rule_columns
from tarmac.operators import cleaning
from tarmac.sources.csv_files import read_csv, write_csv
from tarmac.sources.export_lines import (
    TYPED_SCHEMA,
    file_lines,
    is_plain_file,
    is_spreadsheet_file,
    parse_export_lines,
    rejected_lines,
    text_rows,
    typed_rows,
)
from tarmac.sources.store import append_partitions, finish_stopped_merges, read_store, touched_partitions, upsert_by_key
from tarmac.sources.tables import read_export_lines, read_replace_rules, spread
from tarmac.workspace import fresh_dir, work_root

EXPORT_KEY = ("file_name", "line_no")
# Partitions of the export store: a fixed number of file-name hash buckets.
FILE_BUCKETS = 1024
# Lines per written text chunk: each task writes whole chunks, so one very
# large export file is spread over many tasks instead of landing in one.
FILE_CHUNK_LINES = 100_000
RULES_AT_ONCE = 100


# ------------------------------------------------------------------ parsing

def run_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every accepted line of every export file."""
    return typed_rows(parse_export_lines(read_export_lines(spark, folder)))


@dataclass
class ValidatedExports:
    accepted: DataFrame
    rejected: DataFrame
    counts: DataFrame


def validate_exports(lines: DataFrame, out_dir: str) -> ValidatedExports:
    """Parse every line once, then write accepted typed rows and the quarantine.

    The parse result is written once as Parquet, split by outcome, with the text
    of rejected lines only; accepted rows, quarantined lines and per-file counts are all read from that write,
    so the lines are parsed a single time and the lineage stops there.
    """
    spark = lines.sparkSession
    parsed = parse_export_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    kept_text = F.when(F.col("reason").isNotNull(), F.col("text")).alias("text")
    parsed.select("file_name", "line_no", kept_text, "reason", *EXPORT_FIELDS, "outcome").write.partitionBy("outcome").parquet(f"{out_dir}/parsed")
    stored = spark.read.parquet(f"{out_dir}/parsed")
    accepted = typed_rows(stored.filter(F.col("outcome") == "accepted"))
    rejected = rejected_lines(stored.filter(F.col("outcome") == "rejected"))
    counts_path = f"{out_dir}/counts"
    count_outcomes(lines, stored).write.parquet(counts_path)
    return ValidatedExports(accepted, rejected, spark.read.parquet(counts_path))


def count_outcomes(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Accepted and rejected lines of every file, also of files that hold only a header."""
    outcome = parsed.select("file_name", F.col("reason").isNull().cast("long").alias("accepted"), F.lit(1).cast("long").alias("n"))
    headers = lines.filter(F.col("line_no") == 1).select("file_name", F.lit(0).cast("long").alias("accepted"), F.lit(0).cast("long").alias("n"))
    sums = outcome.unionByName(headers).groupBy("file_name").agg(F.sum("accepted").alias("accepted"), F.sum("n").alias("n"))
    return sums.select("file_name", "accepted", (F.col("n") - F.col("accepted")).alias("rejected"))


def run_validate_flight_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined lines with the reason each could not become a typed row."""
    result = validate_exports(read_export_lines(spark, folder), fresh_dir(spark, "validated"))
    return result.rejected.select("file_name", "line_no", "reason")


def run_export_file_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted and rejected line counts of each export file (its header line
    not counted), as the validation job reports them; one row per file."""
    lines = read_export_lines(spark, folder)
    return count_outcomes(lines, parse_export_lines(lines)).orderBy("file_name")


def run_drop_sentinel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-export rows read as text, without rows whose key fields are NA or empty."""
    lines = read_export_lines(spark, folder).filter(is_plain_file())
    return cleaning.drop_sentinel_rows(text_rows(parse_export_lines(lines)))


def run_replace_values(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-export rows read as text, with empty scheduled times set to '0.0'."""
    lines = read_export_lines(spark, folder).filter(is_plain_file())
    rows = text_rows(parse_export_lines(lines))
    return cleaning.replace_values(rows, "CRSElapsedTime", {"": "0.0"}).select(
        "file_name", "line_no", "CRSElapsedTime"
    )


# ----------------------------------------------------------------- cleaning

def clean_export_rows(lines: DataFrame) -> DataFrame:
    """Main cleaning on plain exports: typed rows, zero-filled, ASCII codes only."""
    rows = typed_rows(parse_export_lines(lines.filter(is_plain_file())))
    return cleaning.clean_records(rows)


def clean_flights_job(lines: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Clean the plain exports and write them as headed CSV; returns the written rows."""
    write_csv(clean_export_rows(lines), out_dir, mode)
    return read_csv(lines.sparkSession, out_dir, TYPED_SCHEMA, line_breaks=False)


def run_clean_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the plain exports into headed CSV under a fresh folder and return the written rows."""
    return clean_flights_job(read_export_lines(spark, folder), fresh_dir(spark, "clean_flights"))


def tail_number_rows(lines: DataFrame) -> DataFrame:
    """Spreadsheet-style exports without rows whose TailNum is non-ASCII; no fill."""
    rows = typed_rows(parse_export_lines(lines.filter(is_spreadsheet_file())))
    return cleaning.clean_tail_numbers(rows)


def clean_tail_numbers_job(lines: DataFrame, out_dir: str, mode: str = "error") -> DataFrame:
    """Second cleaning job: write kept rows as headed CSV with NA for missing."""
    write_csv(tail_number_rows(lines), out_dir, mode)
    return read_csv(lines.sparkSession, out_dir, TYPED_SCHEMA, line_breaks=False)


def run_clean_tail_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the spreadsheet-style exports by tail number into headed CSV and return the written rows."""
    return clean_tail_numbers_job(read_export_lines(spark, folder), fresh_dir(spark, "clean_tail_numbers"))


# -------------------------------------------------------------- store load

def file_bucket(file_name: Column | str = "file_name", buckets: int = FILE_BUCKETS) -> Column:
    """A stable bucket number in [0, buckets) for each file name."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")


def load_flights_store(lines: DataFrame, store_path: str, buckets: int = FILE_BUCKETS) -> DataFrame:
    """Load cleaned plain exports into a store keyed by (file_name, line_no).

    An existing key is replaced, so a rerun, or a restart after a stop, leaves
    the same content. The store is partitioned by a fixed number of hash
    buckets of the file name (``file_bucket``), not by file: millions of
    export files would otherwise mean millions of folders. The bucket follows
    from the key, so a key never spans partitions. Files new to the store are
    appended; only the buckets holding files loaded before are rewritten. A
    reload that stopped in its merge is finished before anything is added, as
    its staged buckets would otherwise replace what was added since.
    """
    spark = lines.sparkSession
    cleaned = clean_export_rows(lines)
    keyed = cleaned.select(file_bucket("file_name", buckets).alias("file_bucket"), *cleaned.columns)
    key = ("file_bucket", *EXPORT_KEY)
    finish_stopped_merges(spark, store_path, keyed.schema, "file_bucket")
    existing = read_store(spark, store_path, keyed.schema)
    if existing is None:
        upsert_by_key(keyed, store_path, key=key, partition_by="file_bucket")
    else:
        # The batch is used several times below; it is parsed and written once.
        work_root(spark)
        batch = keyed.checkpoint(eager=True)
        files = ["file_bucket", "file_name"]
        known = (
            touched_partitions(existing.select(*files), batch, "file_bucket")
            .distinct()
            .join(batch.select(*files).distinct(), files, "left_semi")
            # Fixed before the store changes below (one row per known file).
            .checkpoint(eager=True)
        )
        # Files already in the store replace their rows; their buckets are rewritten.
        seen = batch.join(known, files, "left_semi")
        if not seen.isEmpty():
            upsert_by_key(seen, store_path, key=key, partition_by="file_bucket")
        # Files the store has never seen have nothing to replace and are appended.
        new = batch.join(known, files, "left_anti").dropDuplicates(list(key))
        append_partitions(new, store_path, "file_bucket")
    stored = spark.read.schema(keyed.schema).parquet(store_path)
    return stored.select("file_name", "line_no", *EXPORT_FIELDS)


def run_load_flights_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned plain exports into a fresh keyed store and return its content."""
    return load_flights_store(read_export_lines(spark, folder), fresh_dir(spark, "flights_store"))


# ---------------------------------------------------------- text replacement

@dataclass
class ReplacedFiles:
    lines: DataFrame
    unrunnable: DataFrame


def replace_in_files(
    lines: DataFrame, rules: DataFrame, out_dir: str, chunk_lines: int = FILE_CHUNK_LINES,
) -> ReplacedFiles:
    """Apply each runnable rule to every line until no match is left, and write
    each rule's lines as text files named after the original files.

    Rules stay a table: up to RULES_AT_ONCE of them travel together and are
    joined to the lines, which Spark does by broadcast while they are small.
    Where a single replace-all pass is provably the fixed point, or a line does
    not hold the text, the work stays on the JVM; the rest goes through an
    Arrow-batched UDF.

    The replaced lines are written once as Parquet under ``out_dir/lines``,
    which cuts the lineage (the UDF runs once) and is what the job returns.
    The text files go under ``out_dir/files/rule_id=R/file_name=F/chunk=C/``:
    chunk C holds lines C * chunk_lines + 1 onwards, in order, so reading
    the chunk folders of a file in ascending C gives the file's text. Chunks
    bound the lines any one task writes, however large a single file is.
    """
    spark = lines.sparkSession
    problem = F.udf(rule_problem, "string", useArrow=False)("old_text", "new_text").alias("problem")
    rules.select(F.col("rule_id").cast("int").alias("rule_id"), "old_text", "new_text", problem).write.parquet(f"{out_dir}/rules")
    judged = spark.read.parquet(f"{out_dir}/rules")
    unrunnable = judged.where("problem is not null")
    unrunnable.write.parquet(f"{out_dir}/unrunnable_rules")

    exact = F.udf(single_pass_is_exact, "boolean", useArrow=False)("old", "new").alias("exact")
    runnable = judged.where("problem is null").select("rule_id", F.col("old_text").alias("old"), F.col("new_text").alias("new")).select("*", exact)
    groups = -(-runnable.count() // RULES_AT_ONCE)
    group = F.pmod(F.xxhash64("rule_id", "old", "new"), F.lit(max(groups, 1))).alias("group")
    together = runnable.groupBy(group).agg(F.collect_list(F.struct("rule_id", "old", "new", "exact")).alias("rules"))
    each_group = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(groups, 1) - 1).cast("long"))).alias("group")
    pairs = spread(lines).select("file_name", "line_no", "line", each_group).join(together, "group").select("file_name", "line_no", "line", F.inline("rules"))

    by_rule = ["rule_id", "file_name", "line_no"]
    by_pass = F.col("exact") | ~F.coalesce(F.contains("line", "old"), F.lit(False))
    replaced = pairs.where(by_pass).select(*by_rule, F.replace("line", F.col("old"), F.col("new")).alias("line")).unionByName(
        pairs.where(~by_pass).select(*by_rule, replace_by_rule_columns("line", "old", "new").alias("line"))
    )
    lines_path = f"{out_dir}/lines"
    replaced.write.parquet(lines_path)
    result = spark.read.parquet(lines_path)
    chunk = F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("int").alias("chunk")
    (
        result.select("rule_id", "file_name", chunk, "line_no", "line")
        .repartition("rule_id", "file_name", "chunk")
        .sortWithinPartitions("rule_id", "file_name", "chunk", "line_no")
        .select("rule_id", "file_name", "chunk", F.col("line").alias("value"))
        .write.partitionBy("rule_id", "file_name", "chunk").text(f"{out_dir}/files")
    )
    return ReplacedFiles(result, unrunnable)


def read_replaced_files(spark: SparkSession, out_dir: str, chunk_lines: int = FILE_CHUNK_LINES) -> DataFrame:
    """Read the written text files back as (rule_id, file_name, line_no, line).

    Lines are numbered from each chunk's first line number, so a file's lines
    keep their numbers even when it was written as several chunks.
    """
    files = spark.read.text(f"{out_dir}/files", wholetext=True).select(
        F.col("rule_id").cast("int").alias("rule_id"),
        F.col("file_name").cast("string").alias("file_name"),
        F.col("chunk").cast("int").alias("chunk"),
        "value",
    )
    numbered = file_lines(files, keep=("rule_id", "chunk"))
    return numbered.select(
        "rule_id", "file_name",
        (F.col("chunk") * F.lit(chunk_lines) + F.col("line_no")).cast("int").alias("line_no"),
        "line",
    )


def run_text_replace_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every runnable replacement rule to every export line, write the results as files and return the lines."""
    result = replace_in_files(
        read_export_lines(spark, folder), read_replace_rules(spark, folder), fresh_dir(spark, "replaced")
    )
    return result.lines
