"""From raw documents to training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet before the next stage reads it. All but the last return the columns
of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.grouping import written
from tarmac.llm.languages import identify_languages, learn_languages
from tarmac.llm.mixing import mix_sources
from tarmac.llm.near_texts import near_duplicates
from tarmac.llm.packing import pack_documents
from tarmac.llm.private_data import mask_private
from tarmac.workspace import fresh_dir

MIN_LANGUAGE_SCORE = 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and those that no learned language explains better than all others together."""
    scored = identify_languages(docs, learn_languages(docs), ("__language", "__language_score"))
    return scored.where(F.col("__language_score") >= MIN_LANGUAGE_SCORE).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, and one of equal rows.

    Rows are told apart by doc_id and text together, so different texts that
    share a doc_id are judged each for itself.
    """
    mark = F.xxhash64("doc_id", "text")
    groups = near_duplicates(docs.select(mark.alias("doc_id"), "text")).select(F.col("doc_id").alias("mark"), "component_id").distinct()
    rows = docs.select(mark.alias("mark"), "doc_id").groupBy("mark", "doc_id").agg(F.count("*").alias("n"))
    rows = written(rows.join(groups, "mark"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "mark")).alias("first"))
    judged = written(rows.join(first, "component_id").select("mark", "n", (F.col("mark") == F.col("first.mark")).alias("kept")).where("n > 1 or not kept"))
    single = docs.join(judged, mark == judged["mark"], "left_anti")
    repeated = docs.join(judged.where("kept"), mark == judged["mark"], "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)


def mask_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    return mask_private(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens beside their neighbours."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("keep_languages", keep_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mask_private_data", mask_private_data),
    ("mix_sources", mix),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
