"""URL filter: site rules first, then a classifier on character n-grams of host and path.

Rules name a site and the start of a path; the longest that fits decides. For
all other URLs a logistic regression decides, which hashes character n-grams and
is trained from a small labelled table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from importlib.resources import files

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SITE_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

LABELS = "url_labels.txt"


def split_url(urls: DataFrame) -> DataFrame:
    """Adds host (A-Z in lower case) and path; both are empty for a null URL or one without `://`."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*+", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumn("host", host).withColumn("path", F.regexp_extract(rest, "^[^/?#]*+([^?#]*+)", 1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Host, path and label (1 to block) of the URLs in LABELS: invented names of the kinds that block lists and ordinary sites have."""
    lines = [line.split() for line in files("tarmac.llm").joinpath(LABELS).read_text(encoding="utf-8").splitlines()]
    urls = spark.createDataFrame([(f"https://{url}", float(label == "block")) for label, url in lines], "url string, label double")
    return split_url(urls).select("host", "path", "label")


def held_out_verdicts(labelled: DataFrame, folds: int = 4) -> DataFrame:
    """Host, path, label and prediction of every labelled URL by a model that was trained without its host."""
    fold = F.pmod(F.crc32(F.col("host").cast("binary")), F.lit(folds))
    parts = [train_url_model(labelled.where(fold != k)).transform(labelled.where(fold == k)) for k in range(folds)]
    return reduce(DataFrame.unionByName, [part.select("host", "path", "label", "prediction") for part in parts])


def train_url_model(labelled: DataFrame, features: int = 1 << 16) -> PipelineModel:
    """Fit on the columns host, path and label (1 to block).

    Rare n-grams weigh more than those that most URLs share, and every URL has
    the same length as a vector, so long paths do not decide by their length.
    """
    sizes = (3, 4)
    together = ", ".join(f"grams{n}" for n in sizes)
    return Pipeline(stages=[
        SQLTransformer(statement="select *, split(concat('<', host, path, '>'), '') as letters from __THIS__"),
        *(NGram(n=n, inputCol="letters", outputCol=f"grams{n}") for n in sizes),
        SQLTransformer(statement=f"select * except ({together}, letters), concat({together}) as grams from __THIS__"),
        HashingTF(inputCol="grams", outputCol="present", numFeatures=features, binary=True),
        IDF(inputCol="present", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(regParam=0.0003, maxIter=100, standardization=False),
    ]).fit(labelled)


def filter_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Judge every URL: page_id, host, path, rule (site and path, null if none fits), verdict and block_probability.

    A rule (site, path, verdict) fits its site and all subdomains if the URL's
    path starts with the rule's. URLs without a host are judged by the model
    like any other. One row for each row of `pages`, repeated rows included;
    other columns are ignored.
    """
    judged = model.transform(split_url(pages.select("page_id", "url"))).withColumn("block_probability", F.element_at(vector_to_array("probability"), 2))
    ordered = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    fits = [
        F.when(F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{site}")) & F.startswith("path", F.lit(path)), F.struct(F.lit(site + path).alias("rule"), F.lit(verdict).alias("verdict")))
        for site, path, verdict in ordered
    ]
    by_model = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    found = judged.withColumn("found", F.coalesce(*fits, F.lit(None).cast("struct<rule string, verdict string>")))
    return found.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_model).alias("verdict"), "block_probability")


def run_filter_urls(spark, folder: str) -> DataFrame:
    """Allow or block every URL of `pages`."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), train_url_model(labelled_urls(spark)))
