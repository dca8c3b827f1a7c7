"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps; what it
returns is written and read again before the next one starts.  The last returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import byte_bpe, decontamination, fingerprints, line_windows, outliers
from tunelake.llm.jobs import vocabulary
from tunelake.llm.rows import DOCUMENT, whole_rows
from tunelake.session import checkpoint_root, scratch_dir


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, mostly repetition, or unlike the rest of their source."""
    return outliers.keep_ordinary(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later repeats of three-line runs from the texts; every document stays."""
    cut = line_windows.drop_repeated_lines(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest doc_id.

    Rows without a doc_id come last, so one stays only where its whole group has none.
    """
    kept = fingerprints.near_duplicates(docs).groupBy("component").agg(F.min(F.struct(*DOCUMENT)).alias("kept"))
    rows = whole_rows(docs).join(kept.select("kept.*"), DOCUMENT, "left_semi")
    return rows.dropDuplicates(DOCUMENT).select("_row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = decontamination.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(*DOCUMENT).distinct()
    return whole_rows(docs).join(found, DOCUMENT, "left_anti").select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.token_rows(docs, vocabulary())


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    checkpoint_root(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_dir(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
