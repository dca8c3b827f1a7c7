"""Jobs over a folder of tables: each reads its whole input and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelake.llm import byte_bpe, decontamination, fingerprints, licences, line_windows, outliers, quality_model, resharding, substrings, url_filter
from tunelake.llm.rows import id_column
from tunelake.session import checkpoint_root, scratch_dir

#: Shards that a collection is levelled to.
SHARDS = 16

#: Addresses that editors decided on, whatever the model says.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def vocabulary() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without later repeats of three-line runs."""
    return line_windows.drop_repeated_lines(read(spark, sf_dir, "documents"))


def passage_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words cut as repeats of 20-word passages, and a digest of the rest."""
    cut = substrings.drop_repeated_passages(read(spark, sf_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its counts and whether it passes the quality rules."""
    return outliers.judge_documents(read(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def levelled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents stored in shards that hold whole sources, then brought to shards of equal size."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    size = lambda text: F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1
    by_source, levelled = scratch_dir(spark, "shards-by-source"), scratch_dir(spark, "shards-levelled")
    resharding.write_shards(docs, F.pmod(F.xxhash64("source"), F.lit(SHARDS)), size("text"), by_source)
    rows = resharding.level_shards(spark, by_source, docs.schema, SHARDS, size("_row.text"), levelled)
    text = F.coalesce("_row.text", F.lit("")).cast("binary")
    return resharding.number_slots(rows.select(
        "_row.doc_id", size("_row.text").alias("size"), F.crc32(text).alias("text_crc32"), "shard", "_file", "_place"
    )).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the passage's place."""
    found = decontamination.contaminated(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.drop("_id", "_key")


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in the documents, by paragraph."""
    docs = read(spark, sf_dir, "documents")
    return licences.licence_notices(docs, licences.train_notices(docs)).drop("_id", "_key")


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number and digest of its token ids, and a digest of the decoded text."""
    found = byte_bpe.round_trips(read(spark, sf_dir, "documents"), vocabulary())
    return found.select(id_column(), "n_tokens", "ids_sha256", "decoded_sha256")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near duplicates it belongs to."""
    return fingerprints.near_duplicates(read(spark, sf_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: a quality score from a model that never saw a third of the labels."""
    docs, labels = read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    scores = quality_model.score_documents(docs, quality_model.train(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs whose document was labelled: blocked where it is bad or toxic.

    The last number in a page's path is the doc_id of the document it shows.
    """
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    known = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked"))
    return pages.select("url", number.try_cast("bigint").alias("doc_id")).join(known, "doc_id").select("url", "blocked")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host, path, the rule that decides on it, and whether it is allowed."""
    pages = read(spark, sf_dir, "pages").select("page_id", "url")
    model = url_filter.train(labelled_urls(pages, read(spark, sf_dir, "labels")))
    return url_filter.judge_urls(pages, URL_RULES, model)
