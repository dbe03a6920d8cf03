"""Every operator applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from tablestakes.llm import (
    archive, decontam, language, lexical, mixing, passages, perplexity, quality, simhash, token_files, tokens, urls
)
from tablestakes.session import frozen, work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, for context budgets."""
    return tokens.count_tokens(table(spark, folder, "documents"), _tokenizer_file())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Pages archived as WARC records, and their captures in the order of URLs."""
    path = work_dir(spark, "warc")
    archive_id = archive.write_archive(table(spark, folder, "pages"), path)
    history = archive.capture_history(archive.read_archive(spark, path, archive_id))
    return history.withColumnRenamed("page", "page_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages inside documents."""
    return decontam.benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and runs of sentences that an earlier place has."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def _remainder(docs: DataFrame, parts: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = _remainder(docs, 4) == 2
    known = language.learn_dictionaries(docs.where(~held_out))
    found = language.identify(docs, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


SITES = [
    urls.site_rule("com", "/", "allow"),
    urls.site_rule("example.com", "/en/", "block"),
    urls.site_rule("www.example.com", "/en/", "allow"),
    urls.site_rule("net", "/es/", "block"),
    urls.site_rule("net", "/fr/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed and blocked pages, by site rules and words of unwanted sites."""
    judged = urls.judge(table(spark, folder, "pages"), [*SITES, *urls.UNWANTED])
    site = F.col("rule").isin([r.name for r in SITES])
    return judged.withColumn("word_rule", F.when(~site, F.col("rule"))).withColumn("rule", F.when(site, F.col("rule")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether learned rules keep it."""
    return quality.verdicts(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or thinned so that large sources dominate less."""
    return mixing.mix(table(spark, folder, "documents"))


def text_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    docs = table(spark, folder, "documents")
    held_out = _remainder(docs, 10) == 0
    scored = perplexity.score(docs, perplexity.learn(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded into token files, and what the files hold of each."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), _tokenizer_file(), path)
    texts = token_files.read_tokens(spark, path).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    started = token_files.with_starts(frozen(texts, "stored-texts"))
    return started.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
