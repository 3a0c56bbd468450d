"""Jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import byte_bpe, decontamination, embedding_dedup, language_crf, license_scan, shard_ring, simhash, token_files, toxicity, warc
from turnstile.llm.common import table
from turnstile.llm.samples import in_fold
from turnstile.session import work_dir


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """What every document says about licences: labels, places and confidence."""
    found = license_scan.scan_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.drop("text", "licenses")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values in its slots."""
    return decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly parallel vectors of equal label, with each vector's number of links."""
    return embedding_dedup.near_duplicates(table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a network that never saw the labels of a fifth of them."""
    docs, held_out = table(spark, folder, "documents").select("doc_id", "text"), in_fold("doc_id", 5, 0)
    network = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out))
    return toxicity.with_toxicity(docs, network).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw a third of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    model = language_crf.learn(docs.where(~held_out))
    return language_crf.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    vocabulary = _vocabulary("byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.with_token_ids(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    return byte_bpe.with_decoded_text(coded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary files, read them back and sum them up."""
    path = work_dir(spark, "llm", "token-files", fresh=True)
    token_files.write_token_files(table(spark, folder, "documents"), path, _vocabulary("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path, lambda ids: (zlib.crc32(ids.tobytes()),), "ids_crc32 long")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC files that store a payload once, and read them back."""
    path = work_dir(spark, "llm", "archives", fresh=True)
    warc.write_archives(table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path, payload=False).drop("url", "file", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_ring.assign_shards(rows, shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
