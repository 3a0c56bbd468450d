"""From raw documents to token ids of clean, unique and untested-on text.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame;
``run`` writes each stage's result and reads it back before the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm import byte_bpe, decontamination, language_crf, simhash, toxicity
from turnstile.llm.common import numbered, packed, saved, table

#: Documents in which no language has this share of the words are rejected as jumbled.
LEAST_LANGUAGE_SHARE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the toxicity network scores below 0.5.

    Without labelled texts of both classes nothing is known to be toxic, and all stay.
    """
    network = toxicity.learn(docs, table(spark, folder, "labels"))
    return toxicity.with_toxicity(packed(docs), network).where("score < 0.5").select("doc.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of a determined language that clearly has the largest share.

    Null texts and those without a letter go. If no document has a known language to learn from, all stay.
    """
    model = language_crf.learn(docs)
    if model is None:
        return docs
    found = language_crf.with_language(packed(docs), model)
    return found.where((found.lang_pred != language_crf.UNDETERMINED) & (found.score >= LEAST_LANGUAGE_SHARE)).select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id.

    Ids may be null or repeated, so rows are told apart by a number of their own.
    Null and empty texts are copies of each other.
    """
    rows = numbered(docs)
    key = F.struct(F.isnull("doc.doc_id").alias("no_id"), "doc.doc_id", "row").alias("row_key")
    groups = simhash.near_duplicates(rows.select(key, "text"), id_col="row_key")
    copies = saved(groups.where("row_key != component_id").select("row_key.row"), "near-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark item, whatever their ids; null and empty texts hold none."""
    return decontamination.without_benchmark(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's ``token_ids``, an empty list for null and empty texts."""
    return byte_bpe.with_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language ID", keep_known_language),
    ("SimHash near-dedup", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
