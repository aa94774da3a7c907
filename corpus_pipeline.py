"""Prepares the documents table for training, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns a frame, which
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.llm import byte_bpe, language_id, line_dedup, mixing, shingle_join
from gridcheck.session import read_table, run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sets each document's language from its text; documents without any letter go."""
    model = language_id.train(docs)
    found = language_id.identify(docs, model).where("lang_pred <> 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes lines that ten or more documents share; documents with no word left go."""
    kept = line_dedup.shared_line_dedup(docs, min_documents=10).where(F.col("text").rlike("[^ \t\n\x0b\x0c\r]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group with five-word shingles in common to 80 percent or more."""
    groups = shingle_join.similar_texts(docs, run_dir(spark, "shingle_join"), size=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(*COLUMNS)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps every document and repeats those of kinds, languages and sources below their target, up to four times in all."""
    levels = {"kind": mixing.kind_of_text("text"), "lang": F.col("lang"), "source": F.col("source")}
    weights = {("prose",): 4.0, ("table",): 1.0}
    return mixing.mix_sources(docs, levels, weights, extra_share=None, min_epochs=1, max_epochs=4).select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document, checked by decoding them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("text_sha256"),
    )


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("source mix", mixed),
    ("byte BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
