"""The operators applied to whole tables, with digests of their results.

Each function takes (spark, folder of tables) and returns one row per document,
page or vector. Files go to a new folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.llm import (
    byte_bpe,
    embedding_dedup,
    hard_negatives,
    kneser_ney,
    language_id,
    line_dedup,
    mixing,
    shingle_join,
    text_quality,
    token_alignment,
    token_counts,
    token_shards,
    warc,
)
from gridcheck.llm.rows import stored
from gridcheck.session import read_table, run_dir, shared_dir


def _tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _part(key: str, parts: int) -> Column:
    """A fixed split of documents by the checksum of their key."""
    return F.crc32(F.col(key).cast("string")) % parts


def token_shard_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encodes all documents into binary token shards and reads every document back by key."""
    documents = read_table(spark, base, "documents")
    return token_shards.token_shards(
        spark, documents, run_dir(spark, "token_shards"), _tokenizer("word_bpe_49k.json"), end_id=1
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Takes each host's repeated lines out of all documents; returns measures, verdict and a count of what is left."""
    return text_quality.quality_rules(read_table(spark, base, "documents"), run_dir(spark, "text_quality")).drop("text")


def shared_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """Removes lines found in ten or more documents; returns line counts and a digest of the rest."""
    kept = line_dedup.shared_line_dedup(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicts every document's language from its text, with a quarter of the labels held out."""
    documents = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    held_out = _part("doc_id", 4) == 2
    model = language_id.train(documents.where(~held_out))
    found = language_id.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def page_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archives all pages as WARC records and returns what the merged capture index says of each."""
    captures = warc.archive_pages(read_table(spark, base, "pages"), run_dir(spark, "warc"))
    return captures.select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "archive",
        "offset",
        "length",
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mixes all documents, texts included, so that kinds of text, then languages, then sources have equal shares of tokens."""
    documents = read_table(spark, base, "documents")
    levels = {"kind": mixing.kind_of_text("text"), "lang": F.col("lang"), "source": F.col("source")}
    weights = {("prose",): 4.0, ("table",): 1.0}
    return mixing.mix_sources(documents, levels, weights)


def byte_bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encodes all documents, decodes the ids, and returns digests of both."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, base, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Groups all embeddings of a label whose cosine is 0.98 or more."""
    return embedding_dedup.near_vectors(read_table(spark, base, "embeddings"), threshold=0.98)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups all documents whose four-word shingles overlap by 85 percent or more."""
    documents = read_table(spark, base, "documents")
    return shingle_join.similar_texts(documents, run_dir(spark, "shingle_join"), size=4, percent=85)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores all documents with a model of three-word runs learnt from nine tenths of them."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    held_out = _part("doc_id", 10) == 0
    store = kneser_ney.train(documents.where(~held_out), run_dir(spark, "kneser_ney"))
    return kneser_ney.score(documents, store, extra={"held_out": held_out})


def aligned_tokenizers(spark: SparkSession, base: str) -> DataFrame:
    """Aligns the tokens that two tokenizers make of all documents and tells how usual each document's links are."""
    documents = read_table(spark, base, "documents")
    summary = token_alignment.summarise_alignment(
        documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    )
    summary = stored(summary, f"{run_dir(spark, 'token_alignment')}/summary")
    return token_alignment.link_statistics(summary, token_alignment.count_links(summary))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Mines hard negatives for every hundredth vector among all of them.

    Labels are noisy on purpose: every seventh vector takes the next label.
    Components are whole numbers, so that scores are exact.
    """
    shared_dir(spark)
    vectors = read_table(spark, base, "embeddings").select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("embedding"),
    )
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0)
    return found.withColumns({name: F.col(name).cast("long") for name in ("positive_score", "negative_score")})


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts the tokens of all documents and marks those beyond a context of 2,048 tokens."""
    documents = read_table(spark, base, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(documents, _tokenizer("word_bpe_49k.json")).drop("text")
