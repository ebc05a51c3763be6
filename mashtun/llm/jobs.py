"""The corpus operators applied to whole tables, as ``(spark, data_dir)`` entry points."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mashtun.llm import bpe, collocations, exact_dedup, filter_audit, language, markov_scores, mixing, packing
from mashtun.llm import sketch_join, token_codes, token_counts, vector_dedup
from mashtun.llm import personal_data as pii
from mashtun.llm.common import new_folder

END_ID = 2


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(parts: int, part: int):
    """Whether a document is kept from training: by crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    return mixing.mix_sources(documents(spark, data_dir)).taken()


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document to ids and decode them again, as digests of both."""
    tokenizer = bpe.ByteTokenizer.from_file(tokenizer_file or tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_documents(bpe.encode_documents(documents(spark, data_dir), tokenizer), tokenizer)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def section_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokens in every line of every document."""
    path = tokenizer_file or tokenizer_path("byte_bpe_50k.json")
    return token_counts.count_section_tokens(documents(spark, data_dir), path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = documents(spark, data_dir)
    filters = language.fit_language_filters(docs.filter(~held_out(5, 0)))
    return language.identify_languages(docs, filters).withColumn("held_out", held_out(5, 0)).select(
        "doc_id", "held_out", "lang_pred", "score")


def token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files, and read from them where
    each document starts, its length and a checksum of its ids."""
    path = new_folder(spark, "tokens")
    token_codes.write_token_files(documents(spark, data_dir), tokenizer_file or tokenizer_path("word_bpe_49k.json"), path, END_ID)
    return token_codes.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of the embeddings that nearly coincide."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return sketch_join.near_duplicates(documents(spark, data_dir), width=3, percent=90)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans that
    the strict patterns find, and all spans."""
    found = pii.find_personal_data(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(pii.span_text(F.col("base")), 256).alias("base_sha256"),
                        pii.span_text(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from those that are not held out."""
    scores = markov_scores.score_documents(documents(spark, data_dir), "crc32(binary(string(doc_id))) % 7 != 2")
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    path = ranks_file or tokenizer_path("byte_bpe_50k.tiktoken")
    return packing.pack_documents(documents(spark, data_dir), path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of every language whose words belong together."""
    return collocations.find_collocations(documents(spark, data_dir))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, per source."""
    return filter_audit.audit_filters(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
