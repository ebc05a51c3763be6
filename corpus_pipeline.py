"""Turn a table of documents into token ids for training, in five stages.

Every stage reads the table that the one before it wrote, so a lost executor costs
only work of the current stage. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mashtun.llm import bpe, exact_dedup, language, mixing, sketch_join
from mashtun.llm.common import new_folder, one_per_id, settled
from mashtun.llm.jobs import documents, tokenizer_path
from mashtun.operators.joins import broadcast_if_small


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose doc_id is not in ``dropped``."""
    return docs.join(broadcast_if_small(settled(dropped.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: without a text or any letter."""
    filters = language.fit_language_filters(docs)
    if not filters.languages:
        # Without labels, all texts with letters count as one unnamed language.
        filters = language.LanguageFilters.build({"": []})
    found = language.identify_languages(docs, filters)
    return _without(docs, found.filter(F.col("lang_pred") == language.UNDETERMINED))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents whose texts differ in white space at most, keep one. Of rows
    with the same doc_id, the one with the longest text counts."""
    docs = one_per_id(docs, F.length("text"), "text")
    return _without(docs, exact_dedup.exact_duplicates(docs).filter("NOT kept"))


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group linked by sharing 80% of their five-word shingles, keep
    the document with the smallest doc_id."""
    return _without(docs, sketch_join.near_duplicates(docs, width=5, percent=80).filter("doc_id != component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take and repeat the words of each source according to its weight."""
    return mixing.mixed_documents(docs, mixing.mix_sources(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the text they decode to."""
    tokenizer = bpe.ByteTokenizer.from_file(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    # Settled in between: a task then holds one Python worker with a tokenizer, not two.
    encoded = settled(bpe.encode_documents(docs, tokenizer))
    decoded = bpe.decode_documents(encoded, tokenizer)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language identification", keep_languages),
    ("exact deduplication", keep_one_of_equal_texts),
    ("near deduplication", keep_one_of_similar_texts),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        path = new_folder(spark, stage.__name__)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
