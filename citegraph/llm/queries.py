"""Corpus and embedding jobs over a folder with one ``<table>.parquet`` per table.

Each function takes the session and the folder, applies one operation to a
whole table with the settings of production runs, and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citegraph.llm.cotraining import score_quality
from citegraph.llm.cross_parsing import identify_languages
from citegraph.llm.cross_polytope import nearest_neighbours
from citegraph.llm.differencing import pack_by_differencing
from citegraph.llm.fair_mix import mix_sources
from citegraph.llm.grid_join import near_duplicate_vectors
from citegraph.llm.pattern_packing import pack_documents
from citegraph.llm.pseudonyms import pseudonymise, secret_key
from citegraph.llm.recompression import remove_repeats
from citegraph.llm.rendezvous import assign_shards
from citegraph.llm.simhash import simhash_groups
from citegraph.llm.token_alignment import align_tokenizers
from citegraph.llm.whitening import in_steps, whiten

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every embedding whose id is divisible by 20."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("id") % 20 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a passage of 50 words in an earlier document has too."""
    found = remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, and its shard once a 25th is added."""
    text = F.coalesce("text", F.lit(""))
    return assign_shards(_table(spark, data_dir, "documents"), "doc_id", [1.0] * SHARDS).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1, ... takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data; ``PSEUDONYM_KEY`` holds the secret key."""
    return pseudonymise(_table(spark, data_dir, "documents"), secret_key())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), "quality")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in training sequences of 2048 tokens.

    The environment variable ``TOKENIZER_DIR`` names the tokenizers' folder.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(_table(spark, data_dir, "documents"), path, with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of at least 0.98."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document. A quarter of them, by a checksum of the id, is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading 32 components of every embedding, uncorrelated and of variance 1."""
    found = whiten(_table(spark, data_dir, "embeddings"), "vec_id", in_steps("embedding"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").cast("long"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document.

    The environment variable ``TOKENIZER_DIR`` names the tokenizers' folder.
    """
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(_table(spark, data_dir, "documents"), *files)[0]


def packed_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's token pieces in full sequences of 1024 tokens.

    The environment variable ``TOKENIZER_DIR`` names the tokenizers' folder.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_by_differencing(_table(spark, data_dir, "documents"), path)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
