"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet: texts in
no known language go, one document of each near-duplicate group stays,
personal data gets pseudonyms, sources are mixed to their target weights, and
the mix is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citegraph.llm.cross_parsing import UNKNOWN, identify_languages
from citegraph.llm.fair_mix import mix_sources
from citegraph.llm.pattern_packing import pack_documents
from citegraph.llm.pseudonyms import pseudonymise, secret_key
from citegraph.llm.simhash import simhash_groups
from citegraph.llm.storage import stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, languages: Sequence[str] | None = None, min_lead: float = 0.0
) -> DataFrame:
    """Keep documents in one of ``languages``, or in any known one, and name the language of those without a label.

    Null texts and texts without letters go. ``min_lead`` is the share of
    phrases that the likeliest language must save against the next. Above 0, it
    drops texts in a script that no label names, but also some good ones that
    mix languages or are very short. If no document has a label,
    no language can be told, and without ``languages`` all texts with letters stay.
    """
    found = identify_languages(docs)
    told = F.col("lang_pred") != UNKNOWN
    clear = told & (F.col("score") >= min_lead)
    # Where labels exist, every text with a letter is told some language.
    kept = clear & F.col("lang_pred").isin(list(languages)) if languages else clear | (~told & F.col("text").rlike(r"\p{L}"))
    return found.where(kept).withColumn("lang", F.coalesce("lang", F.when(told, F.col("lang_pred")))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group, and all documents without an id.

    Of rows that repeat that id, the first one in order of their columns stays.
    """
    groups = simhash_groups(docs.where("doc_id IS NOT NULL"))
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    same_id = Window.partitionBy("doc_id").orderBy(*[c for c in docs.columns if c != "doc_id"])
    chosen = docs.join(kept, "doc_id", "left_semi").withColumn("_n", F.row_number().over(same_id))
    return chosen.where("_n = 1").select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms for personal data, under the key in ``PSEUDONYM_KEY``."""
    return pseudonymise(docs, secret_key(), count_col=None)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights."""
    named = docs.withColumn("_row", F.xxhash64(*docs.columns))  # also tells apart rows without an id
    taken = mix_sources(named, id_col="_row").where("repeats > 0").groupBy(F.col("doc_id").alias("_row")).agg(F.max("repeats").alias("_repeats"))
    return (
        named.join(taken, "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_repeats")))
        .select(*docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the mix with their ids and their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", replace_personal_data),
    ("mixing sources to target weights", mix_to_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
