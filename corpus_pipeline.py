"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and its result is written as Parquet
before the next one reads it, so a stopped run loses one stage at most. An empty table passes
through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinlake.llm import language, mixing, near_duplicates, packing, personal_data
from twinlake.session import scratch_path, small_batches, text_batches

# No text is seen more than twice.
MAX_REPEATS = 2.0
# Whole texts that Python is handed at once.
TEXTS = 2_000


def hand_over_few_texts(spark: SparkSession) -> None:
    """Bound the texts that Python's processes and the executors hold at once.

    Spark plans a stage when its result is written, after the stage has returned, so the settings
    stay with the session. ``run`` gives the session its own settings back.
    """
    for k, v in text_batches(TEXTS).items():
        spark.conf.set(k, v)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; name that of the unlabelled ones.

    Null texts and those without a letter go. If no document has a language to learn from, all others stay.
    """
    hand_over_few_texts(spark)
    learned = language.profiles(docs)
    if not learned:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.identify(docs, learned)
    known = found.filter(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; null texts are like no other."""
    return near_duplicates.drop_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by placeholders; every document stays."""
    hand_over_few_texts(spark)
    return personal_data.redact(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, so that large ones weigh less. A null source is a source of its own."""
    return mixing.mix(docs, MAX_REPEATS).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences; copies of a document never share one."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("source mix", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; the result is the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    with small_batches(spark, TEXTS):
        for n, (_, stage) in enumerate(STAGES):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{n}")
            docs = spark.read.parquet(f"{folder}/{n}")
    return docs
