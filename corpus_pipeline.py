"""From raw documents to training sequences: the corpus operators as one pipeline.

Every stage takes the documents that the stage before kept and returns those it keeps, with the
columns of the documents table; the last returns pieces of packed sequences. ``run`` writes each
stage's documents as Parquet in the session's shared folder and goes on from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import corpus, curriculum, language_id, packing, pii, shingle_join
from lakeload.workspace import fresh_location

#: Texts whose language is known with less certainty are rejected.
LANGUAGE_SCORE = 0.5
#: Labelled documents of each language to learn from, at most.
LANGUAGE_ROWS = 500
SEQUENCE_TOKENS = 2048


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those in no recognisable language."""
    labelled = docs.where("lang is not null and text is not null")
    model = language_id.train(corpus.sampled_rows(labelled, "doc_id", LANGUAGE_ROWS, by="lang"))
    judged = language_id.identify(docs, model)
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked by shared shingles."""
    groups = shingle_join.link_texts(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; every document stays."""
    masked = pii.mask(docs, pii.find_personal_data(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order.

    A document is written once for each pass of its source that takes at least half of it.
    """
    sized = docs.select("doc_id", "source", corpus.word_count(F.col("text")).alias("size"))
    mixed = curriculum.mix_sources(sized, curriculum.repeating_schedule(docs))
    copies = F.slice("positions", 1, F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int"))
    placed = mixed.select("doc_id", F.explode(copies).alias("_position"))
    return docs.join(placed, "doc_id").orderBy("_position", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of equal cost."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], capacity=SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_location(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
