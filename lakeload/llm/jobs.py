"""The corpus operators with production parameters, each over its whole table.

Every job takes the session and the folder of the corpus tables and returns one DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    corpus,
    curriculum,
    edit_fingerprint,
    fill_middle,
    language_id,
    packing,
    pii,
    quality,
    shingle_join,
    toxicity,
    url_templates,
    warc,
)
from lakeload.workspace import cut_lineage, fresh_location

#: Trusted documents the quality model learns from, at most.
TRUSTED_ROWS = 10_000
#: Documents of each language, and of each toxicity label, that a classifier learns from, at most.
LANGUAGE_ROWS = 500
TOXICITY_ROWS = 2_000
SEQUENCE_TOKENS = 2048
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Structural counts and a quality verdict for every document."""
    labels = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    trusted = corpus.bounded_sample(labels, "doc_id", TRUSTED_ROWS)
    return quality.judge_quality(table(spark, folder, "documents"), trusted)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences, with a checksum of each piece's tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], capacity=SEQUENCE_TOKENS)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules on its URL, or else by its host's path templates.

    Pages that a rule decides are the labelled ones from which the templates are judged.
    """
    url = F.col("url")
    pages = table(spark, folder, "pages").select(
        "page_id", url_templates.host_of(url).alias("host"), url_templates.path_of(url).alias("path")
    )
    ruled = pages.withColumn("found", url_templates.longest_rule(F.col("host"), F.col("path"), URL_RULES))
    judged = url_templates.judge_templates(ruled.withColumn("unwanted", F.col("found.verdict") == "block"))
    by_method = F.when(F.coalesce("rejected", F.lit(False)), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_method).alias("verdict"), "template"
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a training run takes, and when, by source weights."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", corpus.word_count(F.col("text")).alias("size"))
    mixed = curriculum.mix_sources(sized, curriculum.repeating_schedule(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions", "source")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("fold", corpus.bucket_of(F.col("doc_id"), 3))
    labelled = docs.where("fold != 1 and lang is not null and text is not null")
    model = language_id.train(corpus.sampled_rows(labelled, "doc_id", LANGUAGE_ROWS, by="lang"))
    held_out = docs.select("doc_id", (F.col("fold") == 1).alias("held_out"), "text")
    return language_id.identify(held_out, model).drop("text")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    fold = corpus.bucket_of(F.col("doc_id"), 5)
    labels = table(spark, folder, "labels").where((fold != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    sample = corpus.bounded_sample(labels, "doc_id", TOXICITY_ROWS, by="toxic")
    odds = toxicity.train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), share)
    scored = toxicity.score(docs, odds)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, read them back and list every capture's payload."""
    path = fresh_location(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    captures = warc.assemble(warc.read_records(spark, path))
    return captures.select(
        warc.page_of(F.col("capture_id")).alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), warc.page_of(F.col("response.refers_to")).alias("refers_to"),
    )


def fingerprint_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the second half of each text by the start of the next one, and compare fingerprints."""
    table, places = edit_fingerprint.walk_table(), edit_fingerprint.sampled_places()
    for batch in batches:
        digests, prints = [], []
        for text, following in zip(batch["packed"], batch["next_packed"], strict=True):
            own = edit_fingerprint.unpack(text.as_py())
            half = len(own) // 2
            edited = own[: len(own) - half] + edit_fingerprint.unpack(following.as_py())[:half]
            digests.append(hashlib.sha256(edited.encode("utf-8")).hexdigest())
            prints.append(edit_fingerprint.fingerprint(edited, table, places))
        own = batch["fingerprint"].to_pylist()
        near = [edit_fingerprint.agreement(own, other) for other in (prints, batch["next_fingerprint"].to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_chars"], pa.array(digests, pa.string()), batch["fingerprint"], pa.array(prints, pa.string()), *map(pa.array, near)],
            names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edit replaces the second half of a text by the start of the next document. Texts are
    fingerprinted where they are read and travel to their neighbours compressed.
    """
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = docs.withColumn("n_chars", F.length("text").cast("long"))
    read = lambda rows: edit_fingerprint.fingerprints(rows, {"text": "fingerprint"}, packed={"text": "packed"})
    both = edit_fingerprint.with_next(sized, "doc_id", ["packed", "fingerprint"], prepare=read)
    prints = cut_lineage(both.mapInArrow(
        fingerprint_edits,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    ))
    return prints.join(edit_fingerprint.near_duplicates(prints), "doc_id", "left")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.find_personal_data(table(spark, folder, "documents"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    name = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda spans: F.array_join(F.transform(spans, name), ",")
    ranked = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], F.when(rank(s) > 0, rank(s)).otherwise(9), s["end"], s["kind"]))
    every = F.sort_array(ranked(F.concat("known", "discovered")))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(every).alias("spans"))


def link_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return shingle_join.link_texts(table(spark, folder, "documents"), shingle_join.Similarity(width=4, percent=85))


def fill_in_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text rebuilt from it."""
    arranged = fill_middle.restore(fill_middle.fill_in_middle(table(spark, folder, "documents").select("doc_id", "text")))
    return arranged.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )
