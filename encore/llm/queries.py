"""Each operator applied to its whole table in a data folder, with production settings.

Long results (texts, spans, token ids) are returned as digests, so that two
runs can be compared without moving the corpus.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import auditing, bpe, infilling, lines, packing, privacy, quality, toxicity, warc
from encore.llm.fingerprints import edit_sensitivity
from encore.llm.jaccard import similar_documents
from encore.llm.mixing import mix
from encore.llm.passages import remove_repeated_passages
from encore.llm.tables import documents, written
from encore.session import new_work_dir


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_definition() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = tokenizer_definition()
    return bpe.decode(bpe.encode(documents(spark, folder), definition), definition).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.9 or more over three-word shingles."""
    return similar_documents(documents(spark, folder), length=3, percent=90)


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how near it stays to its half-replaced text and to the next document."""
    return edit_sensitivity(documents(spark, folder)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Posterior quality of every document; a source is a site and its languages are sections."""
    docs = documents(spark, folder)
    return quality.assess(docs, quality.fit(docs, labels(spark, folder)), F.col("source"), F.col("lang"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of one fifth of them (``held_out``)."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, folder)
    model = toxicity.fit(docs, labels(spark, folder).where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document so that sources come near their target weights."""
    return mix(documents(spark, folder), F.array("source"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives that it was written to."""
    archives = f"{new_work_dir(spark, 'archives')}/warc"
    archives = archives if "://" in archives else f"file://{archives}"
    index = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    return warc.read_records(index, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules of every document, and whether it is kept."""
    docs = documents(spark, folder)
    return lines.judge(docs, lines.fit(docs, labels(spark, folder)))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    counts = (privacy.counted(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS)
    return privacy.personal_spans(documents(spark, folder)).select(
        "doc_id", *counts, F.sha2(privacy.listed(F.col("base")), 256).alias("base_sha256"), privacy.listed(F.col("spans")).alias("spans"))


def fill_in_the_middle(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged to train on filling in gaps, and digests of the new and the restored text."""
    return infilling.digests(infilling.rearrange(written(infilling.store(documents(spark, folder)), "frames")))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove of every source, step by step in each of their orders."""
    return auditing.interactions(auditing.cells(documents(spark, folder), labels(spark, folder), "source"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document's tokens stands in the training sequences."""
    return packing.pack(documents(spark, folder), tokenizer_definition()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
