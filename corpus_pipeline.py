"""Prepare a corpus for training: from raw documents to the tokens of a clean, balanced mix.

Each stage takes the session, the documents that its predecessor left and the
data folder, and returns what goes on; all but the last keep the documents'
columns. ``run`` writes every stage's result to the shared folder before the next
one starts. Stages that join decisions to documents number the rows themselves, so
rows without an id or with one that others have are documents like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import bpe, privacy, toxicity
from encore.llm.jaccard import similar_documents
from encore.llm.mixing import mixed
from encore.llm.queries import labels, tokenizer_definition
from encore.llm.tables import documents, written


def _numbered(docs: DataFrame) -> DataFrame:
    """Each document's columns as ``row``, beside a ``number`` of its own; names can't clash."""
    return written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "pipeline")


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("number").alias("doc_id"), "row.text")


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels(spark, folder)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies; one without an id only if none has one."""
    rows = _numbered(docs)
    groups = similar_documents(_texts(rows)).select(F.col("doc_id").alias("number"), "component_id")
    first = F.min(F.struct(F.isnull("row.doc_id").alias("unnamed"), "row.doc_id", "number"))
    kept = rows.select("number", F.struct("row.doc_id").alias("row")).join(groups, "number").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select("row.*")


def sanitise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that give it away, by their kind."""
    rows = _numbered(docs)
    found = privacy.personal_spans(_texts(rows)).where(F.size("spans") > 0).select(F.col("doc_id").alias("number"), "spans")
    text = privacy.sanitised(F.col("row.text"), F.col("spans"))
    changed = F.col("row").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return rows.join(found, "number", "left").select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their target weights: a document comes as often as the mix takes it."""
    return mixed(docs, F.array("source"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return bpe.encode(docs, tokenizer_definition())


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", sanitise),
    ("source mix", balance_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder; returns the tokens of the training corpus."""
    docs = documents(spark, folder)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "pipeline")
    return docs
