"""Document quality from its own text and from the company it keeps.

A classifier gives each document a first probability. Sites and the sections in
them gather the probabilities of their documents; a section's rate is shrunk
towards its site's, and that towards the corpus's, the more so the fewer
documents there are (hierarchical empirical Bayes). A document's posterior joins
its own evidence with its section's rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.lines import measures
from encore.llm.models import fit_logistic, labelled_sample, sigmoid
from encore.llm.tables import written
from encore.llm.words import slices

SAMPLE = 4000  # labelled documents of either quality that the classifier is fitted on
SALTS = 64  # parts that the documents of one section are spread over when its rate comes back to them


def _features(texts: pa.Array) -> np.ndarray:
    counts, text, n_words, lines = measures(texts)
    words = np.maximum(counts["n_words"], 1)
    means = np.column_stack([np.bincount(text, n_words * lines[:, i], len(texts)) / words for i in range(2, lines.shape[1])])
    return np.column_stack([
        means, np.log1p(counts["n_words"]) / 5, np.minimum(counts["n_symbols"] / words, 3), counts["n_repeat_words"] / words,
        counts["n_repeat_words"] > 0.3 * words, counts["n_symbols"] > 0.3 * words, np.minimum(counts["word_chars"] / words, 20) / 5])


def fit(docs: DataFrame, labels: DataFrame, each: int = SAMPLE) -> list[float]:
    """Weights of the text classifier from ``labels`` (``doc_id``, ``quality``), at most ``each`` documents of either quality."""
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(_features(batch.column("text"))), pa.list_(pa.float64()))], ["label", "x"])

    sample = labelled_sample(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), labels, "quality", each)
    rows = sample.select("label", "text").mapInArrow(features, "label int, x array<double>").toArrow()
    width = _features(pa.array([""])).shape[1]
    if not rows.num_rows:
        return [0.0] * (width + 1)
    return fit_logistic(np.array(rows.column("x").to_pylist()).reshape(-1, width), rows.column("label").to_numpy()).tolist()


def _strength(groups: DataFrame, rate: str, prior: str | float) -> float:
    """How many documents a prior is worth, from how much the groups' rates differ beyond chance."""
    prior = F.col(prior) if isinstance(prior, str) else F.lit(prior)
    r = groups.where("n > 1").agg(
        F.sum(F.col("n") * (F.col(rate) - prior) ** 2).alias("between"), F.sum(prior * (1 - prior)).alias("chance"),
        F.sum("n").alias("n"), F.sum(F.col("n") * prior * (1 - prior)).alias("room")).first()
    if not r["n"] or r["between"] <= r["chance"]:
        return 1000.0
    return float(min(max((r["room"] - (r["between"] - r["chance"])) / (r["between"] - r["chance"]), 1.0), 1000.0))


def assess(docs: DataFrame, weights: list[float], site: Column, section: Column) -> DataFrame:
    """Per document ``text_score``, ``section_rate``, the posterior ``score`` of good quality, and ``kept``.

    ``site`` and ``section`` name what a document belongs to; null is a name like
    any other. Null and empty texts are judged as texts without words. A document
    alone in its section gets the site's rate. Every row gives one row; rows
    without an id are left out.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = np.array(weights)
        for batch in slices(batches):
            p = np.clip(sigmoid(_features(batch.column("text")) @ w[:-1] + w[-1]), 1e-4, 1 - 1e-4)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "site", "section")), pa.array(p)], ["doc_id", "site", "section", "p"])

    named = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.to_json(F.struct(site.alias("s"))).alias("site"), F.to_json(F.struct(section.alias("s"))).alias("section"), F.col("text").cast("string").alias("text"))
    rows = written(named.mapInArrow(scores, "doc_id long, site string, section string, p double"), "quality")
    sections = rows.groupBy("site", "section").agg(F.count("*").alias("n"), F.sum("p").alias("sum"))
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).withColumn("rate", F.col("sum") / F.col("n"))
    total = sites.agg(F.sum("sum") / F.sum("n")).first()[0] or 0.5
    a = _strength(sites, "rate", total)
    sites = sites.select("site", ((F.col("sum") + a * total) / (F.col("n") + a)).alias("site_rate"))
    sections = sections.join(sites, "site").withColumn("rate", F.col("sum") / F.col("n"))
    b = _strength(sections, "rate", "site_rate")
    sections = sections.select("site", "section", "n", "sum", "site_rate", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))

    def logit(p: Column) -> Column:
        return F.log(p / (1 - p))

    # The rate without the document itself, so that its own evidence counts once.
    rate = (F.col("sum") - F.col("p") + b * F.col("site_rate")) / (F.col("n") - 1 + b)
    score = 1 / (1 + F.exp(-(logit(F.col("p")) + logit(F.col("section_rate")) - logit(F.lit(float(total))))))
    return (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(sections, ["site", "section", "salt"])
        .withColumn("section_rate", F.least(F.greatest(rate, F.lit(1e-4)), F.lit(1 - 1e-4))).withColumn("score", score)
        .select("doc_id", F.col("p").alias("text_score"), "section_rate", "score", (F.col("score") >= 0.5).alias("kept"))
    )
