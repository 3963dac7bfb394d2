"""How quality filters interact: what each removes in every order they can be applied in.

Documents that fail the same filters fare alike, so they are counted in cells, one
for each part of the corpus and set of failed filters. A recursive query extends
every order by one more filter, over all sets of failed filters, and says what that
step does with each of them. The cells' counts turn this into numbers of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import identified

FILTERS = "ABCDE"  # bit i of a set of failed filters stands for letter i
LEAST_WORDS = 200  # A
LEAST_DISTINCT = 50  # B: percent of the words
MOST_CAPITALS = 2  # C: percent of the characters
SYMBOLS = "[#$%&*|]"  # D

# Every order's beginnings, with what their last filter does with a document that fails the filters in ``failed``.
STEPS = """
WITH RECURSIVE filters AS (
  SELECT substr(:letters, i + 1, 1) AS letter, shiftleft(1, i) AS bit FROM (SELECT explode(sequence(0, length(:letters) - 1)) AS i)
), steps (failed, prefix, applied, step, bit, kept, removed, redundant) AS (
  SELECT explode(sequence(0, shiftleft(1, length(:letters)) - 1)), '', 0, 0, 0, 1, 0, 0
  UNION ALL
  SELECT s.failed, concat(s.prefix, f.letter), s.applied | f.bit, s.step + 1, f.bit,
         int((s.failed & (s.applied | f.bit)) = 0),
         int((s.failed & s.applied) = 0 AND (s.failed & f.bit) != 0),
         int((s.failed & s.applied) != 0 AND (s.failed & f.bit) != 0)
  FROM steps s JOIN filters f ON (s.applied & f.bit) = 0
)
SELECT * FROM steps WHERE step > 0
"""

# Documents per part and beginning of an order; each beginning is shared by all orders that go on from it.
EFFECTS = """
WITH effects AS (
  SELECT part, prefix, step, bit,
         sum(docs * kept) AS kept, sum(docs * removed) AS removed, sum(docs * redundant) AS redundant,
         sum(if(failed = bit, docs, 0)) AS unique_fails,
         sum(good * removed) AS good_lost, sum(toxic * removed) AS toxic_lost
  FROM {cells} JOIN {steps} USING (failed) GROUP BY part, prefix, step, bit
), shared AS (
  SELECT *, sum(removed * factorial(length(:letters) - step)) OVER (PARTITION BY part, bit) AS shapley FROM effects
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
FROM shared JOIN (SELECT DISTINCT prefix AS filter_order FROM {steps} WHERE step = length(:letters)) ON prefix = left(filter_order, step)
"""


def failed_alone(text: Column) -> Column:
    """The filters A to D that a text fails by itself, as bits."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]++", ""))
    failed = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals > MOST_CAPITALS * F.length(text),
        text.rlike(SYMBOLS),
    ]
    return sum((f.cast("int") * (1 << i) for i, f in enumerate(failed)), F.lit(0))


def cells(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents per value of the column ``part`` and set of ``failed`` filters: ``docs``, ``good`` and ``toxic`` ones.

    Filter E fails a text that a document with a smaller id has too. Equal texts
    fail the same other filters, so they are counted together first, wherever
    they stand, and no text that many share gathers its documents in one task.
    A null text is empty and a null part is the empty string. Rows that repeat an
    id count each for itself; rows without an id are left out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = identified(docs, F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")).select(
        "doc_id", "part", F.unhex(F.sha2(text, 256)).alias("digest"), failed_alone(text).alias("failed"))
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    kinds = ["part", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    alike = rows.join(known, "doc_id", "left").groupBy("digest", "failed", *kinds).agg(F.count("*").alias("n"), F.min("doc_id").alias("least"))
    own = F.struct("least", "part", "good", "toxic")
    alike = alike.withColumn("original", (own == F.min(own).over(Window.partitionBy("digest"))).cast("long"))
    split = F.array(F.struct("failed", F.col("original").alias("n")),
                    F.struct((F.col("failed") + (1 << FILTERS.index("E"))).alias("failed"), (F.col("n") - F.col("original")).alias("n")))
    return alike.select("part", "good", "toxic", F.explode(split).alias("cell")).where("cell.n > 0").groupBy("part", "cell.failed").agg(
        F.sum("cell.n").alias("docs"), F.sum(F.col("cell.n") * F.col("good")).alias("good"), F.sum(F.col("cell.n") * F.col("toxic")).alias("toxic"))


def interactions(counted: DataFrame, letters: str = FILTERS) -> DataFrame:
    """What each step of every order of filters does, from the counts of ``cells``.

    Per ``part``, ``filter_order`` and ``step``: documents ``kept`` so far,
    ``removed`` here, ``redundant`` (removed earlier, but failing here too),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost``
    among those removed, and ``shapley``, what the filter removes in all orders together.
    """
    spark = counted.sparkSession
    steps = spark.sql(STEPS, {"letters": letters})
    return spark.sql(EFFECTS, {"letters": letters}, cells=counted, steps=steps)
