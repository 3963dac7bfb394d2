"""The play data contract.

Every rule is a named boolean column that is true when a row breaks it. A
row is valid when it breaks none. All rules are evaluated in one pass:

* the violation report is a single aggregate with one ``count_if`` per rule;
* quarantine mode tags each row with the sorted names of the rules it breaks
  and splits valid from rejected rows on that tag;
* strict mode, the all-or-nothing gate, runs the report first and raises
  with it before anything downstream reads the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas

# The shape rule on play times: four-digit year, two-digit month and day, a T, and a final Z.
PLAYED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}T.*Z$"


def rules() -> dict[str, Column]:
    """Rule name to the condition under which a row breaks it."""
    played_at = F.col("played_at")
    duration = F.col("duration_ms")
    return {
        "played_at_null": played_at.isNull(),
        "played_at_pattern": played_at.isNotNull() & ~played_at.rlike(PLAYED_AT_PATTERN),
        "played_at_unparsed": played_at.isNotNull() & F.col("played_ts").isNull(),
        "track_id_null": F.col("track_id").isNull(),
        "track_name_null": F.col("track_name").isNull(),
        "artist_name_null": F.col("artist_name").isNull(),
        "duration_null": duration.isNull(),
        "duration_not_positive": duration.isNotNull() & (duration <= 0),
    }


# The rule names, in report order.
RULE_NAMES = [
    "played_at_null",
    "played_at_pattern",
    "played_at_unparsed",
    "track_id_null",
    "track_name_null",
    "artist_name_null",
    "duration_null",
    "duration_not_positive",
]


class ContractViolation(ValueError):
    """Raised by the strict gate; ``report`` maps each broken rule to its count."""

    def __init__(self, report: dict[str, int]):
        self.report = report
        broken = ", ".join(f"{name}={count}" for name, count in report.items() if count)
        super().__init__(f"play batch rejected by the contract: {broken}")


def check_schema(spark: SparkSession, batch_schema: T.StructType) -> DataFrame:
    """One row per contract column: is it present, and does it have the logical type."""
    fields = {f.name: f.dataType.simpleString() for f in batch_schema.fields}
    rows = [
        (name, expected, name in fields, fields.get(name) == expected)
        for name, expected in schemas.CONTRACT_COLUMNS
    ]
    return spark.createDataFrame(
        rows, "column_name string, expected_type string, present boolean, type_ok boolean"
    )


def with_reasons(batch: DataFrame) -> DataFrame:
    """The batch plus ``reasons``: the names of the rules each row breaks, sorted."""
    tags = [F.when(cond, F.lit(name)) for name, cond in rules().items()]
    reasons = F.array_sort(F.filter(F.array(*tags), lambda x: x.isNotNull()))
    return batch.withColumn("reasons", reasons)


def valid_plays(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size("reasons") == 0).drop("reasons")


def rejected_plays(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.size("reasons") > 0)


def violation_counts(batch: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row with one count column per rule (all rules, or only ``names``)."""
    names = names or RULE_NAMES
    conds = rules()
    return batch.agg(*[F.count_if(conds[name]).alias(name) for name in names])


def violation_report(batch: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``rule, violations`` for every rule (or only ``names``), zero included."""
    names = names or RULE_NAMES
    counts = violation_counts(batch, names)
    pairs = ", ".join(f"'{name}', `{name}`" for name in names)
    return counts.select(F.expr(f"stack({len(names)}, {pairs}) as (rule, violations)"))


def page_violations(tagged: DataFrame) -> DataFrame:
    """``page_id, rule, violations`` for every rule that a page's plays break."""
    broken = rejected_plays(tagged).select("page_id", F.explode("reasons").alias("rule"))
    return broken.groupBy("page_id", "rule").agg(F.count(F.lit(1)).alias("violations"))


def enforce_strict(batch: DataFrame) -> DataFrame:
    """Return ``batch`` unchanged when every row passes; otherwise raise ``ContractViolation``."""
    counts = violation_counts(batch).first().asDict()
    if any(counts.values()):
        raise ContractViolation(counts)
    return batch


def validate_pages(page_status: DataFrame, batch: DataFrame) -> DataFrame:
    """Each page as its own batch: plays, plays breaking a rule, and whether the page passes."""
    tagged = with_reasons(batch)
    per_page = tagged.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("plays"), F.count_if(F.size("reasons") > 0).alias("bad_plays")
    )
    joined = page_status.select("page_id", "status").join(per_page, "page_id", "left")
    plays = F.coalesce("plays", F.lit(0)).cast("long")
    bad = F.coalesce("bad_plays", F.lit(0)).cast("long")
    return joined.select(
        "page_id",
        plays.alias("plays"),
        bad.alias("bad_plays"),
        (F.col("status").isin("ok", "no_items") & (bad == 0)).alias("passed"),
    )


def preview(valid: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` valid plays by listener, play time text, page and position."""
    order = ["listener_id", "played_at", "page_id", "item_pos"]
    first = valid.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order))
    return first.select(
        rank.cast("int").alias("rank"),
        "listener_id",
        "played_at",
        "track_id",
        "track_name",
        "artist_name",
        "duration_ms",
    )

