"""Loads as a schedule runs them: one after another, each followed by the stats document.

A load takes the pages fetched since the one before. Its document comes from the
counts per day and track that every load keeps up to date, so it costs as much after
years of loads as after the first. Documents are kept, one for each load.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import charts
from encore.plans.load import load_rows, tagged_rows
from encore.session import use_utc
from encore.sources.tables import Warehouse

DOCUMENTS = "published_documents"
DOCUMENTS_SCHEMA = T.StructType([T.StructField("run_at", T.TimestampType()), *schemas.STATS_DOCUMENT.fields])
EVERY_HOURS = 12


def by_load(pages: DataFrame, folder: str, every_hours: int = EVERY_HOURS) -> DataFrame:
    """The pages' tagged rows, written once, those of one load (``run_at``) together."""
    rows = tagged_rows(pages).withColumn("run_at", F.unix_seconds(F.window("fetched_at", f"{every_hours} hours").end))
    rows.write.partitionBy("run_at").parquet(folder)
    return pages.sparkSession.read.schema(rows.schema).parquet(folder)


def run_schedule(
    pages: DataFrame, documents: DataFrame, warehouse: Warehouse, every_hours: int = EVERY_HOURS, days: int = 7, k: int = 5
) -> DataFrame:
    """Run every load that ``pages`` call for, in order, and return the document published after each.

    A load runs at the end of each stretch of ``every_hours`` in which a page was
    fetched. Started again after a stop, the schedule goes on with the first load
    that has no document; a load that was done but not yet published adds nothing
    the second time.
    """
    spark = warehouse.spark
    use_utc(spark)
    batches = by_load(pages, f"{warehouse.root}/_schedule-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}", every_hours)
    for (second,) in batches.select("run_at").distinct().orderBy("run_at").collect():
        name = f"at-{second}-"
        if warehouse.committed_run(DOCUMENTS, name):
            continue
        load_rows(batches.where(F.col("run_at") == second), documents, warehouse)
        run_at = datetime.fromtimestamp(second, timezone.utc)
        document = charts.publish_from_counts(warehouse.track_counts(), warehouse.facts(), warehouse.tracks(), run_at, days, k)
        warehouse.append(DOCUMENTS, document.select(F.lit(run_at).alias("run_at"), "*").coalesce(1), DOCUMENTS_SCHEMA, name)
    return warehouse.table(DOCUMENTS, DOCUMENTS_SCHEMA)
