"""What the operators of this package share about their input tables and working folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import new_work_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def identified(docs: DataFrame, *more: str | Column) -> DataFrame:
    """``doc_id`` as a long and ``text``, with nothing else but ``more``.

    Rows without an id are left out, since no result could name them. Other
    columns, whatever their names, never reach an operator's joins.
    """
    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows written once to the shared folder and read back.

    Later steps start from files that every executor can read, so a lost
    executor doesn't make Spark repeat the work before this point.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
