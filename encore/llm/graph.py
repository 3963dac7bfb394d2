"""Connected components of a graph kept in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.tables import written


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it is connected with, from edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node passes its least
    neighbour on to its larger ones, then to its smaller ones. Each step joins
    and groups the edges in Spark; a round's edges are written before the next.
    Nodes that are only linked with themselves, or with nulls, have no row.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    pairs, before = written(pairs, "components"), None
    while (now := pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()) != before:
        before = now
        both = pairs.union(pairs.select("b", "a"))
        large = both.join(both.groupBy("a").agg(F.min("b").alias("least")), "a").where("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b"))
        # A node has few smaller neighbours now: the least ones of its neighbours.
        small = large.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        edge = F.when(F.col("b") == F.col("least"), F.struct("a", "b")).otherwise(F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
        pairs = written(
            small.select(F.explode(F.array(edge, F.struct("a", F.col("least").alias("b")))).alias("e")).select("e.a", "e.b").distinct(),
            "components")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
