"""Listening-history warehouse and reports on Spark.

Landed play pages and track lookups are flattened, checked against a data
contract, loaded without duplicates into a fact and a dimension table, and
published as weekly charts and listening-time totals, in batch or as a
Structured Streaming job.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
