"""Loads and merges that overlap: each shows all it wrote at once, and only if nothing else was shown since it began.

A load writes its run folders first; nobody reads them yet. Then it creates the next
numbered file, which lists every table's runs from now on. Only one can create that
file. Whoever comes second has worked from old tables and must start over.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from encore.sources import fs

FOLDER = "_claims"


@dataclass
class Claim:
    """The newest numbered file: per table the names of its runs."""

    number: int = -1
    runs: dict[str, list[str]] = field(default_factory=dict)


def latest(spark: SparkSession, root: str) -> Claim:
    names = [n for n in fs.names(spark, f"{root}/{FOLDER}") if n.isdigit()]
    if not names:
        return Claim()
    return Claim(int(max(names)), json.loads(fs.read_text(spark, f"{root}/{FOLDER}/{max(names)}")))


def publish(spark: SparkSession, root: str, after: Claim, runs: dict[str, list[str]]) -> bool:
    """Make ``runs`` the tables' runs; False if another claim came after ``after``."""
    path = f"{root}/{FOLDER}/{after.number + 1:012d}"
    draft = f"{root}/{FOLDER}/.{uuid.uuid4().hex}"
    fs.write_text(spark, draft, json.dumps(runs))
    try:
        return fs.move_if_free(spark, draft, path)
    finally:
        fs.remove(spark, draft)
