"""Merge the small runs that many loads left behind.

The merged run takes the place of the small ones in one step: a reader sees either
those or the new one. A merge that stops before has changed nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.sources import fs
from encore.sources.tables import FACTS, LOAD, TRACKS, Warehouse

SMALL = 1 << 30  # bytes; a merged run beyond that is left alone from then on


def merge_runs(warehouse: Warehouse, small: int = SMALL) -> dict[str, list[str]]:
    """Merge the loads' runs of fewer than ``small`` bytes, per table; returns the runs replaced.

    Dates stay apart, and each gets as few files as their size allows. Loads may
    go on meanwhile: if one comes first, the merge takes its place after it. The
    replaced runs are no longer read but still there, for readers that began
    before: see ``remove_replaced``.
    """
    replaced = {}
    for name, schema in ((TRACKS, schemas.TRACKS), (FACTS, schemas.FACTS)):
        folder = f"{warehouse.root}/{name}"
        old = {r for r in warehouse.claim().runs.get(name, ()) if fs.size(warehouse.spark, f"{folder}/{r}") < small}
        if len(old) > 1:
            run = _merged(warehouse, name, schema, old)
            while old <= set((claim := warehouse.claim()).runs[name]):
                if warehouse.show(claim, {name: run}, {name: old}):
                    replaced[name] = sorted(old)
                    break
            else:  # another merge took some of them
                warehouse.withdraw({name: run})
    return replaced


def _merged(warehouse: Warehouse, name: str, schema: T.StructType, runs: set[str]) -> str:
    parts = Warehouse.PARTITIONS.get(name, [])
    rows = warehouse.read_runs(name, schema, [f"{warehouse.root}/{name}/{r}" for r in sorted(runs)])
    # Spark then sizes the tasks: small dates share one, large dates are split.
    return warehouse.append_for_load(name, rows.hint("rebalance", *map(F.col, parts)), schema, uuid.uuid4().hex)[0]


def remove_replaced(warehouse: Warehouse, replaced: dict[str, list[str]]) -> None:
    """Remove runs that a merge replaced, if this ``Warehouse`` object wrote them itself.

    Other runs are for whoever made them to remove, once no reader needs them.
    """
    for name, runs in replaced.items():
        for run in runs:
            if run.startswith(LOAD) and run in warehouse.written:
                warehouse.withdraw({name: run})
