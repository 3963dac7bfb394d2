"""Choosing one row per key with a hash aggregate instead of a sort.

``min(struct(...))`` picks the least row field by field and runs as a partial
(map-side) aggregate, so duplicates collapse before the shuffle. Struct order
puts nulls first; ``nulls_last_key`` puts an is-null flag before each field to
order nulls last instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*names: str) -> list[Column]:
    out: list[Column] = []
    for name in names:
        out.append(F.col(name).isNull().alias(f"_{name}_null"))
        out.append(F.col(name).alias(f"_{name}_key"))
    return out


def least_row(order: list[str], carry: list[str], nulls_last: bool = False) -> Column:
    """Aggregate giving the least row by ``order``; ``carry`` fields ride along."""
    key = nulls_last_key(*order) if nulls_last else [F.col(c).alias(f"_{c}_key") for c in order]
    return F.min(F.struct(*key, *[F.col(c) for c in carry]))
