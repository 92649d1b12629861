"""Key-based table mutations expressed as joins and unions.

Both return the new content of the target; publishing it atomically is the
job of :func:`lakecart.sources.lake.publish_version`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.functions.dedup import first_per_key


def upsert_by_key(target: DataFrame, staging: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete target rows whose key appears in staging, then add all staging rows.

    NULL keys never match (an equi-join), so target rows with a NULL key stay;
    staging is not deduplicated, so repeated staging rows all land.
    """
    staged_keys = staging.select(*keys).distinct()
    survivors = target.join(staged_keys, list(keys), "left_anti")
    return survivors.unionByName(staging.select(*target.columns))


def insert_ignore(target: DataFrame, rows: DataFrame, keys: Sequence[str],
                  pick: Sequence[Column] | None = None) -> DataFrame:
    """Idempotent append: add one row per key not yet in the target.

    Existing keys win; among new rows sharing a key, the least by ``pick``
    (default: the remaining columns) is taken.  Rerunning with the same rows
    adds nothing.
    """
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    fresh = rows.where(has_key).join(target.select(*keys), list(keys), "left_anti")
    one_each = first_per_key(fresh, list(keys), list(pick or []))
    return target.unionByName(one_each.select(*target.columns))
