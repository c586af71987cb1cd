"""Joins by keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key that more than one row in so many has is broadcast; there can't be more such keys.
HOT_KEYS = 10_000


def join_by_key(rows: DataFrame, keys: DataFrame, on: list[str], met: str) -> DataFrame:
    """``rows`` whose key is in ``keys``, with the columns of ``keys``.

    ``keys`` has one row per key, and in the column ``met`` how many of ``rows``
    have it. Rows with frequent keys stay where they are, and only the others
    are shuffled, so no task receives all rows of a frequent key. Both tables
    are read more than once and should be stored ones. Null keys match nothing.
    """
    often = F.col(met) > rows.count() / HOT_KEYS
    hot = F.broadcast(keys.where(often))
    others = rows.join(hot.select(on), on, "left_anti")
    return others.join(keys.where(~often), on).unionByName(rows.join(hot, on))
