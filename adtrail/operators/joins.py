"""Joining the log to lookup tables.

A lookup table is broadcast to every task only when it is known to be small, by Spark's own
check: the planner broadcasts a side whose size estimate (an upper bound taken from file
statistics) is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution re-checks
the real size of a shuffled side at run time.  Beyond the bound the join stays a shuffle join, in
which adaptive execution splits a skewed key if both sides come straight from a shuffle.

Where one side is an aggregate by the key, adaptive execution cannot split it.  ``spread_join``
keeps the rows of hot keys where they are and broadcasts the few values that belong to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is hot if it is on so many rows, and on more than one in HOT_SHARE of them.  There are fewer
# than HOT_SHARE such keys, so they fit in a broadcast.
HOT_ROWS = 1_000_000
HOT_SHARE = 2_000


def lookup_join(fact: DataFrame, lookup: DataFrame, on: str | list[str] | Column,
                how: str = "left") -> DataFrame:
    """Join ``fact`` to ``lookup``, which is broadcast only if Spark finds it small."""
    return fact.join(lookup, on, how)


def spread_join(rows: DataFrame, values: DataFrame, key: str, counts: DataFrame,
                total: int) -> DataFrame:
    """``rows`` joined to ``values`` (one row per ``key``), without bringing the rows of a hot key
    together: these are joined in place, all others by Spark's own choice.

    ``counts`` says how often each ``key`` occurs (``n``) among the ``total`` rows.
    """
    if total <= HOT_ROWS:  # no key can be hot
        return rows.join(values, key)
    hot = F.broadcast(counts.filter((F.col("n") > HOT_ROWS) & (F.col("n") * HOT_SHARE > total)).select(key))
    known = F.broadcast(values.join(hot, key, "left_semi"))
    return rows.join(known, key).unionByName(rows.join(hot, key, "left_anti").join(values, key))
