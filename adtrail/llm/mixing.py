"""Mixing sources of documents to target weights, by whole documents.

Every source gets a weight, and the mix is as large as all documents together.  A source can give
each document a few times at most; what it cannot fill is shared among the others by weight.

Budgets are fitted as subset sums.  A document's size is its number of words, so all that matters
about a source is how many documents it has of each size.  A target of several times the source
first takes the whole source that often.  The rest is spread over all sizes in proportion, but for
the last ``FITTED_WORDS`` words: bounded-knapsack dynamic programming finds the documents of the
sizes left over whose sum comes nearest to what is missing.  Which documents of a size are taken
follows from a seeded hash of id and text, so that reruns agree.

A null text has size 0 and is never taken.  A null source is a source of its own, the last in
order.  Repeated rows count as documents of their own.  Columns other than id, text and source are
not read.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.common import stored, table

WEIGHTS = (5, 2, 1)  # of the sources in order, again from the first after the last
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
# The dynamic programme fits about so many words; its table has twice as many sums.
FITTED_WORDS = 1 << 16
# Documents are ranked within slices of about so many, so that one very common size of a very
# large source does not meet in one task.
ROWS_PER_SLICE = 1_000_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (``source``, ``source_size``: one row per source) with ``target``.

    A source gets ``level * weight`` words, or ``most_copies`` times its size if that is less.
    The level that shares out everything is the highest of those that follow from supposing that
    the first few sources, by limit per weight, meet their limits.
    """
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))).cast("int")
    rows = (sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
            .withColumn("most", F.col("source_size") * most_copies))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(before, F.lit(0))) / weight_left
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def nearest_sum(sizes: np.ndarray, counts: np.ndarray, wanted: int, seed: int = 0) -> np.ndarray:
    """How many of each size to take, ``counts`` at most, for a sum as near to ``wanted`` as can be."""
    taken = np.zeros(len(sizes), np.int64)
    if wanted <= 0:
        return taken
    most = 2 * wanted  # a sum beyond is further off than taking nothing
    reached, items = 1, []  # bit s: some choice of the items so far sums to s
    added_by = np.full(most + 1, -1, np.int64)
    for i in np.random.default_rng(seed).permutation(len(sizes)).tolist():
        size = int(sizes[i])
        left, several = min(int(counts[i]), most // size if size else 0), 1
        while left and not reached >> wanted & 1:
            several = min(several, left)
            new = reached << size * several & ((1 << most + 1) - 1) & ~reached
            bits = np.frombuffer(new.to_bytes(most // 8 + 1, "little"), np.uint8)
            added_by[np.flatnonzero(np.unpackbits(bits, bitorder="little"))] = len(items)
            items.append((i, several))
            reached |= new
            left, several = left - several, 2 * several
    sums = np.flatnonzero(added_by >= 0)
    at = int(min([0, *sums.tolist()], key=lambda s: (abs(s - wanted), s)))
    while at:  # each item was added to a sum that earlier items reach
        i, several = items[added_by[at]]
        taken[i] += several
        at -= int(sizes[i]) * several
    return taken


def choose_sizes(sizes: np.ndarray, counts: np.ndarray, wanted: int,
                 fitted: int = FITTED_WORDS) -> np.ndarray:
    """How many documents of each size to take for about ``wanted`` words in all: in proportion
    to their number, but for the last ``fitted`` words, which make the sum fit."""
    taken, words = np.zeros(len(sizes), np.int64), 0
    total = sum(int(s) * int(n) for s, n in zip(sizes, counts))
    spread, passed = max(0, wanted - fitted), 0
    for i in np.argsort(-sizes, kind="stable").tolist() if spread else []:
        size, count = int(sizes[i]), int(counts[i])
        passed += size * count
        # What larger documents leave over goes on to smaller ones.
        taken[i] = min(count, (spread * passed // total - words) // size) if size else 0
        words += size * int(taken[i])
    return taken + nearest_sum(sizes, counts - taken, wanted - words)


def size_quotas(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """``(of_source, of_size, source_size, target, copies, chosen)`` from ``counts`` (``source``,
    ``size``, ``n``): every document is taken ``copies`` times, ``chosen`` of them once more."""
    schema = ("of_source string, of_size long, source_size long, target double, copies long, "
              "chosen long")
    goal = targets.select(F.col("source").alias("of_source"), "source_size", "target")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        source_size, target = int(rows["source_size"].iat[0]), float(rows["target"].iat[0])
        copies = int(target // source_size) if source_size else 0
        rows = rows.sort_values("of_size", ignore_index=True)
        chosen = choose_sizes(rows["of_size"].to_numpy(), rows["n"].to_numpy(),
                              round(target) - copies * source_size)
        return rows.drop(columns="n").assign(copies=copies, chosen=chosen)

    # A source's group has a row for each size, which is far less than its documents.
    return (counts.join(goal, F.col("source").eqNullSafe(F.col("of_source")))
            .select("of_source", F.col("size").alias("of_size"), "source_size", "target", "n")
            .groupBy("of_source").applyInPandas(fit, schema))


def mix(documents: DataFrame, weights: tuple = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` (of its source) and ``taken`` (the words
    that the mix takes of it, repeats counted) of each document."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    size.alias("size"), F.xxhash64("doc_id", "text").alias("draw")),
                   "document-sizes")
    slices = sized.count() // ROWS_PER_SLICE + 1
    sized = sized.withColumn("slice", F.pmod(F.xxhash64("draw"), F.lit(slices)))

    per_slice = stored(sized.groupBy("source", "size", "slice").agg(F.count("*").alias("n")),
                       "size-counts")
    counts = per_slice.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    quotas = size_quotas(counts, source_targets(sources, weights, most_copies))

    # The slices are taken whole, one after another, until the quota ends within one.
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1)
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
    quotas = (per_slice.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(quotas, same)
              .select("of_source", "of_size", F.col("slice").alias("of_slice"), "source_size", "target",
                      "copies", (F.col("chosen") - F.col("before")).alias("chosen")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id"))
    times = F.col("copies") + (F.col("rank") <= F.col("chosen")).cast("long")
    return (sized.withColumn("rank", rank)
            .join(stored(quotas, "size-quotas"), same & (F.col("slice") == F.col("of_slice")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken")))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, weighted 5, 2, 1 in turn."""
    return mix(table(spark, tables_dir, "documents"))
