"""Approximate nearest neighbours by cosine, with an adaptive scan of dimensions.

Vectors are scaled to length one, turned by a random rotation and dealt to lists around centres
fitted on a bounded sample.  A query scans its nearest lists in blocks of columns: after a
rotation, the distance over the first columns says how far the whole distance can be, and a
hypothesis test drops most candidates after a few columns.  What is left is measured exactly on
the original vectors, in double precision.

Null vectors, zero vectors and vectors with null or non-finite components take no part, nor do
vectors whose dimension is not the table's commonest.  Equal scores rank by smaller id.  Repeated
rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.common import stored, table

SAMPLE = 20_000  # vectors that the centres are fitted on, at most
VECTORS_PER_LIST = 200
MAX_LISTS = 1024
PROBED_SHARE, LEAST_PROBED = 0.7, 16
BLOCK_ROWS = 20_000  # candidates, or queries, that one task compares at a time, about
VALUES_AT_ONCE = 8_000_000  # vector components that all pairs compared at a time have, about
FIRST_COLUMNS = 16
FEW_LEFT = 0.1  # from this share of pairs on, the rest are measured one by one
# How sure the test must be: at 2.1 it drops a true neighbour about once in a thousand.
CONFIDENCE = 2.1


def usable(vector: Column) -> Column:
    values = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x) < float("inf"))), F.lit(False))
    return values & F.exists(vector, lambda x: x != 0)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny values would vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotation(dimension: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(0).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means on unit vectors."""
    centres = sample[np.random.default_rng(0).permutation(len(sample))[:lists]]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def scan(queries: np.ndarray, candidates: np.ndarray, k: int,
         own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The places of queries and of the candidates that may be among their ``k`` nearest, in pairs.

    Both are rotated unit vectors.  ``own`` is the place of each query itself among the candidates,
    or -1.
    """
    dimension, each = candidates.shape[1], np.arange(len(queries))
    partial = np.zeros((len(queries), len(candidates)))
    if own is not None:
        partial[each[own >= 0], own[own >= 0]] = np.inf
    rows = columns = None  # the pairs left, once they are few
    start, limit = 0, np.full(len(queries), np.inf)
    while start < dimension:
        end = min(dimension, max(FIRST_COLUMNS, 2 * start))
        one, other = queries[:, start:end], candidates[:, start:end]
        if rows is None:
            partial += (one ** 2).sum(axis=1)[:, None] + (other ** 2).sum(axis=1) - 2 * (one @ other.T)
        else:
            partial = partial + ((one[rows] - other[columns]) ** 2).sum(axis=1)
        if not start and len(candidates) > k:
            closest = np.argpartition(partial, k - 1, axis=1)[:, :k]
            whole = ((candidates[closest] - queries[:, None]) ** 2).sum(axis=2)
            limit = np.where(np.isinf(np.take_along_axis(partial, closest, 1)), np.inf, whole).max(axis=1)
        share = end / dimension
        bound = limit * (share * (1 + CONFIDENCE / np.sqrt(end)) ** 2 if share < 1 else 1) + 1e-9
        if rows is None:
            keep = (partial <= bound[:, None]) & np.isfinite(partial)
            if end == dimension or keep.mean() < FEW_LEFT:
                rows, columns = np.nonzero(keep)
                partial = partial[rows, columns]
        else:
            keep = partial <= bound[rows]
            rows, columns, partial = rows[keep], columns[keep], partial[keep]
        start = end
    return rows, columns


def best_pairs(asked: np.ndarray, there: np.ndarray, ids: np.ndarray, own: np.ndarray, turn: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of the queries, and the ids and scores of the ``k`` nearest of each."""
    rows, columns = scan(asked @ turn, there @ turn, k, own)
    # Row by row, so that equal vectors have equal scores wherever they stand.
    scores = (asked[rows] * there[columns]).sum(axis=1)
    order = np.lexsort((ids[columns], -scores, rows))
    rows, columns, scores = rows[order], columns[order], scores[order]
    first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[first], ids[columns[first]], scores[first]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding", probed_share: float = PROBED_SHARE) -> DataFrame:
    """The ``k`` nearest found of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
                              usable(F.col("vector")) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(
        F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    dimension, total = sizes[0]
    rows = rows.filter(F.size("vector") == dimension)
    share = F.lit(min(1.0, SAMPLE / total) * 2**31)
    sample = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(2**31)) < share).select(
        "vector").limit(2 * SAMPLE).toPandas()["vector"]
    turn = rotation(dimension)
    lists = int(np.clip(total // VECTORS_PER_LIST, 1, min(MAX_LISTS, max(1, len(sample)))))
    centres = (fit_centres(unit_rows(np.stack(sample)) @ turn, lists) if len(sample)
               else np.eye(1, dimension))

    def to_list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                unit = unit_rows(np.stack(batch["vector"])) @ turn
                yield batch.assign(list=(unit @ centres.T).argmax(axis=1))

    listed = stored(rows.mapInPandas(
        to_list, "vec_id long, vector array<float>, is_query boolean, list int"), "vector-lists")
    # One row per list, at most MAX_LISTS.
    counts = np.zeros(len(centres), np.int64)
    for name, n in listed.groupBy("list").count().collect():
        counts[name] = n
    blocks = -(-counts // BLOCK_ROWS)
    probes = max(LEAST_PROBED, int(np.ceil(probed_share * len(centres))))
    n_queries = listed.filter("is_query").count()
    query_blocks = -(-n_queries // BLOCK_ROWS) or 1

    def to_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(-(unit_rows(np.stack(batch["vector"])) @ turn @ centres.T), axis=1)
            before = np.cumsum(counts[order], axis=1) - counts[order]
            # Past the probed lists, go on until there are enough candidates.
            chosen = (np.arange(len(centres)) < probes) | (before < k + 1)
            row, at = np.nonzero(chosen & (counts[order] > 0))
            yield pd.DataFrame({"vec_id": batch["vec_id"].to_numpy()[row],
                                "vector": batch["vector"].to_numpy()[row],
                                "list": order[row, at]})

    block_count = F.element_at(F.array(*[F.lit(int(max(1, b))) for b in blocks]), F.col("list") + 1)
    query_block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")
    queries = (listed.filter("is_query").select("vec_id", "vector")
               .mapInPandas(to_probes, "vec_id long, vector array<float>, list int")
               .withColumn("query_block", query_block)
               .withColumn("block", F.explode(F.sequence(F.lit(0), block_count - 1))))
    candidates = (listed.select("vec_id", "vector", "list")
                  .withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), block_count).cast("int"))
                  .withColumn("query_block",
                              F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def search(wanted: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(wanted) and len(there):
            there = there.drop_duplicates("vec_id").sort_values("vec_id")
            exact, ids = unit_rows(np.stack(there["vector"])), there["vec_id"].to_numpy()
            at_once = max(1, VALUES_AT_ONCE // dimension // max(len(ids), 10 * k))
            for start in range(0, len(wanted), at_once):
                part = wanted.iloc[start:start + at_once]
                names = part["vec_id"].to_numpy()
                at = np.searchsorted(ids, names).clip(max=len(ids) - 1)
                rows, near, scores = best_pairs(unit_rows(np.stack(part["vector"])), exact, ids,
                                                np.where(ids[at] == names, at, -1), turn, k)
                found.append(pd.DataFrame({"query_id": names[rows], "vec_id": near, "score": scores}))
        return pd.concat(found[1:] or found)

    keys = ["list", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, result)
    # A repeated query finds its neighbours more than once.
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of every vector whose id is divisible by 50, among all others."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
