"""Joining near-duplicate texts by the Jaccard likeness of their word shingles.

The join follows the pigeonhole principle.  Texts of like size cut the universe of shingles into
the same segments.  Linked texts can differ in so few shingles that many segments must be equal
in both, or in short texts equal but for one shingle, so there each segment is also indexed less each
of its shingles.  There are far more segments than that needs, and what a text can spare is allocated
by cost: it indexes only its rarest segments, and drops empty ones and parts of common passages.  Both
texts drop in the same order, so enough of their equal segments are left, and texts that only share a
passage hardly meet.  What shares enough segments is compared by the whole sets.

The order comes from counts of the shingles of all texts.  It decides how much work there is, never
which links are found, so counting is lossy: shingles that are rare where they are read count as unseen.

Texts with equal sets form one class, and classes are compared instead of texts.  Classes that may be
linked are brought together in groups, and within a group every two are compared.  That is done on whole
blocks of classes, which return how many links each class has and what these connect it to.  So no row is
made for a pair, however large a group of near copies is, and every link is found and counted.

A null text, or one without words, has an empty set and is linked with nothing; a text with
fewer words than a shingle counts as one shingle.  Shingles and classes are told apart by 64-bit
hashes.  A null id is left out of the classes but kept in the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.common import small_side, stored, table
from adtrail.operators.identity import connected_components
from adtrail.operators.joins import spread_join

WORDS = 5
# Linked texts share at least SHARED of every OF shingles that either has.
SHARED, OF = 80, 100

# Signatures end in the number of their band: a power of two.
BANDS = 128
# The most common shingles, as many as fit in a broadcast of about 8 MB, order the segments.
COMMON = 500_000
# How many shingles are counted at a time.
COUNTED = 1 << 21
# The rarity of shingles that are not among the common ones.
UNSEEN = 1 << 20

# Segments that more rows have are not paired up.
FEW = 32
# Classes and shingles in a block, about: two blocks are compared at a time.
BLOCK_CLASSES, BLOCK_SHINGLES = 500, 500_000

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number spread over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


@lru_cache(maxsize=1)
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0x5851F42D4C957F2D
    return tuple(np.cumprod(np.full(length, p, np.uint64)) for p in (base, pow(base, -1, 1 << 64)))


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word of ``text``, letters A to Z in lower case."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower() + b" ", np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    starts = starts[:len(ends)]
    up, down = powers(1 << max(16, len(data).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * up[:len(data)])])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """The distinct shingles of ``text`` as sorted 64-bit hashes."""
    hashes = word_hashes(text) if text else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    count = min(words, len(hashes))
    found = np.full(len(hashes) - count + 1, count, np.uint64)
    for i in range(count):
        found = found * ODD + hashes[i:i + len(found)]
    return np.unique(mixed(found))


class Band(NamedTuple):
    """Set sizes from ``first`` to ``last`` and how their texts, and larger ones that these can be
    linked with, are cut into segments."""

    first: int
    last: int
    apart: int  # how many shingles two linked sets can differ by, if the smaller is in the band
    segments: int
    one_less: bool  # whether segments are also indexed less one shingle
    shared: int  # how many signatures two linked, unequal sets still share


def most_apart(one: int, other: int) -> int:
    """How many shingles linked sets of these sizes can differ by."""
    return (one + other) * (OF - SHARED) // (OF + SHARED)


@lru_cache(maxsize=1)
def size_bands() -> list[Band]:
    """At most ``BANDS`` bands for sets of any size."""
    bands, first = [], 1
    while first < 1 << 40:
        # The larger of two linked sets has at most OF / SHARED times as many, so each is in two bands.
        last = first * OF // SHARED
        apart = most_apart(last, last * OF // SHARED)
        # In short texts, two of all segments differ by one shingle at most.
        plan = (apart // 2 + 2, True, 1) if apart < 3 else (last + 50, False, 1 + apart // 10)
        bands.append(Band(first, last, apart, *plan))
        first = last + 1
    return bands


def rarity(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How rare each shingle is: ``UNSEEN``, or less for one of the ``common`` ones (sorted, with
    the rarity of each)."""
    known, values = common
    if not len(known):
        return np.full(len(shingles), UNSEEN)
    at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
    return np.where(known[at] == shingles, values[at], UNSEEN)


def signatures(shingles: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Hashes of which two linked, unequal sets share at least ``shared`` of one band.  The last bits
    are the band's number."""
    size, found = len(shingles), []
    rare = rarity(shingles, common)
    values = mixed(shingles ^ ODD)
    for number, band in enumerate(size_bands()):
        if band.first > size:
            break
        # Sets of the band itself, and larger ones that a set of the band can be linked with.
        if size * SHARED > band.last * OF or not band.apart:
            continue
        segments = band.segments
        # Segments are ranges of the hashes, so the sorted set is in segment order.
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        sums, weights = np.zeros(segments, np.uint64), np.zeros(segments, np.int64)
        filled = segment[starts].astype(np.int64)
        sums[filled] = np.add.reduceat(values, starts)
        weights[filled] = np.add.reduceat(rare, starts)
        place = np.arange(segments, dtype=np.uint64) + np.uint64(number << 40)
        some = mixed(sums + place * ODD)
        if band.one_less:
            at = segment.astype(np.int64)
            some = np.concatenate([some, mixed(sums[at] - values + place[at] * ODD)])
            weights = np.concatenate([weights, weights[at] - rare])
            some, first = np.unique(some, return_index=True)
            weights = weights[first]
        # Equal segments weigh the same in every text, so all texts drop them in one order.
        order = np.lexsort((some, weights))
        # The other set is at most so large, or else it is the smaller one and in the band.
        other = size * OF // SHARED if size <= band.last else band.last
        dropped = 1 if band.one_less else segments - most_apart(size, other) - band.shared
        found.append(some[order[dropped:]] & ~np.uint64(BANDS - 1) | np.uint64(number))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def class_of(shingles: np.ndarray) -> int:
    """One number for equal sets, as a signed 64-bit integer."""
    total = np.array([np.add.reduce(mixed(shingles + ODD)) + np.uint64(len(shingles))])
    return int(mixed(total).view(np.int64)[0])


def scanned(documents: DataFrame) -> DataFrame:
    """A row for each document with ``doc_id``, ``n_shingles`` and its class, null for an empty set;
    and rows with only a ``shingle`` and the number ``n`` of classes that it was seen in, for those
    seen more than once in a stretch of documents."""

    def counted(sets: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(sets), return_counts=True)
        return pd.DataFrame({"doc_id": pd.array([None] * int((n > 1).sum()), "Int64"),
                             "n_shingles": None, "node": None,
                             "shingle": found[n > 1].view(np.int64), "n": n[n > 1]})

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies are counted once
        held, size = [], 0
        for batch in batches:
            sizes, nodes = [], []
            for text in batch["text"]:
                shingles = shingle_set(text)
                node = class_of(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                nodes.append(node)
                if node is not None and node not in seen:
                    seen.add(node)
                    held.append(shingles)
                    size += len(shingles)
                if size > COUNTED:
                    yield counted(held)
                    held, size = [], 0
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_shingles": sizes,
                                "node": pd.array(nodes, "Int64"), "shingle": None, "n": None})
        if held:
            yield counted(held)

    return documents.select("doc_id", "text").mapInPandas(
        convert, "doc_id long, n_shingles long, node long, shingle long, n long")


def common_shingles(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles of ``counts`` (``shingle``, ``n``), sorted, and the rarity of each: at
    most ``COMMON``, however many there are."""
    level = F.floor(F.log2("n") * 8).cast("int")
    total = stored(counts.groupBy("shingle").agg(F.sum("n").alias("n")).select(
        "shingle", level.alias("level")), "shingle-counts")
    left, least = COMMON, None
    for row in total.groupBy("level").count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = total.filter(F.col("level") >= least).toPandas()
    known = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], (1000 - found["level"].to_numpy(np.int64))[order]


def indexed_segments(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(signature, node, n, first)`` of all signatures that several classes have: how many rows
    have it, and the smallest of its classes."""
    shared_common = documents.sparkSession.sparkContext.broadcast(common)

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()  # copies within a task are indexed once
        for batch in batches:
            for at in range(0, len(batch), 500):
                found, nodes = [], []
                for text in batch["text"].iloc[at:at + 500]:
                    shingles = shingle_set(text)
                    node = class_of(shingles)
                    if len(shingles) and node not in seen:
                        seen.add(node)
                        found.append(signatures(shingles, shared_common.value))
                        nodes.append(node)
                if found:
                    yield pd.DataFrame({"signature": np.concatenate(found).view(np.int64),
                                        "node": np.repeat(nodes, [len(f) for f in found])})

    rows = documents.select("text").mapInPandas(emit, "signature long, node long")
    same = Window.partitionBy("signature")
    return stored(rows.select("signature", "node", F.count("*").over(same).alias("n"),
                              F.min("node").over(same).alias("first"),
                              F.max("node").over(same).alias("last"))
                  .filter("first < last").select("signature", "node", "n", "first").distinct(),
                  "shared-segments")


def band_number() -> Column:
    """The number of the band of the row's signature."""
    return F.col("signature").bitwiseAND(BANDS - 1).cast("int")


def candidates(shared: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of classes that connect all classes that can be linked.

    Classes with a segment that few have are paired, and stay so if they share as many signatures of
    one band as linked sets do.  Those with a segment that many have are all connected to the first.
    """
    few = shared.filter(F.col("n") <= FEW).groupBy("signature").agg(
        F.array_sort(F.collect_list("node")).alias("nodes"))
    # Near copies share many segments, most of them with the same classes, which are paired once.
    groups = few.groupBy("nodes", band_number().alias("band")).agg(F.count("*").alias("n"))
    pairs = (groups.select("nodes", "band", "n", F.posexplode("nodes").alias("at", "a"))
             .select("a", F.explode(F.slice("nodes", F.col("at") + 2, FEW)).alias("b"), "band", "n"))
    needed = F.get(F.array(*[F.lit(b.shared) for b in size_bands()]), F.col("band"))
    enough = pairs.groupBy("a", "b", "band").agg(F.sum("n").alias("n")).filter(F.col("n") >= needed)
    many = shared.filter((F.col("n") > FEW) & (F.col("node") != F.col("first")))
    return enough.select("a", "b").union(many.select("node", "first")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of all ends of ``links``."""
    ends = links.select(F.col("a").alias("id")).union(links.select("b"))
    return connected_components(ends, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def alike(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Whether each set of ``one`` is linked with each of ``other``; none of them is empty."""
    known, at = np.unique(np.concatenate(one + other), return_inverse=True)
    sizes = np.array([len(s) for s in one + other])
    ends = np.cumsum(sizes)
    first = ends[len(one) - 1]
    own, others, starts = at[:first], at[first:], (ends - sizes)[len(one):] - first
    marked, linked = np.zeros(len(known), np.int32), np.zeros((len(one), len(other)), bool)
    for i, size in enumerate(sizes[:len(one)]):
        these = own[ends[i] - size:ends[i]]
        marked[these] = 1
        both = np.add.reduceat(marked[others], starts)
        marked[these] = 0
        linked[i] = OF * both >= SHARED * (size + sizes[len(one):] - both)
    return linked


def connected(linked: np.ndarray, one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest number that links reach from each of ``one`` and of ``other``."""
    most = np.iinfo(np.int64).max
    while True:
        least = np.minimum(one, np.where(linked, other, most).min(axis=1))
        least_other = np.minimum(other, np.where(linked, least[:, None], most).min(axis=0))
        if (least == one).all() and (least_other == other).all():
            return one, other
        one, other = least, least_other


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """``(node, root, n)`` for the classes in ``rows`` that have links there: how many, and a class that
    they connect it to.  Block ``low`` of a group is compared with block ``high``."""
    found = []
    rows = rows.assign(shingles=[shingle_set(t) for t in rows["text"]])
    # A repeated id also brings texts of other classes.
    rows = rows[[class_of(s) == node for s, node in zip(rows["shingles"], rows["node"])]]
    for _, group in rows.drop_duplicates(["group", "node"]).groupby("group"):
        one, other = group[group["block"] == group["low"]], group[group["block"] == group["high"]]
        if one.empty or other.empty:
            continue
        linked = alike(list(one["shingles"]), list(other["shingles"]))
        within = group["low"].iloc[0] == group["high"].iloc[0]
        if within:
            np.fill_diagonal(linked, False)
        roots = connected(linked, one["node"].to_numpy(), other["node"].to_numpy())
        found.append(pd.DataFrame({"node": one["node"], "root": roots[0], "n": linked.sum(axis=1)}))
        if not within:
            found.append(pd.DataFrame({"node": other["node"], "root": roots[1], "n": linked.sum(axis=0)}))
    result = pd.concat(found) if found else pd.DataFrame({"node": [], "root": [], "n": []})
    return result[result["n"] > 0].astype("int64")


def class_links(documents: DataFrame, members: DataFrame,
                common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``(node, root, n)`` of all classes linked with unequal ones.  The ``n`` of a class add up to the
    number of its links, and its ``root`` are classes that links connect it to.

    Classes that can be linked are in one group, and all classes of a group are compared.  A large group
    is cut into blocks, and each two blocks are compared by themselves.
    """
    groups = components(candidates(indexed_segments(documents, common)))
    chosen = members.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"))
    placed = stored(groups.select(F.col("id").alias("node"), F.col("component").alias("group"))
                    .join(chosen, "node"), "compared-classes")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_CLASSES, F.sum("size") / BLOCK_SHINGLES))
    sizes = placed.groupBy("group").agg(blocks.alias("blocks"))
    # Small groups are dealt out together.
    shares = 1 + (placed.agg(F.sum("size")).first()[0] or 0) // BLOCK_SHINGLES
    deal = F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(shares)))
    dealt = stored(placed.join(sizes, "group").select(
        "doc_id", "node", "group", deal.alias("deal"), "blocks",
        F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block")), "dealt-classes")
    texts = documents.select("doc_id", "text").join(small_side(dealt), "doc_id").withColumn(
        "with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return stored(texts.select("node", "group", "deal", "block", F.least("block", "with").alias("low"),
                               F.greatest("block", "with").alias("high"), "text")
                  .groupBy("deal", "low", "high").applyInPandas(compare, "node long, root long, n long"), "links")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``n_links`` of each document.

    ``component_id`` is the smallest id that links reach, ``class_id`` that of the documents with an
    equal set.  ``n_links`` is the number of other classes that the class is linked with.
    """
    rows = stored(scanned(documents), "shingle-classes")
    members = rows.filter("shingle is null").select("doc_id", "n_shingles", "node")
    common = common_shingles(rows.filter("shingle is not null").select("shingle", "n"))
    links = class_links(documents, members.filter("doc_id is not null and node is not null"), common)
    groups = components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed(
        "id", "node").join(links.groupBy("node").agg(F.sum("n").alias("n_links")), "node")

    # Copies are counted together first, so a class of very many costs a row for each task.
    sizes = members.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    placed = stored(sizes.join(groups, "node", "left").select(
        "node", "n", "class_id", F.coalesce("component", "node").alias("component"),
        F.coalesce("n_links", F.lit(0)).alias("n_links")), "placed-classes")
    least = placed.groupBy("component").agg(F.min("class_id").alias("component_id"), F.count("*").alias("n"))
    known = stored(spread_join(placed.drop("n"), least.drop("n"), "component", least, placed.count())
                   .drop("component"), "known-classes")
    # Documents without words are alone.
    alone = members.filter("node is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.col("doc_id").alias("class_id"),
        F.lit(0).cast("long").alias("n_links"))
    return (spread_join(members, known, "node", placed, members.count())
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("class_id", "doc_id").alias("class_id"), "n_links").union(alone))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component and the class of near duplicates of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))
