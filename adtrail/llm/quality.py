"""Scoring text quality with a Kneser-Ney language model.

An interpolated modified Kneser-Ney model of four-character sequences is trained on all trusted
documents.  Sequences are those of the characters as they are, so the model grows with the text it
is trained on.  Its counts are a distributed table from start to end.

To score documents, they are taken in chunks as they are read.  Each chunk's distinct sequences are
joined with the counts and brought back to its texts.  So rows are made and moved for the distinct
sequences of a chunk, not for every character.

A document is rejected when its perplexity is above a quantile of that of trusted documents in
its own language, taken from a quarter of them that the model was not trained on.  Few characters say little: a text's mean is drawn towards its language's mean as
if it had ``PRIOR_CHARACTERS`` more characters of average text.

A null or empty text has no perplexity and is rejected.  A language without trusted documents,
null included, uses the threshold of all of them; without any, every text is kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import small_side, stored, table

ORDER = 4
# A code point, or 0 before a text's start, takes so many bits: three fit in a 64-bit number.
CHARACTER_BITS = 21
# A chunk has 2**CHUNK_BITS documents at most; so many of them are worked on at a time.
CHUNK_BITS, TOGETHER = 11, 500
PRIOR_CHARACTERS = 200
QUANTILE = 0.999


def sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of ``texts``, the three before it as one number, and itself."""
    gap = ORDER - 1
    joined = "".join("\0" * gap + t for t in texts).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(joined, np.uint32).astype(np.int64) + 1
    lengths = np.array([len(t) + gap for t in texts], np.int64)
    codes[((np.cumsum(lengths) - lengths)[:, None] + np.arange(gap)).ravel()] = 0
    before = np.zeros(max(len(codes) - gap, 0), np.int64)
    for i in range(gap):
        before = before << CHARACTER_BITS | codes[i:i + len(before)]
    inside = codes[gap:] > 0
    return before[inside], codes[gap:][inside]


def distinct_sequences(texts: list[str]) -> tuple[np.ndarray, pd.DataFrame]:
    """The distinct sequences of ``texts`` (``before``, ``last``), and which of them each character has."""
    before, last = sequences(texts)
    at, contexts = pd.factorize(before)
    at, pairs = pd.factorize(at << CHARACTER_BITS | last)
    return at, pd.DataFrame({"before": contexts[pairs >> CHARACTER_BITS],
                             "last": pairs & (1 << CHARACTER_BITS) - 1})


def in_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` with the number of their ``chunk``: rows that are read one after the other."""
    return documents.withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS))


def chunk_sequences(chunks: DataFrame) -> DataFrame:
    """``(chunk, before, last, n)``: how often each sequence occurs in column ``text`` of a chunk.  A
    chunk that is read in parts has rows for each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, texts in batch.dropna().groupby("chunk")["text"]:
                parts = []
                for i in range(0, len(texts), TOGETHER):
                    at, found = distinct_sequences(list(texts.iloc[i:i + TOGETHER]))
                    parts.append(found.assign(n=np.bincount(at, minlength=len(found))))
                yield (pd.concat(parts).groupby(["before", "last"], as_index=False)["n"].sum()
                       .assign(chunk=chunk))

    return chunks.select("chunk", "text").mapInPandas(count, "before long, last long, n long, chunk long")


def count_sequences(texts: DataFrame) -> DataFrame:
    """``(size, before, last, n)`` for sequences of ``ORDER`` characters and fewer.

    The longest count as often as they occur in column ``text`` of ``texts``, a shorter one once for
    each character that was seen before it.
    """
    level = chunk_sequences(in_chunks(texts)).groupBy("before", "last").agg(F.sum("n").alias("n"))
    level = stored(level, "sequences")
    levels = level.withColumn("size", F.lit(ORDER))
    for size in range(ORDER - 1, 0, -1):
        level = level.groupBy(ending("before", size), "last").agg(F.count("*").alias("n"))
        levels = levels.unionByName(level.withColumn("size", F.lit(size)))
    return stored(levels, "sequence-counts")


def ending(before: str, size: int) -> Column:
    """What a sequence of ``size`` characters keeps of ``before``."""
    return F.col(before).bitwiseAND((1 << CHARACTER_BITS * (size - 1)) - 1).alias("before")


def discounts(n: list[int]) -> list[float]:
    """What is taken from sequences seen once, twice and more often, if ``n`` were seen 1 to 4 times."""
    if not all(n):
        return [0.5, 0.75, 0.9]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), most)
            for i, most in enumerate([0.95, 1.9, 2.9])]


def kneser_ney(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(before, last, bits)``: the surprise of ``last`` after ``before`` for each distinct row of
    ``wanted``, by the ``counts`` of ``count_sequences``.  All unseen characters count as one."""
    seen = {r["size"]: r for r in counts.groupBy("size").agg(
        F.count("*").alias("kinds"), F.sum("n").alias("total"),
        *[F.count_if(F.col("n") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).collect()}
    if not seen:
        return wanted.select("before", "last", F.lit(0.0).alias("bits"))
    taken = {size: discounts([r[f"n{i}"] for i in (1, 2, 3, 4)]) for size, r in seen.items()}
    table_ = F.array(*[F.array(*map(F.lit, taken[size])) for size in range(1, ORDER + 1)])
    counts = counts.withColumn("taken", table_[F.col("size") - 1][F.least("n", F.lit(3)).cast("int") - 1])
    contexts = counts.filter("size > 1").groupBy("size", F.col("before").alias("context")).agg(
        F.sum("n").alias("total"), F.sum("taken").alias("spared"))
    # Single characters have one context, in which all rows would meet, so it is not joined.
    one, (once, twice, more) = seen[1], taken[1]
    spared = once * one["n1"] + twice * one["n2"] + more * (one["kinds"] - one["n1"] - one["n2"])

    parts = F.explode(F.array(*[F.struct(F.lit(size).alias("size"), ending("before", size).alias("part"))
                                for size in range(1, ORDER + 1)]))
    single = F.col("size") == 1
    total = F.when(single, F.lit(one["total"])).otherwise(F.col("total"))
    own = F.coalesce((F.col("n") - F.col("taken")) / total, F.lit(0.0))
    below = F.coalesce(F.when(single, F.lit(spared)).otherwise(F.col("spared")) / total, F.lit(1.0))
    steps = F.sort_array(F.collect_list(F.struct("size", own.alias("own"), below.alias("below"))))
    chance = F.aggregate(steps, F.lit(1 / (one["kinds"] + 1)), lambda p, s: s["own"] + s["below"] * p)
    return (wanted.select("before", "last").distinct().select("before", "last", parts.alias("at"))
            .select("before", "last", "at.*")
            .join(counts.withColumnRenamed("before", "part"), ["size", "part", "last"], "left")
            .withColumn("context", F.when(single, F.col("before")).otherwise(F.col("part")))
            .join(contexts, ["size", "context"], "left")
            .groupBy("before", "last").agg((-F.log2(chance)).alias("bits")))


def score(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """The rows of a chunk with ``characters`` and total ``bits`` in place of their ``packed`` text;
    ``known`` has the ``bits`` of all their sequences."""
    known = known[["before", "last", "bits"]].drop_duplicates(["before", "last"])
    characters, bits = [], []
    for i in range(0, len(texts), TOGETHER):
        some = [zlib.decompress(p).decode() for p in texts["packed"].iloc[i:i + TOGETHER]]
        at, found = distinct_sequences(some)
        each = found.merge(known, "left", ["before", "last"])["bits"].to_numpy(np.float64)
        if np.isnan(each).any():
            raise ValueError("the documents were not read in the same order twice")
        lengths = [len(t) for t in some]
        characters += lengths
        bits.append(np.bincount(np.repeat(np.arange(len(some)), lengths), each[at], len(some)))
    return texts[["doc_id", "lang", "content"]].assign(
        characters=characters, bits=np.concatenate(bits) if bits else [])


def packed(texts: pd.Series) -> pd.Series:
    """Each text, null as empty, in fewer bytes."""
    return texts.map(lambda t: zlib.compress((t or "").encode(), 1))


def surprise(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``content`` (a hash of language and text) with ``characters`` and
    total ``bits`` of each text.  ``documents`` are read twice, and in the same order, as stored ones are."""
    chunks = in_chunks(documents.select("doc_id", "lang", "text"))
    found = stored(chunk_sequences(chunks).drop("n"), "chunk-sequences")
    known = found.join(stored(kneser_ney(counts, found), "sequence-bits"), ["before", "last"])
    texts = chunks.select("chunk", "doc_id", "lang", F.xxhash64("lang", "text").alias("content"),
                          F.pandas_udf(packed, "binary")("text").alias("packed"))
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInPandas(
        score, "doc_id long, lang string, content long, characters long, bits double")


def _by_language(values: dict, default: float | None) -> Column:
    """The value for the row's language: there is one entry per language."""
    known = {k: v for k, v in values.items() if k is not None}
    fallback = F.lit(default).cast("double")
    if not known:
        return fallback
    pairs = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.coalesce(F.try_element_at(pairs, F.coalesce("lang", F.lit(""))), fallback)


def assess(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """``doc_id``, ``lang``, ``content``, ``perplexity``, ``threshold`` and ``keep`` of each document.

    ``trusted`` holds the ``doc_id`` of the documents to learn from.
    """
    trusted = stored(trusted.select("doc_id").distinct(), "trusted")
    # The model knows what it was trained on too well to set thresholds there.
    held_back = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counts = count_sequences(documents.select("doc_id", "text").join(
        small_side(trusted.filter(~held_back)), "doc_id", "left_semi"))
    scored = stored(surprise(documents, counts), "surprise")
    sample = scored.filter("characters > 0").join(trusted.filter(held_back), "doc_id", "left_semi")

    sums = [F.sum("bits").alias("bits"), F.sum("characters").alias("characters")]
    means = {r["lang"]: r["bits"] / r["characters"] for r in sample.groupBy("lang").agg(*sums).collect()}
    overall = sample.agg(*sums).first()
    mean = _by_language(means, overall["bits"] / overall["characters"] if overall["bits"] else 0.0)
    rate = (F.col("bits") + PRIOR_CHARACTERS * mean) / (F.col("characters") + PRIOR_CHARACTERS)
    level = F.percentile_approx(rate, quantile, 10_000)
    levels = {r[0]: r[1] for r in sample.groupBy("lang").agg(level).collect()}
    limit = _by_language(levels, sample.agg(level).first()[0])
    return (scored.withColumn("rate", F.when(F.col("characters") > 0, rate))
            .withColumn("limit", limit)
            .select("doc_id", "lang", "content", F.pow(F.lit(2.0), "rate").alias("perplexity"),
                    F.pow(F.lit(2.0), "limit").alias("threshold"),
                    F.coalesce(F.col("rate") <= F.coalesce("limit", "rate"), F.lit(False)).alias("keep")))


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good."""
    return table(spark, tables_dir, "labels").filter("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perplexity of every document and whether it passes for its language."""
    return assess(table(spark, tables_dir, "documents"),
                  trusted_documents(spark, tables_dir)).drop("content")
