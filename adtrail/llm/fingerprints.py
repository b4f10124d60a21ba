"""Fingerprints from which the differences between two texts can be recovered.

A text is cut into passages and each passage's digest is added to three cells of an invertible
Bloom lookup table.  Subtracting the table of another version cancels what they share.  A cell
left with one digest gives it away; taking that digest out of its other cells frees more, until
all differing digests are known.  If the difference is too large for a table, it is cut in four by
the digests' bits and each part gets a table of its own, and so on until every table can be read.

Everything is a column expression of built-in functions, so it runs where the texts are.

A null text counts as empty: no passages, an empty table, and likeness 1 to another empty text.
Repeated passages of a text count once.  Rows whose id repeats stay separate.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtrail.llm.common import table

# A passage is a line, or of a longer line up to 160 characters, to a sentence's end if there is one.
PASSAGE = r"[^\n]{1,159}[.!?](?=\s|\z)|[^\n]{1,160}"
CELLS = 24  # of a table: three rows of eight
STEPS = 8  # of peeling; a table that takes longer is cut like one that is too full
CUTS = 16  # how often a table can be cut in four, by two bits of the digests each time

KEYS = "array<bigint>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """The distinct passages of ``text`` as 64-bit digests."""
    passages = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PASSAGE), F.lit(0))
    return F.array_distinct(F.transform(passages, lambda p: F.xxhash64(p)))


def _none() -> Column:
    return F.array().cast(KEYS)


def _changed(cells: Column, added: Column, taken: Column) -> Column:
    """The table ``cells`` after adding some digests and taking out others.  A cell has a count
    ``n``, and the digests ``k`` and their hashes ``m``, each joined by exclusive or.  Three bits of
    a digest choose its cell within each row of eight."""
    places = F.array(*[F.struct(F.lit(7 << 40 + 3 * row).cast("bigint").alias("bits"),
                                F.lit(at << 40 + 3 * row).cast("bigint").alias("value"))
                       for row in range(CELLS // 8) for at in range(8)])

    def change(cell: Column, place: Column) -> Column:
        def here(keys: Column) -> Column:
            return F.filter(keys, lambda k: k.bitwiseAND(place["bits"]) == place["value"])

        def joined(start: Column, keys: Column, value: Callable[[Column], Column]) -> Column:
            return F.aggregate(keys, start, lambda total, k: total.bitwiseXOR(value(k)))

        return _let(F.struct(here(added).alias("a"), here(taken).alias("t")), lambda h: _let(
            F.concat(h["a"], h["t"]), lambda keys: F.when(F.size(keys) == 0, cell).otherwise(
                F.struct((cell["n"] + F.size(h["a"]) - F.size(h["t"])).alias("n"),
                         joined(cell["k"], keys, lambda k: k).alias("k"),
                         joined(cell["m"], keys, lambda k: F.xxhash64(k)).alias("m")))))

    return F.zip_with(cells, places, change)


def sketch(keys: Column, taken: Column | None = None) -> Column:
    """The lookup table of the digests ``keys``, less that of ``taken``."""
    zero = F.lit(0).cast("bigint")
    empty = F.struct(F.lit(0).alias("n"), zero.alias("k"), zero.alias("m"))
    return _changed(F.array_repeat(empty, CELLS), keys, _none() if taken is None else taken)


def peeled(cells: Column) -> Column:
    """The digests in a table of differences: ``added`` and ``taken``, or null if there are too
    many to tell."""

    def alone(cells: Column, count: int) -> Column:
        return F.array_distinct(F.transform(F.filter(cells, lambda c: (c["n"] == count) & (
            c["m"] == F.xxhash64(c["k"]))), lambda c: c["k"]))

    def state_of(cells: Column, added: Column, taken: Column) -> Column:
        return _let(cells, lambda c: F.struct(
            c.alias("cells"), alone(c, 1).alias("more"), alone(c, -1).alias("less"),
            added.alias("added"), taken.alias("taken")))

    def peel(state: Column, _: Column) -> Column:
        return F.when(F.size(state["more"]) + F.size(state["less"]) == 0, state).otherwise(state_of(
            _changed(state["cells"], state["less"], state["more"]),
            F.concat(state["added"], state["more"]), F.concat(state["taken"], state["less"])))

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)), state_of(cells, _none(), _none()), peel,
        lambda end: F.when(~F.exists(end["cells"], lambda c: (c["n"] != 0) | (c["k"] != 0)),
                           F.struct(end["added"].alias("added"), end["taken"].alias("taken"))))


def difference(one: Column, other: Column) -> Column:
    """The digests that only one of two sets has: ``added`` only the first, ``taken`` only the
    second."""

    def part(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def quarter(keys: Column, cut: Column, q: Column) -> Column:
        return F.filter(keys, lambda k: F.call_function(
            "shiftright", k, cut * 2).bitwiseAND(F.lit(3).cast("bigint")) == q)

    def step(state: Column, cut: Column) -> Column:
        tried = F.transform(state["parts"], lambda p: F.struct(
            p.alias("part"), peeled(sketch(p["a"], p["b"])).alias("found")))

        def next_state(tried: Column) -> Column:
            known = F.filter(tried, lambda t: t["found"].isNotNull())
            return F.struct(
                F.flatten(F.transform(
                    F.filter(tried, lambda t: t["found"].isNull()),
                    lambda t: F.transform(F.sequence(F.lit(0), F.lit(3)), lambda q: part(
                        quarter(t["part"]["a"], cut, q), quarter(t["part"]["b"], cut, q))))
                ).alias("parts"),
                *[F.concat(state[side], F.flatten(F.transform(known, lambda t: t["found"][side])))
                  .alias(side) for side in ("added", "taken")])

        return F.when(F.size(state["parts"]) == 0, state).otherwise(_let(tried, next_state))

    def rest(end: Column) -> Column:
        # Only digests that agree in 32 bits and in all their cells can be left.
        return F.struct(
            F.concat(end["added"], F.flatten(F.transform(
                end["parts"], lambda p: F.array_except(p["a"], p["b"])))).alias("added"),
            F.concat(end["taken"], F.flatten(F.transform(
                end["parts"], lambda p: F.array_except(p["b"], p["a"])))).alias("taken"))

    start = F.struct(F.array(part(one, other)).alias("parts"), _none().alias("added"),
                     _none().alias("taken"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(CUTS - 1)), start, step, rest)


def likeness(one: Column, other: Column) -> Column:
    """Shared passages over all passages of two texts, by their difference."""
    both = F.size(one) + F.size(other)
    apart = _let(difference(one, other), lambda d: F.size(d["added"]) + F.size(d["taken"]))
    return F.when(both == 0, 1.0).otherwise(_let(apart, lambda n: (both - n) / (both + n)))


def written(cells: Column) -> Column:
    """A table as text."""
    return F.array_join(F.transform(cells, lambda c: F.concat_ws(
        "-", F.hex(c["n"].cast("bigint")), F.hex(c["k"]), F.hex(c["m"]))), ".")


def with_next(documents: DataFrame, blocks: int) -> DataFrame:
    """``doc_id``, ``text`` and its digests ``keys`` with ``next`` and ``next_keys``: those of the
    next smaller id, and for the smallest id those of the largest.

    Ids are cut into ``blocks`` ranges of about equal size, and each range also gets the first
    document of the range below, so that no task sees more than its range.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / blocks for i in range(1, blocks)]
    bounds = documents.agg(F.percentile_approx("doc_id", shares or [0.5])).first()[0] or []
    inner = F.array(*[F.lit(b) for b in sorted(set(bounds))]).cast("array<bigint>")
    block = F.size(F.filter(inner, lambda b: b < F.col("doc_id")))
    placed = documents.withColumn("block", block).withColumn("guest", F.lit(False))
    heads = {r[0]: r[1] for r in placed.groupBy("block").agg(F.max("doc_id")).collect()}
    order = sorted(heads, reverse=True)
    above = {heads[b]: order[i - 1] for i, b in enumerate(order) if heads[b] is not None}
    both = placed
    if above:
        to_block = F.create_map(*[F.lit(x) for pair in above.items() for x in pair])
        both = placed.unionByName(
            documents.filter(F.col("doc_id").isin(list(above))).dropDuplicates(["doc_id"])
            .withColumn("block", to_block[F.col("doc_id")]).withColumn("guest", F.lit(True)))
    order_by = Window.partitionBy("block").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    following = F.lead(F.struct("text", "keys")).over(order_by)
    return (both.withColumn("keys", digests(F.col("text"))).withColumn("following", following)
            .filter(~F.col("guest"))
            .select("doc_id", "text", "keys", F.coalesce("following.text", "text").alias("next"),
                    F.coalesce("following.keys", "keys").alias("next_keys")))


def compare_edited(documents: DataFrame) -> DataFrame:
    """The fingerprints of each ``text`` and of its edited copy, whose second half is the beginning
    of ``next``, and their likenesses."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                      F.substring("next", F.lit(1), half))
    return (documents.withColumn("edited", edited)
            .withColumn("edited_keys", digests(F.col("edited")))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"),
                    written(sketch(F.col("keys"))).alias("fingerprint"),
                    written(sketch(F.col("edited_keys"))).alias("edited_fingerprint"),
                    likeness(F.col("keys"), F.col("edited_keys")).alias("near_edited"),
                    likeness(F.col("keys"), F.col("next_keys")).alias("near_next")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose second half is another document's
    beginning, and compare each document with its copy and with the next document."""
    blocks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_edited(with_next(table(spark, tables_dir, "documents"), blocks))
