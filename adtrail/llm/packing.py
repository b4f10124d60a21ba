"""Packing documents into training sequences of fixed length, with certified bin counts.

Documents become token pieces of at most one sequence's length, and best-fit decreasing packs
the pieces of each partition into sequences.  Bounds from dual feasible functions say how few
sequences a partition could need; while the whole packing is above its bound, the partitions
exchange the pieces of their unfilled sequences and pack those again.

A null text counts as empty: a document of one separator.  Pieces of equal length may take each
other's place; every piece is packed exactly once, repeated rows included.  An empty table gives
an empty packing.  Columns other than the document's id and text are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import stored, table
from adtrail.llm.word_table import read_tokenizer, word_table

SEQUENCE_TOKENS = 2048
SEPARATOR = b"\0\0\0\0"
# Pieces that one task packs at a time, on average.
PIECES_PER_PARTITION = 50_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long, used long"


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int = SEQUENCE_TOKENS,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids and one separator, cut every ``capacity`` tokens: one row per piece
    with its place, length, CRC-32 and, if asked for, the ids themselves as ``token_ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_table(tokenizer_json)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.encode(text.as_py() or "") + SEPARATOR
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 part if with_ids else None))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], names).select(
                    names if with_ids else names[:-1])

    schema = PIECES + (", token_ids binary" if with_ids else "")
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def fewest_sequences(counts: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed for ``counts[n]`` pieces of each length ``n``.

    For each threshold t up to half a sequence, the dual feasible function that rounds lengths
    over ``capacity - t`` up to a whole sequence and those under t down to nothing gives a valid
    bound; the largest counts.
    """
    number = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    between = tokens[capacity - t + 1] - tokens[t]
    return int((large + -(-between // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length: longest first, each into the fullest bin that
    still has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r tokens of room
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - length
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS,
         per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """``pieces`` (columns of ``PIECES``; lengths from 1 to ``capacity``) with ``sequence_id``
    and ``offset``.

    Rounds end when the number of sequences meets the bound for the whole table, or when all
    unfilled sequences already met in one partition, or when an exchange saved nothing.
    """
    pieces = stored(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row per length
        histogram[length] = n
    bound, left = fewest_sequences(histogram, capacity), int(histogram.sum())

    def pack_partition(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        used = np.bincount(bins, rows["length"]).astype(np.int64)
        return rows.assign(sequence_id=(key[0] << 32) + bins, offset=offsets, used=used[bins])

    done, todo, best, first_id = None, pieces, None, 0
    while True:
        partitions = -(-left // per_partition) or 1
        # Another seed each round deals the pieces out anew.
        part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(first_id)), F.lit(partitions))
        packed = stored(todo.withColumn("part", part + first_id).groupBy("part").applyInPandas(
            lambda key, rows: pack_partition(key, rows.drop(columns="part")), PACKED), "packed")
        first_id += partitions
        filled = packed.filter(F.col("used") == capacity)
        closed = filled if done is None else done.unionByName(filled)
        result = packed if done is None else done.unionByName(packed)
        sequences = result.filter("offset = 0").count()
        if best is None or sequences < best[0]:
            saved, best = True, (sequences, result)
        else:
            saved = False
        left = packed.filter(F.col("used") < capacity).count()
        if sequences <= bound or partitions == 1 or not saved:
            return best[1].drop("used")
        done, todo = closed, packed.filter(F.col("used") < capacity).select(*pieces.columns)


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece."""
    return pack_texts(table(spark, tables_dir, "documents"), tokenizer_path)


def pack_texts(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing of ``documents`` with the lower-case word vocabulary."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(documents, read_tokenizer(path)))


def pack_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """The packing of ``documents`` with each piece's ``token_ids`` (little-endian unsigned 32-bit)
    and ``document``, a number that the pieces of one row share, whatever its id."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(documents, read_tokenizer(path), with_ids=True)
                    .withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    packed = pack(pieces.select(F.col("key").alias("doc_id"), F.lit(0).alias("piece"), "start", "length",
                                "ids_crc32"))
    places = packed.select(F.col("doc_id").alias("key"), "sequence_id", "offset")
    # The pieces of a document were numbered one after another.
    return pieces.join(places, "key").withColumn("document", F.col("key") - F.col("piece")).drop("key")
