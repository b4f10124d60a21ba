"""Byte-pair encoding and decoding of whole documents.

``encode`` turns texts into token ids through a table of distinct words; ``decode`` joins each
id to its piece and puts the pieces together again.  Both work on one partition at a time, need
no shuffle, and give exactly what the tokenizer library gives on the whole text.

A null text counts as empty and has no ids.  Repeated rows stay repeated; columns other than
the text and the result column pass through, and a column that has the result's name is
replaced.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adtrail.llm.common import table
from adtrail.llm.word_table import byte_characters, read_tokenizer, word_table


@lru_cache(maxsize=2)
def piece_table(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id stands for in a byte-level vocabulary."""
    byte_of = {chr(c): b for b, c in byte_characters().items()}
    spec = json.loads(tokenizer_json)
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in spec["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decode_ids(pieces: list[bytes], ids: bytes) -> str:
    """The text of ``ids``; bytes that are not UTF-8 become the replacement character."""
    codes = np.frombuffer(ids, "<u4").tolist()
    return b"".join(map(pieces.__getitem__, codes)).decode("utf-8", errors="replace")


def _with_column(df: DataFrame, drop: str, name: str, kind: T.DataType, values) -> DataFrame:
    """``df`` with column ``name`` made from column ``drop`` by ``values``, one batch a time."""
    kept = [c for c in df.columns if c not in (drop, name)]
    schema = T.StructType([df.schema[c] for c in kept] + [T.StructField(name, kind)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, values(batch.column(drop))], [*kept, name])

    return df.select(*kept, drop).mapInArrow(convert, schema)


def encode(documents: DataFrame, tokenizer_json: str, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """``documents`` with ``ids`` (binary: little-endian unsigned 32-bit) in place of ``text``."""
    return _with_column(documents, text, ids, T.BinaryType(), lambda column: pa.array(
        [word_table(tokenizer_json).encode(t.as_py() or "") for t in column], pa.binary()))


def decode(encoded: DataFrame, tokenizer_json: str, ids: str = "token_ids",
           text: str = "text") -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``."""
    return _with_column(encoded, ids, text, T.StringType(), lambda column: pa.array(
        [decode_ids(piece_table(tokenizer_json), i.as_py() or b"") for i in column], pa.string()))


def round_trip_digests(spark: SparkSession, tables_dir: str,
                       tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode every document; return its number of tokens and the SHA-256 digests
    of its ids and of its decoded text."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer_json = read_tokenizer(path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces = word_table(tokenizer_json), piece_table(tokenizer_json)
        for batch in batches:
            counts, of_ids, of_texts = [], [], []
            for text in batch.column("text"):
                ids = words.encode(text.as_py() or "")
                counts.append(len(ids) // 4)
                of_ids.append(hashlib.sha256(ids).hexdigest())
                of_texts.append(hashlib.sha256(decode_ids(pieces, ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(of_ids),
                 pa.array(of_texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return table(spark, tables_dir, "documents").select("doc_id", "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
