"""Encoding against the tokenizer library, and packings against their bounds."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from adtrail.llm import encoding, packing
from adtrail.llm.word_table import WordTable, read_tokenizer

PARTS = ["a", "B", " ", "  ", "\n", "\t", "'s", "é", "é", "\xa0", "1", "22", "!", "<|endoftext|>",
         "ß", "ΑΣ", "漢", "😀", "\r\n", "\x1c", "don't", "İ", " '", "\x0b", "Straße", "“x”"]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_words_encode_as_whole_texts_do(name):
    words = WordTable(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")))
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randrange(15)))
        assert words.encode(text) == words.encode_whole(text), repr(text)


def test_round_trip(spark):
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "Plain text, twice.", "Plain text, twice.", "é漢😀 \n\n x" * 5000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string")
    back = encoding.decode(encoding.encode(docs, tokenizer), tokenizer)
    assert [r.text for r in back.orderBy("doc_id").collect()] == [t or "" for t in texts]


def test_packing_is_whole_gapless_and_tight(spark):
    rng = random.Random(2)
    lengths = [rng.choice([1, 7, 30, 33, 51, 64, 99, 100]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack(pieces, capacity=100, per_partition=500).toPandas()
    assert sorted(rows["doc_id"]) == list(range(len(lengths)))
    for _, group in rows.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(group["length"])
        assert list(group["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 100
    bound = packing.fewest_sequences(np.bincount(lengths, minlength=101), 100)
    assert bound <= rows["sequence_id"].nunique() <= bound * 1.02 + 1


def test_bound_counts_large_pieces():
    counts = np.zeros(11, np.int64)
    counts[6] = 5  # no two fit together
    assert packing.fewest_sequences(counts, 10) == 5


def test_packing_an_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], packing.PIECES)).count() == 0
