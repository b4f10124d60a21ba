"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text_of(word: str) -> str:
    return " ".join(f"{word}{i}" for i in range(40))


def test_documents_without_an_own_id_stay(spark):
    rows = [(None, "a"), (None, "b"), (None, "c"), (None, "c"), (7, "d"), (7, "e"), (7, "e"), (8, "a"),
            (9, "e")]
    docs = spark.createDataFrame([(i, text_of(w), "en", "x", 1) for i, w in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, text_of("b")), (0, text_of("c")), (7, text_of("d")), (7, text_of("e")), (8, text_of("a"))]


def test_quality_judges_each_text_under_a_shared_id(spark, scratch_dir):
    good = "The people of the town walked along the river in the evening and talked about the weather. "
    rows = [(i, good * (1 + i % 3)) for i in range(40)]
    # Made up: signs in no order, as in a damaged file.
    junk = "\u00a7#~^|\u00b6}{" * 60
    rows += [(None, good * 2), (None, junk), (50, good * 2), (50, junk)]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in rows], SCHEMA)
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.keep_quality(spark, docs, scratch_dir).collect()
    assert len(kept) == 42 and junk not in {r.text for r in kept}


def made_up_documents(spark) -> tuple[list, object]:
    good = "The people of the town walked along the river in the evening and talked about {}. "
    texts = [good.format(f"the weather of day {i} and the {i * 7} boats") * 3 for i in range(30)]
    texts[3] += "password: hunter2hunter2 is old"  # made up
    texts[4] = "A long walk through the woods. " * 900
    ids = [None, None, 5, 5, *range(6, 32)]
    return texts, spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in zip(ids, texts)], SCHEMA)


def tokens_of(texts: list[str]) -> set[tuple]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    masked = [t.replace("password: hunter2hunter2", "[secret]") for t in texts]
    return {tuple(tokenizer.encode(t, add_special_tokens=False).ids) for t in masked}


def packed_tokens(rows) -> set[tuple]:
    """The tokens of each document of a packing, after a check of its sequences."""
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        ends = np.cumsum(sequence["length"])
        assert list(sequence["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= 2048
        assert (sequence["token_ids"].map(len) == 4 * sequence["length"]).all()
    found = [np.frombuffer(b"".join(pieces["token_ids"]), "<u4").tolist()
             for _, pieces in rows.sort_values("piece").groupby("document")]
    assert all(tokens.pop() == 0 for tokens in found)
    return set(map(tuple, found))


def test_sequences_hold_the_masked_texts(spark):
    texts, docs = made_up_documents(spark)
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert packed_tokens(corpus_pipeline.pack_sequences(spark, masked, "").toPandas()) == tokens_of(texts)


def test_all_stages_leave_only_the_result(spark, scratch_dir):
    texts, docs = made_up_documents(spark)
    docs.union(spark.createDataFrame([(99, None, None, None, None)], SCHEMA)).write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    found = packed_tokens(corpus_pipeline.run(spark, scratch_dir).toPandas())
    assert found <= tokens_of(texts) and len(found) > 20
    left = set(os.listdir(folder)) - before
    assert len([name for name in left if not name.startswith("rdd-")]) == 1


def test_an_empty_table(spark, scratch_dir):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
