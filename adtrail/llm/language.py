"""Language identification with string kernels.

Two texts are alike when the same character n-grams occur in both: the blended-spectrum presence
kernel counts the n-grams of one to three characters that they share, divided by the geometric
mean of how many each has.  Landmark texts (Nyström's method) stand in for the training set, and
one-versus-rest kernel ridge regression gives each language a weight per landmark.  Texts are
scored in batches by two matrix products.

N-grams are hashed into ``FEATURES`` features.  Whole texts count, however long.  A null text,
or one without a letter, is ``und`` with score 0; so is every text when nothing was learned.
Ties go to the language that sorts first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.common import table

UNKNOWN = "und"
FEATURES = 1 << 14
# Labelled texts per language that a model is fitted on, about; and landmarks among them.
TEXTS_PER_LANGUAGE = 200
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-3
BATCH_TEXTS = 256


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of one to three characters occur in ``text``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = np.zeros(FEATURES, np.bool_)
    grams = codes
    for n in range(1, 4):
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1:]
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)] = True
        if len(grams) < 2:
            break
    return found


@dataclass
class LanguageModel:
    """Landmarks as packed presence bits, and a weight per landmark and language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def kernel(self, found: np.ndarray) -> np.ndarray:
        """Likeness of each row of presence flags to each landmark."""
        own = np.unpackbits(self.landmarks, axis=1).astype(np.float32)
        sizes = np.sqrt(np.outer(found.sum(axis=1), own.sum(axis=1))).astype(np.float32)
        return (found.astype(np.float32) @ own.T) / np.maximum(sizes, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        if not self.languages or not known:
            return languages, scores
        values = self.kernel(np.stack([presence(texts[i]) for i in known])) @ self.weights
        for i, best, value in zip(known, values.argmax(axis=1), values.max(axis=1)):
            languages[i], scores[i] = self.languages[best], float(np.clip(value, 0, 1))
        return languages, scores


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, chosen by a hash of ``key``.

    Only presence bits of the chosen texts reach the driver, 2 KB each.
    """
    labelled = labelled.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, FEATURES // 8), np.uint8), np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for name, n in counts.items()
                            for x in (name, int(min(1, per_language / n) * 2**31))])
    chosen = labelled.filter(F.pmod(F.xxhash64(key), F.lit(2**31)) < shares[F.col(lang)])

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "bits": [
                np.packbits(presence(t)).tobytes() for t in batch["text"]]})

    rows = (chosen.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
            .mapInPandas(bits, "lang string, bits binary")
            .limit(2 * per_language * len(counts)).toPandas().sort_values(["lang", "bits"]))
    languages = sorted(rows["lang"].unique())
    packed = np.stack([np.frombuffer(b, np.uint8) for b in rows["bits"]])
    label = rows["lang"].to_numpy()
    landmarks = np.concatenate([np.linspace(0, (label == x).sum() - 1, min(
        LANDMARKS_PER_LANGUAGE, (label == x).sum())).astype(int) + np.flatnonzero(label == x)[0]
        for x in languages])
    model = LanguageModel(languages, packed[landmarks], np.zeros((0, 0)))
    k = model.kernel(np.unpackbits(packed, axis=1)).astype(np.float64)
    own = k[landmarks]
    target = (label[:, None] == np.array(languages)[None, :]).astype(np.float64)
    ridge = RIDGE * len(k) * own + 1e-6 * np.eye(len(own))
    model.weights = np.linalg.solve(k.T @ k + ridge, k.T @ target).astype(np.float32)
    return model


def identify(documents: DataFrame, model: LanguageModel, text: str = "text",
             keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns (default: all) with ``lang_pred`` and ``score``; columns that
    already have these names are replaced."""
    kept = [c for c in keep or documents.columns if c not in ("lang_pred", "score")]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores = [], []
        for at in range(0, len(texts), BATCH_TEXTS):
            found = model.predict([t if isinstance(t, str) else None for t in texts.iloc[at:at + BATCH_TEXTS]])
            languages += found[0]
            scores += found[1]
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    # Only texts go to Python, and only predictions come back.  Filters on these must not repeat them.
    found = predict.asNondeterministic()(F.col(text)).alias("found_language")
    return documents.select(*[F.col(c) for c in kept], found).select(
        *kept, "found_language.lang_pred", "found_language.score")


def held_out(key: str = "doc_id") -> Column:
    """The quarter of documents that no model is fitted on; a null key is not in it."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = table(spark, tables_dir, "documents")
    model = fit(documents.filter(~held_out()))
    return identify(documents.withColumn("held_out", held_out()), model,
                    keep=["doc_id", "held_out"])
