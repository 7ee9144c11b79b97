"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 15
SMOOTHING = 0.5
# N-grams overlap, so each character is counted this many times as evidence.
EVIDENCE_SHARE = 1 / LONGEST_NGRAM
MIN_SCORE = 0.5
_MULTIPLIERS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hash bucket is hit by the text's n-grams of 1 to 3 letters.

    Letters are lower-cased and everything between two letters is one space.
    None if the text is null or has no letter.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return None
    points = np.where(letter, points, np.uint32(32))[letter | np.r_[True, letter[:-1]]]
    counts, mixed = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(len(points), np.uint32)
    for n in range(LONGEST_NGRAM):
        if len(points) <= n:
            break
        mixed = (mixed[:len(points) - n] ^ points[n:]) * _MULTIPLIERS[n]
        mixed ^= mixed >> np.uint32(15)
        counts += np.bincount(mixed >> np.uint32(32 - BUCKET_BITS), minlength=len(counts))
    return counts


class LanguageModel:
    """Languages with the log-probability of each bucket (buckets x languages)."""

    def __init__(self, languages: list[str], log_probability: np.ndarray):
        self.languages = languages
        self.log_probability = log_probability

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 without letters or languages."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        hit = np.flatnonzero(counts)
        likelihood = counts[hit] @ self.log_probability[hit] * EVIDENCE_SHARE
        best = int(likelihood.argmax())
        return self.languages[best], float(1 / np.exp(likelihood - likelihood[best]).sum())


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """A model from the columns text and lang of every row.  Rows without a lang or a letter teach nothing.

    Tasks sum their texts' counts first.  The driver gets one number per language
    and bucket, whatever the size of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                if (counts := ngram_counts(text.as_py())) is not None:
                    sums[lang] = sums[lang] + counts if lang in sums else counts
        for lang, counts in sums.items():
            hit = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(hit), pa.string()), pa.array(hit.astype(np.int32)),
                                   pa.array(counts[hit])], ["lang", "bucket", "n"])

    rows = labelled.where(F.col("lang").isNotNull()).select("lang", "text").mapInArrow(
        count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((1 << BUCKET_BITS, len(languages)), SMOOTHING)
    counts[rows["bucket"].to_numpy(np.int64), np.searchsorted(languages, rows["lang"])] += rows["n"].to_numpy(float)
    return LanguageModel(languages, np.log(counts / counts.sum(0)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score (0 to 1), from the whole text alone.

    Columns of these names are replaced; all others stay.
    """
    held = docs.sparkSession.sparkContext.broadcast((model.languages, model.log_probability))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        own = LanguageModel(*held.value)
        return pd.DataFrame([own.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_language", predict("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop(
        "_language")
