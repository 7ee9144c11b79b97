"""Grade documents with ordinal regression on hashed words.

Ratings are ordered grades.  One weight per hashed word gives a document's score,
and ordered thresholds cut the scores into grades: P(grade > k) is the logistic
function of score - threshold k.  Grades share what is known about words, and the
model gives both an expected grade and the chance of the best one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The model is fitted on this many rated documents at most, taken in hash order of their ids.
MAX_TRAINING_DOCS = 20_000
HASH_BITS = 20
MIN_TRAINING_USES = 5
STEPS = 200
LEARNING_RATE = 0.05
# Price of each weight's size in the likelihood; words that say little about grades end at weight 0.
PENALTY = 5e-4
MIN_TOP_PROBABILITY = 0.5
_TOKENS = re.compile(r"\w+|[^\w\s]+")


def word_buckets(text: str | None) -> np.ndarray:
    """The hash buckets of the text's distinct words and runs of symbols, sorted; capitals count apart."""
    tokens = set(_TOKENS.findall(text or ""))
    seen = {t.lower() for t in tokens} | {"<CAPITALS>" for t in tokens if len(t) > 3 and t.isupper()}
    return np.unique(np.fromiter((zlib.crc32(t.encode()) >> (32 - HASH_BITS) for t in seen), np.int32, len(seen)))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GradeModel:
    """Word weights by bucket and the ascending thresholds between grades 0, 1, 2 and so on."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, buckets: list[np.ndarray], grades: np.ndarray, n_grades: int) -> GradeModel:
        """Maximise the likelihood of `grades` by gradient steps over all the given documents.

        Words in fewer than 5 documents are left out: they identify documents, not grades.
        """
        weights, cuts = np.zeros(1 << HASH_BITS, np.float32), np.linspace(-1, 1, n_grades - 1)
        if not buckets:
            return cls(weights, cuts)
        flat, n = np.concatenate(buckets), len(buckets)
        common = np.flatnonzero(np.bincount(flat, minlength=len(weights)) >= MIN_TRAINING_USES)
        number = np.full(len(weights), -1, np.int32)
        number[common] = np.arange(len(common))
        word, owner = number[flat], np.repeat(np.arange(n, dtype=np.int32), [len(b) for b in buckets])
        word, owner = word[word >= 0], owner[word >= 0]
        above = np.arange(n_grades - 1) < grades[:, None]
        w = np.zeros(len(common) + n_grades - 1)  # word weights, then the first threshold and log gaps
        w[len(common)] = -1
        first, second = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, STEPS + 1):
            gaps = np.exp(w[len(common) + 1:])
            cuts = w[len(common)] + np.r_[0, np.cumsum(gaps)]
            score = np.bincount(owner, w[word], n)
            chance = _logistic(score[:, None] - np.c_[np.full(n, -np.inf), np.tile(cuts, (n, 1)), np.full(n, np.inf)])
            own = np.take_along_axis(chance[:, :-1] - chance[:, 1:], grades[:, None], 1).clip(1e-9)
            slope = chance * (1 - chance)
            upper = np.take_along_axis(slope, grades[:, None], 1) / own
            lower = np.take_along_axis(slope, grades[:, None] + 1, 1) / own
            by_score = (lower - upper)[:, 0] / n
            by_cut = np.array([(upper[grades == k + 1].sum() - lower[grades == k].sum()) / n for k in range(above.shape[1])])
            by_gap = np.array([by_cut[k + 1:].sum() * gap for k, gap in enumerate(gaps)])
            slopes = np.r_[np.bincount(word, by_score[owner], len(common)), by_cut.sum(), by_gap]
            first, second = 0.9 * first + 0.1 * slopes, 0.999 * second + 0.001 * slopes ** 2
            rates = LEARNING_RATE / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            w -= rates * first / (1 - 0.9 ** step)
            words = w[:len(common)]
            words[:] = np.sign(words) * np.maximum(np.abs(words) - rates[:len(common)] * PENALTY, 0)
        weights[common] = w[:len(common)]
        return cls(weights, w[len(common)] + np.r_[0, np.cumsum(np.exp(w[len(common) + 1:]))])

    def tails(self, text: str | None) -> np.ndarray:
        """P(grade > k) for each k; their sum is the expected grade."""
        return _logistic(float(self.weights[word_buckets(text)].sum(dtype=np.float64)) - self.thresholds)


def learn_grades(docs: DataFrame, ratings: DataFrame, n_grades: int,
                 max_training_docs: int = MAX_TRAINING_DOCS) -> GradeModel:
    """A model from `ratings` (doc_id, grade) of `docs`.

    Null grades and ids teach nothing.  Null and empty texts count as texts without words,
    and a document that is rated or stored more than once counts each time.
    """
    known = ratings.where(F.col("grade").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "grade")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([word_buckets(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.record_batch([batch["grade"], found], ["grade", "buckets"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        F.col("grade").cast("int"), "text").mapInArrow(run, "grade int, buckets array<int>").toArrow()
    buckets = rows["buckets"].combine_chunks()
    each = np.split(buckets.flatten().to_numpy(), np.cumsum(buckets.value_lengths().to_numpy())[:-1]) if rows.num_rows else []
    return GradeModel.fit(each, rows["grade"].to_numpy().astype(np.int64), n_grades)


def grade(docs: DataFrame, model: GradeModel) -> DataFrame:
    """`docs` with expected_grade, top_probability (of the best grade) and kept.

    A null or empty text is judged by the thresholds alone.  Columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast((model.weights, model.thresholds))

    @F.pandas_udf("expected_grade double, top_probability double")
    def run(texts: pd.Series) -> pd.DataFrame:
        own = GradeModel(*held.value)
        tails = np.array([own.tails(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"expected_grade": tails.sum(1), "top_probability": tails[:, -1]})

    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("expected_grade", "top_probability", "kept")]
    return docs.select(F.struct("*").alias("row"), run("text").alias("found")).select(
        *own, "found.*", (F.col("found.top_probability") >= MIN_TOP_PROBABILITY).alias("kept"))
