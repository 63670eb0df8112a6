"""Quality classifier: supervised subword embeddings, trained with numpy.

A text is the average of learned vectors, one per hashed word, word pair and
character n-gram; a softmax layer turns the average into the chance of each
label. The model is fitted on a bounded sample of labelled texts, so it is small
enough to travel with the scoring tasks, which read every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlake.llm.text import as_array, mix, per_text, word_hashes, word_spans

BUCKETS = 1 << 17
CHAR_LENGTHS = (2, 3, 4, 5)
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 2.0
# Labelled texts used for each of the two labels, chosen by a hash of their id.
SAMPLE_PER_LABEL = 1000

_SLICE_BYTES = 1 << 20
_SHIFT = np.uint64(64 - (BUCKETS.bit_length() - 1))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def features(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all words, word pairs and character n-grams, in slices that bound memory."""
    data = as_array(text)
    starts, ends = word_spans(data)
    if len(starts):
        words = word_hashes(data, starts, ends)
        yield (mix(words ^ _BASE) >> _SHIFT).astype(np.int64)
        # Unordered word pairs: a word next to itself falls into one bucket whatever the word.
        yield (mix((words[1:] ^ words[:-1]) + _BASE) >> _SHIFT).astype(np.int64)
    longest = max(CHAR_LENGTHS)
    for at in range(0, len(data), _SLICE_BYTES):
        letters = data[at:at + _SLICE_BYTES + longest - 1].astype(np.uint64) + np.uint64(1)
        count = min(_SLICE_BYTES, len(data) - at)
        rolled = np.zeros(count, dtype=np.uint64)
        for length in range(1, longest + 1):
            count = min(count, len(letters) - length + 1)
            if count <= 0:
                break
            rolled = rolled[:count] * _BASE + letters[length - 1:length - 1 + count]
            if length in CHAR_LENGTHS:
                yield (mix(rolled + np.uint64(length)) >> _SHIFT).astype(np.int64)


def feature_counts(text: bytes) -> dict:
    """Distinct buckets of a text, at most ``BUCKETS``, and how often each occurs."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for buckets in features(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return {"buckets": used, "counts": counts[used]}


FEATURE_COUNTS = T.StructType([T.StructField("buckets", T.ArrayType(T.IntegerType())),
                               T.StructField("counts", T.ArrayType(T.IntegerType()))])


class QualityModel(NamedTuple):
    """The fitted model, folded for scoring: what each bucket adds to the log-odds of label 1.

    The average of vectors times the output layer equals the average of these numbers.
    """

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Chance of label 1; a text without any feature has that of the output layer alone."""
        total, count = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-(total / max(count, 1) + self.bias))))


def fit(samples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 5) -> QualityModel:
    """Stochastic gradient descent over (buckets, counts, label) samples.

    With no samples every text scores 0.5.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    shares = [(counts / max(counts.sum(), 1)).astype(np.float32) for _, counts, _ in samples]
    steps = EPOCHS * len(samples)
    done = 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(samples)):
            buckets, _, label = samples[i]
            rate = LEARNING_RATE * (1 - done / steps)
            done += 1
            average = shares[i] @ vectors[buckets]
            scores = average @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[label] -= 1
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= 0.01 * rate * error
            # Each vector moves by its share of the text, scaled up so that rare marks are learned too.
            vectors[buckets] -= np.outer(rate * np.sqrt(shares[i]), back)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample_per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Fits the model on at most ``sample_per_label`` labelled texts of each label.

    Rows of ``labels`` without a label or id are passed over. Only the sampled texts'
    feature counts reach the driver, at most ``BUCKETS`` pairs for each.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    lot = F.xxhash64(F.lit("sample"), "_id")
    chosen = known.filter("_id is not null and _label = 0").orderBy(lot, "_id").limit(sample_per_label).unionByName(
        known.filter("_id is not null and _label = 1").orderBy(lot, "_id").limit(sample_per_label))
    rows = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id")).select(
        "_id", "_label", per_text(feature_counts, FEATURE_COUNTS)("_text").alias("f")).select("_id", "_label", "f.*")
    table = rows.toArrow().sort_by("_id")
    samples = [(np.asarray(b.values), np.asarray(c.values), label.as_py()) for b, c, label in
               zip(table["buckets"], table["counts"], table["_label"])]
    return fit(samples)


def quality_score(text: str | Column, model: QualityModel) -> Column:
    """Double column with the chance that a text is of good quality. NULL counts as empty."""
    return per_text(model.score, T.DoubleType())(text)
