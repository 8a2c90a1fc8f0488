"""A supervised subword-embedding classifier for text quality.

Words and character n-grams are hashed to learned vectors.  A text is the mean
of its vectors, and a softmax layer on top gives its class.  The model is
trained by stochastic gradient descent in NumPy on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

from .text_features import VISIBLE_BYTES, SpanHasher, byte_blocks, gram_buckets, limit_batches, to_buckets, word_spans

GRAM_SIZES = (3, 4)
BITS = 16
#: The bucket of the word pair "the same word again", whatever the word.
REPEATED = 0
DIMENSIONS = 8
#: Training uses at most this many labelled texts.
SAMPLE_ROWS = 3_000
EPOCHS = 4
RATE = 2.0
ACCEPT = 0.3


def features(data: np.ndarray) -> np.ndarray:
    """Buckets of the words, repeated words and n-grams of one block, repeats included."""
    starts, ends = word_spans(data, VISIBLE_BYTES)
    words = SpanHasher(data)(starts, ends)
    again = np.full(np.count_nonzero(words[1:] == words[:-1]), REPEATED)
    return np.concatenate([to_buckets(words, BITS), again, *(gram_buckets(data, n, BITS) for n in GRAM_SIZES)])


@dataclass
class QualityModel:
    """What inference needs: each bucket's pull on the log-odds of the good class, and the bias.

    The layers after the mean are linear, so a bucket's vector and the softmax
    weights fold into this one number.
    """

    pull: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for data in byte_blocks(text):
            found = features(data)
            total += float(self.pull[found].sum(dtype=np.float64))
            count += len(found)
        return float(1 / (1 + np.exp(-(total / max(1, count) + self.bias))))


def fit_quality(rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = EPOCHS,
                rate: float = RATE, seed: int = 7) -> QualityModel:
    """Train on (buckets, their shares of the text, label 0 or 1) per text.

    Without both labels the model answers with the share of label 1, or 0.5
    where there is none at all.
    """
    labels = np.array([r[2] for r in rows])
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BITS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, 2), dtype=np.float32)
    bias = np.array([np.log(1 - prior), np.log(prior)], dtype=np.float32)
    steps, done = epochs * len(rows), 0
    if len(set(labels)) == 2:
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                buckets, shares, label = rows[i]
                now = rate * (1 - done / steps)
                done += 1
                mean = shares @ vectors[buckets]
                out = mean @ weights + bias
                out = np.exp(out - out.max())
                slope = out / out.sum()
                slope[label] -= 1
                back = weights @ slope
                weights -= now * 0.1 * np.outer(mean, slope)
                bias -= now * 0.01 * slope
                vectors[buckets] -= (now * 50 * shares)[:, None] * back
    lean = weights[:, 1] - weights[:, 0]
    return QualityModel(vectors @ lean, float(bias[1] - bias[0]))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn ``labels`` (doc_id, quality) from the texts of ``docs``, at most ``rows`` of them.

    The rows are picked by a hash of doc_id; the driver gets their hashed
    features, never their texts.
    """
    picked = (labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text in frame["text"]:
                counts = np.zeros(1 << BITS, dtype=np.int64)
                for data in byte_blocks(text):
                    counts += np.bincount(features(data), minlength=1 << BITS)
                used = np.flatnonzero(counts)
                out.append((used.astype(np.uint16).tobytes(),
                            (counts[used] / max(1, counts.sum())).astype(np.float32).tobytes()))
            yield pd.DataFrame({"quality": frame["quality"], "buckets": [o[0] for o in out],
                                "shares": [o[1] for o in out]})

    found = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("quality", "text")
             .mapInPandas(hashed, "quality int, buckets binary, shares binary").collect())
    return fit_quality([(np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32), r["quality"])
                        for r in found])


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """The chance, 0 to 1, that the text in column ``text`` is good; null counts as empty."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return score("text")


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of them is held out of training to measure the model."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    model = train_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_score(docs, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``ACCEPT`` or more."""
    model = train_quality(docs, labels)
    return docs.where(quality_score(docs, model) >= ACCEPT)
