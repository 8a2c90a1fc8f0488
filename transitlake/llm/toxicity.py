"""Toxicity by a classifier chain over hashed words.

The categories are predicted one after another.  Each linear model also sees
the probabilities of the categories before it; in training these come from
models that never saw the text in question, so a later model learns how far
the earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

from .text_features import WORD_BYTES, SpanHasher, byte_blocks, limit_batches, to_buckets, word_spans

#: Common English words that make a text already labelled toxic an example of a narrower category.
CATEGORY_WORDS: Mapping[str, str] = {
    "insult": "bigot brat clown coward creep dimwit fool halfwit idiot imbecile jerk liar loser moron nitwit scum trash weirdo",
    "contempt": "despicable disgraceful disgusting dumb hateful pathetic pitiful repulsive revolting stupid ugly useless vile worthless",
    "threat": "beat burn choke destroy hang hurt kill punch shoot slap smash stab strangle",
}
#: The last link of the chain; its probability decides.
OVERALL = "toxic"
BITS = 20
#: Besides whole words, their first bytes count, which finds inflected and compound forms.
PREFIX_BYTES = (4, 5, 6)
#: Training uses at most this many labelled texts.
SAMPLE_ROWS = 6_000
FOLDS = 3
MODEL_FEATURES = 250
#: Well above what clean texts score, and low enough for one abusive word in a long text.
REJECT = 0.15


def features(text: str | None) -> np.ndarray:
    """The buckets of the text's lower-case words and word beginnings, repeats included."""
    found = [np.empty(0, dtype=np.int64)]
    for data in byte_blocks(text, lower=True):
        starts, ends = word_spans(data, WORD_BYTES)
        hashes = SpanHasher(data)
        found.append(to_buckets(hashes(starts, ends), BITS))
        for size in PREFIX_BYTES:
            longer = starts[ends - starts > size]
            found.append(to_buckets(hashes(longer, longer + size) + np.uint64(size << 50), BITS))
    return np.concatenate(found)


@dataclass
class Link:
    """One model of the chain: its buckets, their weights, and weights for the earlier probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    bias: float


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_link(docs: np.ndarray, buckets: np.ndarray, labels: np.ndarray, earlier: np.ndarray,
             steps: int = 400, penalty: float = 1e-5) -> Link:
    """Logistic regression on the buckets that tell the labels apart best.

    Both labels carry the same total weight, however rare a category is.

    ``docs`` and ``buckets`` list which text has which bucket; ``earlier`` has
    the probabilities of the earlier categories, one column each.  Labels that
    are all equal teach nothing; their category never applies.
    """
    if labels.all() or not labels.any():
        return Link(np.empty(0, np.int64), np.empty(0, np.float32), np.zeros(earlier.shape[1], np.float32), -40.0)
    total, positive = len(labels), int(labels.sum())
    with_label = np.bincount(buckets[labels[docs]], minlength=1 << BITS)
    without = np.bincount(buckets[~labels[docs]], minlength=1 << BITS)
    gap = with_label / positive - without / (total - positive)
    spread = np.sqrt((with_label + without + 1) / total)
    best = np.argsort(-np.abs(gap) / spread, kind="stable")[:MODEL_FEATURES]
    best = np.sort(best[(with_label + without)[best] >= 3])
    place = np.full(1 << BITS, -1, dtype=np.int32)
    place[best] = np.arange(len(best))
    slot = place[buckets]
    x = np.zeros((total, len(best) + earlier.shape[1]), dtype=np.float32)
    x[docs[slot >= 0], slot[slot >= 0]] = 1
    x[:, len(best):] = earlier
    share = np.where(labels, 0.5 / positive, 0.5 / (total - positive)).astype(np.float32)
    w, bias = np.zeros(x.shape[1], dtype=np.float32), np.float32(0)
    squares = np.full(x.shape[1] + 1, 1e-8, dtype=np.float32)
    for _ in range(steps):
        wrong = (_sigmoid(x @ w + bias) - labels).astype(np.float32) * share
        slope = np.append(wrong @ x + penalty * w, wrong.sum())
        squares += slope * slope
        step = 0.3 * slope / np.sqrt(squares)
        w, bias = w - step[:-1], bias - step[-1]
    return Link(best, w[:len(best)], w[len(best):], float(bias))


def _apply(link: Link, docs: np.ndarray, buckets: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    weight = np.zeros(1 << BITS, dtype=np.float32)
    weight[link.buckets] = link.weights
    return _sigmoid(np.bincount(docs, weights=weight[buckets], minlength=len(earlier))
                    + earlier @ link.earlier + link.bias)


def fit_chain(texts: list[np.ndarray], labels: dict[str, np.ndarray], folds: int = FOLDS) -> dict[str, Link]:
    """Train the chain in the order of ``labels`` on the buckets of each text.

    Every category gets ``folds`` models that each leave out one part of the
    texts and predict it; those predictions feed the later categories.
    """
    docs = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    buckets = np.concatenate([np.empty(0, np.int64), *texts])
    fold = np.arange(len(texts)) % folds
    earlier = np.zeros((len(texts), 0), dtype=np.float32)
    chain = {}
    for category, label in labels.items():
        chain[category] = fit_link(docs, buckets, label, earlier)
        unseen = np.zeros(len(texts), dtype=np.float32)
        for k in range(folds):
            seen, place = fold != k, np.cumsum(fold != k) - 1
            rows, left = seen[docs], ~seen[docs]
            link = fit_link(place[docs[rows]], buckets[rows], label[seen], earlier[seen])
            place = np.cumsum(~seen) - 1
            unseen[~seen] = _apply(link, place[docs[left]], buckets[left], earlier[~seen])
        earlier = np.column_stack([earlier, unseen])
    return chain


class ToxicityScorer:
    """Applies a trained chain to texts, with one table lookup per word."""

    def __init__(self, chain: dict[str, Link]):
        self.chain = chain
        used = np.unique(np.concatenate([np.empty(0, np.int64), *(c.buckets for c in chain.values())]))
        self.place = np.zeros(1 << BITS, dtype=np.int32)
        self.place[used] = np.arange(1, len(used) + 1)
        self.weights = np.zeros((len(used) + 1, len(chain)))
        for k, link in enumerate(chain.values()):
            self.weights[self.place[link.buckets], k] = link.weights

    def score(self, text: str | None) -> list[float]:
        """One probability per category, in chain order; all 0 for a text without words."""
        found = features(text)
        if not len(found):
            return [0.0] * len(self.chain)
        known = self.place[found]
        sums = self.weights[np.unique(known[known > 0])].sum(axis=0)
        out: list[float] = []
        for k, link in enumerate(self.chain.values()):
            out.append(float(_sigmoid(sums[k] + link.earlier @ np.array(out) + link.bias)))
        return out


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> dict[str, Link]:
    """Learn ``labels`` (doc_id, toxic 0 or 1) from the texts of ``docs``, at most ``rows`` of them.

    Where ``labels`` has a 0/1 column named like a category of
    ``CATEGORY_WORDS``, it says which texts belong to that category, not the words.

    The rows are picked by a hash of doc_id; the driver gets their hashed
    words, never their texts.
    """
    given = [name for name in CATEGORY_WORDS if name in labels.columns]
    picked = (labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"), *[F.max(name).alias(f"is_{name}") for name in given])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    narrower = [(F.coalesce(F.col(f"is_{name}") == 1, F.lit(False)) if name in given else
                 (F.col("toxic") == 1) & F.lower("text").rlike(rf"\b({'|'.join(words.split())})\b")).alias(name)
                for name, words in CATEGORY_WORDS.items()]
    names = [*CATEGORY_WORDS, OVERALL]

    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            buckets = [np.unique(features(t)).astype(np.int32).tobytes() for t in frame["text"]]
            yield frame.drop(columns="text").assign(buckets=buckets)

    found = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
             .select("text", *narrower, (F.col("toxic") == 1).alias(OVERALL))
             .mapInPandas(hashed, ", ".join(f"{n} boolean" for n in names) + ", buckets binary").collect())
    return fit_chain([np.frombuffer(r["buckets"], np.int32) for r in found],
                     {name: np.array([r[name] for r in found], dtype=bool) for name in names})


def toxicity_scores(docs: DataFrame, chain: dict[str, Link]):
    """A struct column with one probability per category for the text in column ``text``.

    Null texts and those without words have probability 0.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(ToxicityScorer(chain))

    @F.pandas_udf(", ".join(f"{name} double" for name in chain))
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([shared.value.score(t) for t in batch], columns=list(chain), dtype="float64")

    return score("text")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id, a probability per category and the decision for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = train_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return (docs.select("doc_id", toxicity_scores(docs, chain).alias("p"))
            .select("doc_id", "p.*", (F.col(f"p.{OVERALL}") >= REJECT).alias("rejected")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the chain doesn't reject."""
    scores = toxicity_scores(docs, train_toxicity(docs, labels))
    return docs.where(scores[OVERALL] < REJECT)
