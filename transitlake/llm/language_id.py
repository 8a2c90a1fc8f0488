"""Language identification in two steps: the family first, then the language within it.

Families are told apart by one-versus-rest linear support vector machines, the
languages of a family by one-versus-one machines that vote.  All of them read
the same histogram of hashed byte n-grams of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

from .text_features import byte_blocks, gram_buckets

#: Families of common languages, by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
UNDETERMINED = "und"
GRAM_SIZES = (2, 3, 4)
BITS = 13
#: Training uses at most this many texts of each language.
SAMPLE_PER_LANGUAGE = 600
_LETTER = regex.compile(r"\p{L}")


def histogram(text: str | None) -> np.ndarray:
    """Square roots of the n-grams' shares, one place per bucket; its length is 1 unless empty."""
    counts = np.zeros(1 << BITS, dtype=np.int64)
    for data in byte_blocks(text, lower=True):
        for size in GRAM_SIZES:
            counts += np.bincount(gram_buckets(data, size, BITS), minlength=1 << BITS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-4) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine with squared hinge loss.

    Both classes carry the same total weight.  Accelerated gradient descent
    from zero, so equal input gives an equal model.
    """
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    w = np.zeros(x.shape[1] + 1, dtype=np.float32)
    ahead, rate = w.copy(), 0.2
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead[:-1] + ahead[-1])) * y * share
        slope = np.append(-2 * (slack @ x), -2 * slack.sum()) + penalty * ahead
        new = (ahead - rate * slope).astype(np.float32)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """``families`` maps each family to its languages, ``rest`` and ``pairs`` name the machines' columns."""

    families: dict[str, list[str]]
    machines: np.ndarray
    rest: dict[str, int]
    pairs: dict[tuple[str, str], int]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not _LETTER.search(text) or not self.families:
            return UNDETERMINED, 0.0
        margins = histogram(text) @ self.machines[:-1] + self.machines[-1]
        chance = 1 / (1 + np.exp(-4 * margins.astype(np.float64)))
        family, sure = max(((f, chance[k]) for f, k in self.rest.items()), key=lambda p: p[1],
                           default=(next(iter(self.families)), 1.0))
        members = self.families[family]
        votes = {m: 0.0 for m in members}
        for (a, b), k in self.pairs.items():
            if a in votes:
                votes[a] += chance[k]
                votes[b] += 1 - chance[k]
        best = max(members, key=votes.__getitem__)
        return best, float(sure * (votes[best] / (len(members) - 1) if len(members) > 1 else 1.0))


def fit_languages(x: np.ndarray, langs: list[str]) -> LanguageModel:
    """Fit the family machines, then one machine for each pair of languages of a family."""
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes.split()}
    langs = np.array(langs, dtype=object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(family_of.get(lang, lang), []).append(lang)
    machines, rest, pairs = [], {}, {}
    if len(families) > 1:
        for family, members in families.items():
            rest[family] = len(machines)
            machines.append(fit_machine(x, np.isin(langs, members)))
    for members in families.values():
        for a, b in combinations(members, 2):
            pairs[a, b] = len(machines)
            both = np.isin(langs, [a, b])
            machines.append(fit_machine(x[both], langs[both] == a))
    table = np.stack(machines, axis=1) if machines else np.zeros((x.shape[1] + 1, 0), np.float32)
    return LanguageModel(families, table, rest, pairs)


def train_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang), at most ``per_language`` texts of each language.

    The texts are picked by a hash of doc_id, ties by doc_id; only their histograms reach the
    driver.  Rows with a null language or without a letter teach nothing.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("lang is not null")
    picked = (known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= per_language).select("doc_id"))

    def to_histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame = frame[[bool(_LETTER.search(t)) for t in frame["text"]]]
            yield pd.DataFrame({"lang": frame["lang"].astype(object),
                                "x": [histogram(t).astype(np.float16).tobytes() for t in frame["text"]]})

    rows = (known.select("doc_id", "lang", "text").where("text is not null")
            .join(F.broadcast(picked.distinct()), "doc_id").select("lang", "text")
            .mapInPandas(to_histogram, "lang string, x binary").collect())
    x = np.array([np.frombuffer(r["x"], np.float16) for r in rows], dtype=np.float32).reshape(-1, 1 << BITS)
    return fit_languages(x, [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row, from its whole text alone.

    A null text, or one without a letter, is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch]
            yield pd.DataFrame({"lang_pred": pd.Series([f[0] for f in found], dtype=object),
                                "score": pd.Series([f[1] for f in found], dtype="float64")})

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.lang_pred", "p.score")


def language_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out of training to measure it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
