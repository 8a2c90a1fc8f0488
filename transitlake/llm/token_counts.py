"""Token counts of whole texts, from lengths of pre-tokens kept on the map side.

A byte-pair encoding never merges across pre-tokens, so a text's token count
is the sum of its pre-tokens' lengths.  A small table of the frequent ones is
broadcast; the rest are encoded once per worker and remembered there.  Nothing
is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

#: The pre-token pattern of byte-level encodings.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a visible character always begins a pre-token.
WORD_START = re.compile(r" (?=\S)")
#: Below this character all regular-expression engines agree on letters, digits and space.
AGREED = "\u0558"
FREQUENT = 20_000
SAMPLE_ROWS = 2_000
CACHE_ENTRIES = 400_000


class _Lengths(dict):
    """Token counts by string: ``known`` ones, and others once they are computed.

    At ``CACHE_ENTRIES`` the computed ones are forgotten, which bounds memory
    and changes no count.
    """

    def __init__(self, compute, known: dict[str, int]):
        super().__init__(known)
        self.compute, self.known = compute, known

    def __missing__(self, key: str) -> int:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
            self.update(self.known)
        value = self[key] = self.compute(key)
        return value


class TokenCounter:
    """Counts tokens as the tokenizer described by ``definition`` (JSON text) does."""

    def __init__(self, definition: str, frequent: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens") or []]
        splitter = spec.get("pre_tokenizer") or {}
        self.by_word = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                        and not splitter.get("add_prefix_space") and not spec.get("normalizer"))
        self.pre_tokens = _Lengths(self.encoded_length, frequent or {})
        self.words = _Lengths(self.word_length, {})

    def encoded_length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def word_length(self, word: str) -> int:
        if max(word, default="") >= AGREED:
            return self.encoded_length(word)
        return sum(map(self.pre_tokens.__getitem__, PRE_TOKEN.findall(word)))

    def split(self, text: str) -> list[str]:
        first, *rest = WORD_START.split(text)
        return [first, *(" " + word for word in rest)]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.by_word or any(s in text for s in self.special):
            return self.encoded_length(text)
        return sum(map(self.words.__getitem__, self.split(text)))


_counters: dict[str, TokenCounter] = {}


def _worker_counter(key: str, shared) -> TokenCounter:
    """This worker's counter; it outlives tasks, and so do its caches."""
    if key not in _counters:
        _counters.clear()
        _counters[key] = TokenCounter(*shared.value)
    return _counters[key]


def frequent_lengths(docs: DataFrame, definition: str, rows: int = SAMPLE_ROWS,
                     entries: int = FREQUENT) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens in about ``rows`` documents.

    The sample only decides what is looked up without encoding; counts do not
    depend on it.  What reaches the driver is bounded by the sample's own words.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, seen = TokenCounter(definition), Counter()
        for frame in frames:
            for text in frame["text"]:
                seen.update(PRE_TOKEN.findall(text))
        top = [t for t, _ in seen.most_common(entries) if max(t) < AGREED]
        yield pd.DataFrame({"token": pd.Series(top, dtype=object), "seen": [seen[t] for t in top],
                            "length": [counter.encoded_length(t) for t in top]})

    total = docs.count()
    if not total:
        return {}
    sample = docs.select("text").where("text is not null").sample(min(1.0, rows / total), seed=1)
    seen, lengths = Counter(), {}
    for row in sample.mapInPandas(count, "token string, seen long, length int").collect():
        seen[row["token"]] += row["seen"]
        lengths[row["token"]] = row["length"]
    return {token: lengths[token] for token, _ in seen.most_common(entries)}


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``) per row.

    Counts are those of the tokenizer file without begin, end or padding
    tokens; special strings inside a text count as the library treats them by
    default.  A null text counts as empty.  Columns other than doc_id and text
    are not read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(docs, definition)))
    key = uuid.uuid4().hex

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _worker_counter(key, shared)
        for batch in batches:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the byte-level 50k vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
