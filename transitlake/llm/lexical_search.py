"""Rank all documents for many text queries at once, sharing the work between queries.

A document's score for an item is a sum over the item's terms, so terms that
several items share need adding up once.  Shared sets of terms are mined from
the items and joined pair by pair into a graph: each node is the partial score
of a set, made from two smaller ones, and an item adds up the few nodes that
cover its terms.  Every document passes through the graph once, in batches of
many documents, and each task keeps only its best ones per item.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path
from transitlake.sources.tables import read_table

from .text_features import small_batches

TOP = 10
#: Terms of all items that are searched in one pass over the documents; more items take more passes.
PASS_TERMS = 50_000
#: An item's most widespread sets that are considered for sharing in a round.  It bounds the mining, not the result.
SHARED_SETS = 64
#: Partial scores held at a time; it sets how many documents are scored together.
PARTIAL_SCORES = 4_000_000
#: In a byte string, letters, digits and all non-ASCII characters belong to terms; A to Z become lower case.
_TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8; none for null."""
    return text.encode("utf-8").translate(_TERM_BYTES).split() if text else []


class SharingGraph:
    """How the scores of ``items`` (sets of term numbers) are added up with shared steps.

    ``first`` gives each term's set among the ``n_first`` initial ones, ``joins``
    the two sets that each further one unites, and ``parts`` the sets that make up an item.
    """

    def __init__(self, items: list[set[int]]):
        holders = defaultdict(list)
        for number, terms in enumerate(items):
            for term in terms:
                holders[term].append(number)
        # Terms found in exactly the same items are one set from the start.
        sets: dict[tuple, int] = {}
        self.first = {term: sets.setdefault(tuple(found), len(sets)) for term, found in holders.items()}
        self.n_first = len(sets)
        self.parts: list[set[int]] = [set() for _ in items]
        spread = {}
        for found, node in sets.items():
            spread[node] = len(found)
            for number in found:
                self.parts[number].add(node)
        self.joins: list[tuple[int, int]] = []
        while self._share(spread):
            pass

    def _share(self, spread: dict[int, int]) -> bool:
        """Unite pairs of sets that occur together in several items, the most frequent first; False if there are none."""
        together = Counter()
        for parts in self.parts:
            shared = sorted((n for n in parts if spread[n] > 1), key=lambda n: (-spread[n], n))[:SHARED_SETS]
            together.update(combinations(sorted(shared), 2))
        partner = {}
        for (a, b), n in sorted(together.items(), key=lambda x: (-x[1], x[0])):
            if n < 2:
                break
            if a not in partner and b not in partner:
                node = self.n_first + len(self.joins)
                self.joins.append((a, b))
                partner[a] = partner[b] = (a, b, node)
                spread[node] = n
        for parts in self.parts:
            for a, b, node in {partner[n] for n in parts if n in partner}:
                if a in parts and b in parts:
                    parts -= {a, b}
                    parts.add(node)
        return bool(partner)

    def scores(self, docs: np.ndarray, terms: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
        """Items by documents: the sum of ``values`` (one per document and term) over each item's terms."""
        partial = np.zeros((self.n_first + len(self.joins), n_docs), dtype=np.int64)
        np.add.at(partial, (terms, docs), values)
        for node, (a, b) in enumerate(self.joins, self.n_first):
            np.add(partial[a], partial[b], out=partial[node])
        return np.stack([partial[sorted(parts)].sum(axis=0) for parts in self.parts])


def _count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n (terms with repeats), and number and occurrences of each term that is in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                words = terms_of(text.as_py())
                found = {known[w]: n for w, n in Counter(words).items() if w in known}
                sizes.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])
    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _best(items: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the rows given, the ``top`` ones of each item."""
    order = np.lexsort((ids, -scores, items))
    items, ids, scores = items[order], ids[order], scores[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    return items[place < top], ids[place < top], scores[place < top]


def _rank(docs: DataFrame, items: dict[int, set[bytes]], top: int) -> DataFrame:
    """item_id, doc_id, score: each task's best documents for every item."""
    numbers: dict[bytes, int] = {}
    graph = SharingGraph([{numbers.setdefault(t, len(numbers)) for t in sorted(terms)} for terms in items.values()])
    spark = docs.sparkSession
    with small_batches(spark):
        counted = materialize(_count_terms(docs, numbers), scratch_path(spark, "search-terms"))
    n_docs, n_terms = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weight, first = np.zeros(len(numbers), dtype=np.int64), np.zeros(len(numbers), dtype=np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    for term, node in graph.first.items():
        first[term] = node
    shared = spark.sparkContext.broadcast((graph, weight, first, np.array(list(items), dtype=np.int64)))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, weight, first, item_ids = shared.value
        best = (np.zeros(0, dtype=np.int64),) * 3
        step = max(1, PARTIAL_SCORES // (graph.n_first + len(graph.joins) + len(item_ids)))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            ids, sizes = (batch.column(c).to_numpy() for c in ("doc_id", "n"))
            found = batch.column("terms")
            terms, counts = found.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            docs = np.repeat(np.arange(len(ids)), found.value_lengths().to_numpy())
            length = 100 - 90 + 90 * sizes * n_docs // n_terms
            values = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
            scores = graph.scores(docs, first[terms], values, len(ids))
            # A document below an item's worst one kept so far cannot enter.
            worst = np.ones(len(item_ids), dtype=np.int64)
            kept = np.bincount(best[0], minlength=len(item_ids)) == top
            last = np.searchsorted(best[0], np.arange(len(item_ids)), side="right") - 1
            worst[kept] = best[2][last[kept]]
            item, doc = np.nonzero(scores >= worst[:, None])
            best = _best(*(np.concatenate(x) for x in zip(best, (item, ids[doc], scores[item, doc]))), top)
        yield pa.RecordBatch.from_arrays([pa.array(item_ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                         names=["item_id", "doc_id", "score"])
    return counted.where("size(terms) > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def _passes(items: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The items' terms, as many items at a time as ``PASS_TERMS`` allows."""
    block: dict[int, set[bytes]] = {}
    size = 0
    for item_id, text in items.orderBy("item_id").toLocalIterator():
        terms = set(terms_of(text))
        if block and item_id not in block and size + len(terms) > PASS_TERMS:
            yield block
            block, size = {}, 0
        if terms:
            size += len(terms)
            block.setdefault(item_id, set()).update(terms)
    if block:
        yield block


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id, score: the ``top`` documents of every item, best first, ties by doc_id.

    ``docs`` has doc_id and text, ``items`` item_id and text.  The score adds up,
    over the item's different terms, the term's rarity times its saturated
    frequency in the document, less for long documents, in whole numbers.

    Only scores above 0 are returned, so items without terms, and documents
    that share none, do not appear.  Null and empty texts have no terms.  Rows
    without an id are left out.  Several rows of one item_id form one item;
    repeated documents are ranked one by one.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    found = None
    for block in _passes(items.select("item_id", "text").where("item_id is not null")):
        ranked = _rank(docs, block, top)
        found = ranked if found is None else found.union(ranked)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
