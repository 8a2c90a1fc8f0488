"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards of bounded size.  Each shard gets a graph of
near and diverse neighbours (see ``neighbour_graph``); every query walks every
shard's graph, and its best results are put together.

Graphs need distances, so each vector gets one more component that brings it
to the length of the shard's longest.  Then the nearest vector is the one with
the largest inner product.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path
from transitlake.sources.tables import read_table

from .neighbour_graph import BATCH, beam_search, build_graph

NEIGHBOURS = 20
#: Candidates a query keeps in each shard; more find more of the true neighbours.
BEAM = 160
#: Rows per shard.  Shards grow with the table, as every query visits all of them, up to what a task can hold.
SHARD_ROWS = (8_192, 200_000)
SHARDS = 1_000
#: Queries that visit a shard in one task.
QUERY_ROWS = 8_192


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and hold only finite numbers."""
    return (F.coalesce(F.size(vector) > 0, F.lit(False))
            & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
            & F.exists(vector, lambda x: x != 0))


def _dealt(parts: int) -> Column:
    """A part for each row by its place, so that rows that are alike spread evenly."""
    return F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int")


def _index_shard(copies: int):
    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        """One shard's graph, packed: its different vectors and the smallest ids of each."""
        frame = frame.sort_values("vec_id")
        vectors, ids = np.stack(frame["embedding"]).astype(np.float64), frame["vec_id"].to_numpy()
        different, node = np.unique(vectors, axis=0, return_inverse=True)
        order = np.argsort(node.ravel(), kind="stable")
        node = node.ravel()[order]
        place = np.arange(len(node)) - np.searchsorted(node, node)
        members = np.full((len(different), copies), -1)
        filled = np.zeros(members.shape, dtype=bool)
        few = place < copies
        members[node[few], place[few]] = ids[order[few]]
        filled[node[few], place[few]] = True
        scale = np.abs(different).max()
        squares = np.einsum("ij,ij->i", different / scale, different / scale)
        longest = squares.max()
        lifted = np.column_stack([different / scale, np.sqrt(np.maximum(longest - squares, 0))]) / np.sqrt(longest)
        graph, starts = build_graph(lifted.astype(np.float32))
        packed = io.BytesIO()
        np.savez(packed, vectors=different, members=members, filled=filled, lifted=lifted.astype(np.float32),
                 graph=graph.astype(np.int32), starts=starts)
        return pd.DataFrame({"shard": [key[0]], "size": [key[1]], "packed": [packed.getvalue()]})
    return run


def build_index(vectors: DataFrame, top: int = NEIGHBOURS) -> DataFrame:
    """The graphs of all usable rows of ``vectors`` (vec_id, embedding): shard, size (of its vectors) and packed.

    The index serves searches for up to ``top`` neighbours.  It is written to
    the shared checkpoint folder.
    """
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    total, (least, most) = rows.count(), SHARD_ROWS
    shards = max(1, round(total / min(most, max(least, total // SHARDS))))
    # An equal vector is worth one node, and no search needs more than its ``top`` smallest ids beside the query's own.
    return materialize(rows.select("*", _dealt(shards).alias("shard"), F.size("embedding").alias("size"))
                       .groupBy("shard", "size").applyInPandas(_index_shard(top + 1), "shard int, size int, packed binary"),
                       scratch_path(vectors.sparkSession, "vector-index"))


def _search_shard(top: int, beam: int):
    def run(graphs: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
        if len(graphs) and len(queries):
            with np.load(io.BytesIO(graphs["packed"].iloc[0])) as index:
                vectors, members, filled, lifted, graph, starts = (
                    index[k] for k in ("vectors", "members", "filled", "lifted", "graph", "starts"))
            width = max(beam, top + 1)
            for at in range(0, len(queries), BATCH):
                part = queries.iloc[at:at + BATCH]
                own = part["query_id"].to_numpy()
                asked = np.stack(part["embedding"]).astype(np.float64)
                flat = np.column_stack([asked / np.abs(asked).max(axis=1, keepdims=True), np.zeros(len(asked))])
                flat /= np.linalg.norm(flat, axis=1, keepdims=True)
                nodes, _ = beam_search(lifted, graph, starts, flat.astype(np.float32), width)
                scores = np.where(nodes >= 0, np.einsum("ijk,ik->ij", vectors[nodes], asked), -np.inf)
                best = np.argsort(-scores, axis=1, kind="stable")[:, :2 * top + 1]
                nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
                ids = members[nodes]
                valid = filled[nodes] & (nodes >= 0)[:, :, None] & (ids != own[:, None, None])
                row, place, copy = np.nonzero(valid)
                hits = pd.DataFrame({"query_id": own[row], "vec_id": ids[row, place, copy], "score": scores[row, place], "row": row})
                found.append(hits.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("row").head(top)
                             .drop(columns="row"))
        return pd.concat(found)
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = NEIGHBOURS, beam: int = BEAM,
                    index: DataFrame | None = None) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: for each of ``queries`` the ``top`` rows of ``vectors`` found.

    Both have vec_id and embedding.  The score is the inner product in double
    precision; the largest come first, ties by smaller vec_id.  A query doesn't
    find rows with its own vec_id.  Vectors that are null, empty or zero, or
    that hold a null or non-finite number, take no part, nor do rows without a
    vec_id; vectors of different sizes don't meet.  Equal vectors under several
    ids are all candidates.  Other columns are not read.

    Pass an ``index`` from ``build_index`` to search the same vectors again.
    """
    index = build_index(vectors, top) if index is None else index
    asked = (queries.select(F.col("vec_id").alias("query_id"), "embedding")
             .where(F.col("query_id").isNotNull() & usable(F.col("embedding"))))
    blocks = asked.count() // QUERY_ROWS + 1
    shards = index.agg(F.max("shard")).first()[0] or 0
    asked = (asked.select("*", F.size("embedding").alias("size"), _dealt(blocks).alias("block"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards)))))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keys = ["shard", "size", "block"]
    found = (index.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(_search_shard(top, beam), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The neighbours of every twentieth embedding among all embeddings."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
