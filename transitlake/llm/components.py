"""Connected components of large edge lists, without collecting them anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path

EDGE_SCHEMA = "src long, dst long"


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edges (node, smallest node of its part) that connect what ``a``-``b`` connect.

    Labels flow along the edges and are shortened through each other until
    nothing changes, all in arrays.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[u], label[v])
        new = label.copy()
        np.minimum.at(new, u, low)
        np.minimum.at(new, v, low)
        np.minimum.at(new, label[u], low)
        np.minimum.at(new, label[v], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _thin(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        src, dst = forest(frame["src"].to_numpy(), frame["dst"].to_numpy())
        yield pd.DataFrame({"src": src, "dst": dst})


def _lowest(edges: DataFrame) -> DataFrame:
    """Per ``src`` the smallest of itself and its neighbours; combined before the shuffle."""
    return edges.groupBy("src").agg(F.min(F.least("src", "dst")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src long, dst long).

    ``component`` is the smallest node that links reach.  Edges may repeat, in
    either direction; nodes without an edge do not appear.  No edges give no
    rows.

    Each round joins every node's larger neighbours, then its smaller ones, to
    the smallest node beside it, which halves distances; the number of rounds
    grows with the logarithm of the longest chain.  The edges of a round are
    written to the shared checkpoint folder, so a lost executor repeats one
    round at most.  A node with very many edges is reduced on every executor
    first and is the splittable side of the join.
    """
    spark = edges.sparkSession
    current = materialize(
        edges.select("src", "dst").where("src != dst").mapInPandas(_thin, EDGE_SCHEMA).distinct(),
        scratch_path(spark, "components"))
    before = None
    while True:
        both = current.union(current.select("dst", "src")).toDF("src", "dst")
        large = (both.where("dst > src").join(_lowest(both), "src")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())
        low = _lowest(large)
        small = (large.join(low, "src").where("dst > low")
                 .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .union(low.select("src", F.col("low").alias("dst"))).where("src != dst").distinct())
        current = materialize(small, scratch_path(spark, "components"))
        state = current.agg(F.count("*"), F.sum(F.xxhash64("src", "dst") % (1 << 31))).first()
        if state == before:
            break
        before = state
    return (current.groupBy("src").agg(F.min("dst").alias("component"))
            .union(current.select("dst", "dst").distinct())
            .toDF("node", "component"))
