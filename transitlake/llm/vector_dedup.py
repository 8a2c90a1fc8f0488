"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets a string of random hyperplane signs, and the
vectors are sorted by it.  Near-duplicates share long beginnings and so stand
close together, where a sliding window compares them exactly.  What one order
separates another brings together; the links of all passes are united.

Where many vectors point the same way they share long beginnings too, and a
window covers fewer of them.  So each pass measures, per vector, how likely it
was to meet a near-duplicate; vectors that may have missed one take further
passes, and the last of them are all compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path
from transitlake.sources.tables import read_table

from .components import EDGE_SCHEMA, connected_components, forest

SIMILARITY = 0.98
#: Rows compared with each other at a time; each row meets at least this many before it in the order.
WINDOW = 1024
#: Signs per pass, sorted as one string.
SIGN_BITS = 63
#: The accepted chance that a pair at the similarity limit never meets in any pass.
MISS = 1e-4
#: A group with more distinct vectors than this is compared in pieces.
PIECE = 4096


def unit_rows(vectors: pd.Series | list) -> np.ndarray:
    """The vectors as rows of length one, in double precision."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sign_agreement(similarity: float) -> float:
    """The chance that two vectors of this similarity are on the same side of a random plane."""
    return 1 - math.acos(similarity) / math.pi


def passes_needed(rows: int, similarity: float = SIMILARITY, window: int = WINDOW, miss: float = MISS) -> int:
    """How many orders a round takes: enough for vectors spread evenly in all directions.

    Two vectors meet if their signs agree until only a window's worth of rows
    shares them, which takes about log2(rows / window) signs if each sign
    halves the rows.
    """
    meet = sign_agreement(similarity) ** (math.log2(max(rows, 2 * window) / window) + 1)
    return max(2, math.ceil(math.log(miss) / math.log(1 - meet)))


def _signs(passes: int, seed: int):
    """Adds, per vector, the sign string of each pass as a non-negative long."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes: dict[int, np.ndarray] = {}
        for frame in frames:
            sizes = frame["embedding"].map(len)
            for size, part in frame.groupby(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).normal(size=(size, passes * SIGN_BITS))
                above = (unit_rows(part["embedding"]) @ planes[size] > 0).reshape(len(part), passes, SIGN_BITS)
                keys = above @ (1 << np.arange(SIGN_BITS - 1, -1, -1, dtype=np.int64))
                yield part.assign(size=size, keys=list(keys))
    return run


def log_misses(order: pd.DataFrame, similarity: float, window: int) -> np.ndarray:
    """Per row of a sorted part, the log of the chance that a near-duplicate was not in its window.

    Rows that share more signs with a row than the ends of its window do lie
    inside the window.  The ends of the part are taken as ends of the window,
    since what lies beyond them was not compared.
    """
    group = order.groupby(["pass", "label", "size"], sort=False).ngroup().to_numpy()
    sign, at = order["sign"].to_numpy(), np.arange(len(order))
    needed = np.zeros(len(order))
    for end in (np.maximum(at - window, 0), np.minimum(at + window, len(order) - 1)):
        shared = SIGN_BITS - np.frexp((sign ^ sign[end]).astype(np.float64))[1]
        # Rows with all signs in common stand in no useful order.
        signs = np.where(shared == SIGN_BITS, np.inf, shared + 1)
        needed = np.maximum(needed, np.where(group == group[end], signs, 0))
    return np.log(np.maximum(1 - sign_agreement(similarity) ** needed, 1e-30))


def _sliding_links(similarity: float, window: int):
    """Link close vectors among rows sorted by pass, label, vector length and signs.

    Gives links (src, dst) and, per row and pass, its vector as src with ``log_miss``.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, seen = None, []
        for frame in frames:
            seen.append(frame[["pass", "label", "size", "sign", "vec_id"]])
            for at in range(0, len(frame), window):
                rows = frame.iloc[at:at + window]
                both = rows if held is None else pd.concat([held, rows], ignore_index=True)
                ids = both["vec_id"].to_numpy()
                for _, place in both.groupby(["pass", "label", "size"], sort=False).indices.items():
                    unit = unit_rows(both["embedding"].iloc[place])
                    a, b = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
                    if len(a):
                        src, dst = forest(ids[place[a]], ids[place[b]])
                        yield pd.DataFrame({"src": src, "dst": dst, "log_miss": None})
                held = both.iloc[-window:]
        if seen:
            order = pd.concat(seen, ignore_index=True)
            yield pd.DataFrame({"src": order["vec_id"], "dst": None, "log_miss": log_misses(order, similarity, window)})
    return run


def _all_links(similarity: float, strip: int = 512):
    """Link close vectors of two pieces of a label (or of one, on side 0)."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids, side = frame["vec_id"].to_numpy(), frame["side"].to_numpy()
        found = [(ids[:0], ids[:0])]
        for place in frame.groupby(["label", frame["embedding"].map(len)]).indices.values():
            unit = unit_rows(frame["embedding"].iloc[place])
            left, right = np.nonzero(side[place] <= 0)[0], np.nonzero(side[place] >= 0)[0]
            for at in range(0, len(left), strip):
                rows = left[at:at + strip]
                a, b = np.nonzero(unit[rows] @ unit[right].T >= similarity)
                if len(a):
                    found.append(forest(ids[place[rows[a]]], ids[place[right[b]]]))
        src, dst = map(np.concatenate, zip(*found))
        return pd.DataFrame({"src": src, "dst": dst})
    return run


def _in_pieces(rows: DataFrame, group: str, piece: int) -> DataFrame:
    """``rows`` dealt out so that each two of a group meet in one (pack, low, high).

    A group is cut into pieces of about ``piece`` rows, and each row is copied
    to all pairs of its piece; ``side`` says which of the two pieces it is from.
    Small groups share packs, so one call compares about a piece's worth of rows.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / piece).alias("pieces"))
    packs = F.lit(rows.count() // piece + 1)
    pack = F.when(F.col("pieces") > 1, F.col(group)).otherwise(-1 - F.pmod(F.xxhash64(group), packs))
    return (rows.join(sizes, group).withColumn("mine", F.pmod(F.xxhash64("vec_id"), "pieces"))
            .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
            .select(*rows.columns, pack.alias("pack"), F.least("mine", "other").alias("low"),
                    F.greatest("mine", "other").alias("high"),
                    F.signum(F.col("mine") - F.col("other")).cast("int").alias("side")))


def vector_links(vectors: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW,
                 piece: int = PIECE, seed: int = 11) -> DataFrame:
    """Links (src, dst) that connect the near-duplicates among distinct ``vectors`` (vec_id, label, embedding).

    A vector leaves after the round that brings its chance of a missed
    near-duplicate under ``MISS``; a pair is lost only if it was missed while
    one of the two was there.  Once comparing all that are left costs no more
    than the passes so far, that is done, so the work ends for any data.
    """
    spark = vectors.sparkSession
    order = ["pass", "label", "size", "sign", "vec_id"]
    left, count = vectors.select("vec_id", "label", "embedding", F.lit(0.0).alias("log_miss")), vectors.count()
    done, links = 0, None
    while links is None or count > 2 * done * 3 * window:
        passes = passes_needed(count, similarity, window)
        found = materialize(
            left.select("vec_id", "label", "embedding")
            .mapInPandas(_signs(passes, seed + done),
                         "vec_id long, label long, embedding array<double>, size int, keys array<long>")
            .select("vec_id", "label", "embedding", "size", F.posexplode("keys").alias("pass", "sign"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInPandas(_sliding_links(similarity, window), EDGE_SCHEMA + ", log_miss double"),
            scratch_path(spark, "vector-links"))
        edges = found.where("dst is not null").select("src", "dst")
        links = edges if links is None else links.union(edges)
        missed = found.where("dst is null").groupBy(F.col("src").alias("vec_id")).agg(F.sum("log_miss").alias("more"))
        left = materialize(
            left.join(missed, "vec_id").withColumn("log_miss", F.col("log_miss") + F.col("more")).drop("more")
            .where(F.col("log_miss") > math.log(MISS)), scratch_path(spark, "vectors-left"))
        count, done = left.count(), done + passes
    if count:
        links = links.union(_in_pieces(left.drop("log_miss"), "label", piece).groupBy("pack", "low", "high")
                            .applyInPandas(_all_links(similarity), EDGE_SCHEMA))
    return links


def _count_links(similarity: float):
    """Each vector's links to the rows of its group's other piece (or its own, on side 0)."""
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        unit, copies, side = unit_rows(frame["embedding"]), frame["copies"].to_numpy(), frame["side"].to_numpy()
        links = np.zeros(len(frame), dtype=np.int64)
        for place in frame.groupby("component").indices.values():
            left, right = place[side[place] <= 0], place[side[place] >= 0]
            close = unit[left] @ unit[right].T >= similarity
            links[left] += close @ copies[right]
            if side[place[0]] != 0:
                links[right] += copies[left] @ close
        return pd.DataFrame({"vec_id": frame["vec_id"], "links": links})
    return run


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY, window: int = WINDOW,
                           piece: int = PIECE, seed: int = 11) -> DataFrame:
    """Group the rows of ``vectors`` (vec_id, embedding, label) that are nearly parallel.

    Returns, per row: vec_id, n_links (other vectors with the same label and a
    cosine of ``similarity`` or more), component_id (the smallest vec_id that
    links reach) and kept (whether that is the row itself).  Vectors that are
    null, empty or zero, that hold a null or non-finite number, or whose label
    is null link with nothing; so do vectors of different lengths.  Rows that
    share a vec_id are vectors of their own and count as each other's links.

    Equal vectors are compared once.  The passes find the groups; links are
    then counted exactly within each group, in pieces of ``piece`` vectors, so
    a large group is spread over many tasks.
    """
    spark = vectors.sparkSession
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    distinct = materialize(
        rows.where(usable).groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        scratch_path(spark, "vectors"))
    parts = connected_components(vector_links(distinct, similarity, window, piece, seed))

    members = materialize(distinct.join(parts, F.col("vec_id") == F.col("node")).drop("node"),
                          scratch_path(spark, "vector-groups"))
    pairs = _in_pieces(members.select("vec_id", "copies", "embedding", "component"), "component", piece)
    counted = (pairs.groupBy("pack", "low", "high").applyInPandas(_count_links(similarity), "vec_id long, links long")
               .groupBy("vec_id").agg(F.sum("links").alias("links")))

    classes = (distinct.join(parts, F.col("vec_id") == F.col("node"), "left").drop("node")
               .join(counted, "vec_id", "left")
               .select("label", "embedding", F.coalesce("links", "copies").alias("links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    found = (rows.where(usable).join(classes, ["label", "embedding"])
             .select("vec_id", (F.col("links") - 1).alias("n_links"), "component_id"))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, at a cosine of 0.98."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
