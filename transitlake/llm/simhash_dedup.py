"""Near-duplicate documents by SimHash, found through one-wildcard segment variants.

Two fingerprints that differ in at most three bits have a half of 32 bits that
differs in at most one.  Every fingerprint is therefore filed, for each half
and each bit of it, under the half with that bit blanked out.  Fingerprints
that are close always meet under an equal signature, and only those that meet
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path
from transitlake.sources.tables import read_table

from .components import connected_components, forest
from .text_features import limit_batches

FINGERPRINT_BITS = 64
HASH_SEED = 42
#: A signature with more fingerprints than this is split by further signatures.
CROWD = 2048
#: Shingles hashed at a time, so that a very long text needs no more memory than a short one.
SHINGLE_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of ``text`` as an unsigned number; 0 for null or no words.

    Words are split at ASCII white space and A-Z is lower-cased.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - shingle_words + 1
    ones = np.zeros(FINGERPRINT_BITS, dtype=np.int64)
    for at in range(0, total, SHINGLE_BLOCK):
        block = words[at:at + SHINGLE_BLOCK + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle_words))))
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``text``'s fingerprint as a long with the same bits."""
    @F.pandas_udf("long")
    def udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))
    return udf(text)


def _variants(rows: DataFrame) -> DataFrame:
    """File each fingerprint under its one-wildcard variants.

    ``rows`` has fp, sig, lo and width: the fingerprint, what it already
    shares with the others under ``sig``, and the bits still free to differ.
    Each variant covers one half of those bits and leaves the other half free.
    """
    half = F.expr("width div 2")
    j = F.col("j")
    in_low = j < half
    start = F.when(in_low, F.col("lo")).otherwise(F.col("lo") + half)
    ones = F.expr("shiftleft(1L, width div 2) - 1")
    mask = F.call_function("shiftleft", ones, start).bitwiseAND(
        F.bitwise_not(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lo") + j)))
    return (rows.withColumn("j", F.explode(F.expr("sequence(0, width - 1)")))
            .select("fp", F.xxhash64("sig", "j", F.col("fp").bitwiseAND(mask)).alias("sig"),
                    F.when(in_low, F.col("lo") + half).otherwise(F.col("lo")).cast("int").alias("lo"),
                    half.cast("int").alias("width")))


def _compare(max_distance: int, crowd: int):
    """Link close fingerprints under each signature; rows arrive sorted by signature.

    Yields links (crowded false) and the members of signatures with more than
    ``crowd`` fingerprints (crowded true, passed on as they stream by).
    """
    def close_pairs(sig: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right, at = [], [], np.arange(len(sig))
        step = 1
        while len(at := at[at + step < len(sig)]) and len(at := at[sig[at] == sig[at + step]]):
            near = np.bitwise_count(fp[at] ^ fp[at + step]) <= max_distance
            left.append(fp[at[near]])
            right.append(fp[at[near] + step])
            step += 1
        if not left:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return forest(np.concatenate(left).view(np.int64), np.concatenate(right).view(np.int64))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, streaming = None, None
        for frame in frames:
            if held is not None:
                frame = pd.concat([held, frame], ignore_index=True)
            sig = frame["sig"].to_numpy()
            starts = np.flatnonzero(np.r_[True, sig[1:] != sig[:-1]])
            sizes = np.diff(np.r_[starts, len(sig)])
            crowded = (sizes > crowd) | (sig[starts] == streaming)
            streaming = sig[-1] if crowded[-1] else None
            keep = len(sig) if crowded[-1] else starts[-1]
            held = frame.iloc[keep:]
            busy = np.repeat(crowded, sizes)[:keep]
            done = frame.iloc[:keep]
            src, dst = close_pairs(sig[:keep][~busy], done["fp"].to_numpy()[~busy].view(np.uint64))
            yield pd.DataFrame({"src": src, "dst": dst, "crowded": False, "lo": 0, "width": 0})
            if busy.any():
                rest = done[busy]
                yield pd.DataFrame({"src": rest["fp"], "dst": rest["sig"], "crowded": True,
                                    "lo": rest["lo"], "width": rest["width"]})
        if held is not None and len(held):
            src, dst = close_pairs(held["sig"].to_numpy(), held["fp"].to_numpy().view(np.uint64))
            yield pd.DataFrame({"src": src, "dst": dst, "crowded": False, "lo": 0, "width": 0})
    return run


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 3, crowd: int = CROWD) -> DataFrame:
    """(src, dst) links that connect all distinct ``fp`` within ``max_distance`` (3 at most) bits.

    The links connect everything that close pairs connect, but not every pair
    is listed.  Signatures shared by more than ``crowd`` fingerprints are filed
    again under variants of the half that may still differ; after three such
    steps at most eleven bits are free, so no signature stays larger than that.
    """
    if not 1 <= max_distance <= 3:
        raise ValueError("max_distance must be 1, 2 or 3")
    spark = fingerprints.sparkSession
    rows = fingerprints.select("fp", F.lit(0).cast("long").alias("sig"), F.lit(0).alias("lo"),
                               F.lit(FINGERPRINT_BITS).alias("width"))
    links = None
    for width in (64, 32, 16):
        limit = crowd if width > 16 else max(crowd, 1 << 11)
        found = materialize(
            _variants(rows).repartition("sig").sortWithinPartitions("sig")
            .mapInPandas(_compare(max_distance, limit), "src long, dst long, crowded boolean, lo int, width int"),
            scratch_path(spark, "simhash-links"))
        here = found.where("not crowded").select("src", "dst")
        links = here if links is None else links.union(here)
        rows = found.where("crowded").select(F.col("src").alias("fp"), F.col("dst").alias("sig"), "lo", "width")
        if rows.isEmpty():
            break
    return links


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group the documents whose fingerprints link, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest
    doc_id of the group), one row per row of ``docs``.  Null texts and texts
    without words have fingerprint zero and link like any other.  Rows without
    a doc_id are grouped but never name a group; a group of only such rows has
    a null component_id.  Columns other than doc_id and text are not read.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")),
                         scratch_path(spark, "simhash"))
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    parts = connected_components(fingerprint_links(classes, max_distance))
    linked = (classes.join(parts.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    named = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = linked.join(named, "component").select("fp", "component_id")
    return (prints.join(names, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest doc_id of their group.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay,
    since nothing tells which of them another row would stand for.  Only the
    ids to remove meet the documents again.
    """
    groups = simhash_groups(docs, shingle_words, max_distance)
    copies = (groups.where("doc_id != component_id").select(F.col("doc_id").alias("copied_doc")).distinct())
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    kept = docs.join(copies, docs["doc_id"] == copies["copied_doc"], "left_anti")
    if repeated.isEmpty():
        return kept
    again = repeated.select(F.col("doc_id").alias("repeated_doc"))
    same = kept["doc_id"] == again["repeated_doc"]
    return kept.join(again, same, "left_anti").union(kept.join(again, same, "left_semi").dropDuplicates(["doc_id"]))


def simhash_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
