"""Find benchmark items inside documents.

A document is looked at through windows as long as an item.  Windows and items
get SimHash fingerprints of their five-word shingles.  Fingerprints are cut
into blocks, and two within the radius always agree in some block but for one
bit, so an index on blocks finds all of them.  Those found are verified by the
weighted similarity of their shingles.

Only windows that could be similar are made.  The places of a document whose
shingle occurs in the item are marked; a similar window holds many marks, in
any order, and one that starts at a mark, or ends with the document, is at least
as similar as those just before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path
from transitlake.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
FINGERPRINT_BITS = 64
#: Bits per block of the fingerprint; with one bit of tolerance each, blocks find a distance of 2 * blocks - 1.
BLOCK_WIDTHS = (6, 6, 6, 6, 5, 5, 5, 5, 5, 5, 5, 5)
RADIUS = 2 * len(BLOCK_WIDTHS) - 1
#: Up to this many rows the items' shingles are sent to every executor; beyond it they are joined by shuffle.
BROADCAST_ROWS = 2_000_000


def shingle_hashes(text: Column) -> Column:
    """Hashes of all runs of five words (letters and digits, lower case), in order; empty if there are fewer."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    # The word hashes are bound to a lambda variable, so that they are computed once per text.
    return F.flatten(F.transform(F.array(hashes), lambda h: F.when(
        F.size(h) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE_WORDS),
                    lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(SHINGLE_WORDS)))),
    ).otherwise(F.array().cast("array<bigint>"))))


def simhash(shingles: Column) -> Column:
    """The fingerprint of an array of hashes: a bit is set where over half of them have it."""
    def bit(b: Column) -> Column:
        ones = F.aggregate(shingles, F.lit(0).cast("bigint"),
                           lambda total, h: total + F.call_function("shiftright", h, b).bitwiseAND(F.lit(1)))
        return F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("bigint"), b)
                      ).otherwise(F.lit(0).cast("bigint"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(FINGERPRINT_BITS - 1)), bit)
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda all_bits, b: all_bits.bitwiseOR(b))


def numbered(shingles: Column) -> Column:
    """Each hash with how often it came before, so that sets of these stand for weighted shingles."""
    return F.transform(shingles, lambda h, i: F.xxhash64(h, F.size(F.filter(F.slice(shingles, 1, i), lambda x: x == h))))


def _blocks(fingerprint: Column, tolerant: bool) -> Column:
    """Array of (block, value); with ``tolerant`` also every value that differs in one bit."""
    out, start = [], 0
    for block, width in enumerate(BLOCK_WIDTHS):
        value = F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
        flips = [0, *(1 << k for k in range(width))] if tolerant else [0]
        out += [F.struct(F.lit(block).alias("block"), value.bitwiseXOR(F.lit(f)).alias("value")) for f in flips]
        start += width
    return F.array(*out)


def window_starts(marks: Column, length: Column, similarity: float) -> Column:
    """Where windows of ``length`` shingles start that can reach ``similarity`` with an item.

    ``marks`` are the places (at, shingle) of the item's shingles in a document,
    in order.  A window needs so many marks that the last of them, counted from
    its start, must still lie inside it.  In text that repeats itself, a window
    that only swaps a shingle for an equal one is left out, since the one before
    it is as similar.
    """
    needed = F.ceil(F.lit(similarity) * length - 1e-9).cast("int")

    def fits(mark: Column, i: Column) -> Column:
        last, before, after = (F.get(marks, i + k) for k in (needed - 1, F.lit(-1), length - 1))
        repeats = ((i > 0) & (before["at"] == mark["at"] - 1) & (after["at"] == mark["at"] + length - 1)
                   & (before["shingle"] == after["shingle"]))
        return (last["at"] < mark["at"] + length) & ~F.coalesce(repeats, F.lit(False))
    return F.transform(F.filter(marks, fits), lambda mark: mark["at"])


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Where documents repeat benchmark items.

    Returns doc_id, item_id, similarity, start (the number of words before the
    passage) and n_words, one row per document and item: the most similar
    window, the first of equals.  Similarity is the weighted Jaccard of
    five-word shingles: the occurrences in common over those in either.

    Null texts and texts or items under five words have no shingle and match
    nothing.  Repeated rows give one result.  Rows without a doc_id or item_id
    are left out, since a result could not name them.  Other columns are not
    read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = materialize(
        benchmark.select("item_id", shingle_hashes(F.col("text")).alias("shingles"))
        .where("item_id is not null and size(shingles) > 0").distinct()
        .select("*", F.size("shingles").alias("length"), simhash(F.col("shingles")).alias("fp"),
                numbered(F.col("shingles")).alias("weighted")),
        scratch_path(spark, "benchmark-items"))

    places = items.select("item_id", "length", F.explode(F.array_distinct("shingles")).alias("shingle"))
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    marks = (docs.select("doc_id", shingle_hashes(F.col("text")).alias("shingles"))
             .select("doc_id", F.posexplode("shingles").alias("at", "shingle"))
             .join(places, "shingle").groupBy("doc_id", "item_id", "length")
             .agg(F.array_sort(F.collect_set(F.struct("at", "shingle"))).alias("marks")))
    windows = materialize(
        marks.select("doc_id", "length", F.explode(window_starts(F.col("marks"), F.col("length"), similarity)).alias("start"))
        .distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("windows")),
        scratch_path(spark, "benchmark-windows"))

    # A window that would reach beyond the document ends with it.
    start = F.greatest(F.lit(0), F.least("w.start", F.size("shingles") - F.col("w.length")))
    cut = (docs.join(windows, "doc_id").select("doc_id", shingle_hashes(F.col("text")).alias("shingles"), F.explode("windows").alias("w"))
           .select("doc_id", start.alias("start"), "w.length", F.slice("shingles", start + 1, F.col("w.length")).alias("shingles")))
    prints = materialize(cut.select("*", simhash(F.col("shingles")).alias("fp")), scratch_path(spark, "benchmark-prints"))

    index = items.select("item_id", "length", F.col("fp").alias("item_fp"),
                         F.explode(_blocks(F.col("fp"), True)).alias("b")).select("item_id", "length", "item_fp", "b.*")
    near = (prints.select("doc_id", "start", "length", "fp", F.explode(_blocks(F.col("fp"), False)).alias("b"))
            .select("doc_id", "start", "length", "fp", "b.*").join(index, ["length", "block", "value"])
            .where(F.bit_count(F.col("fp").bitwiseXOR(F.col("item_fp"))) <= RADIUS)
            .select("doc_id", "start", "length", "item_id").distinct())
    common = F.size(F.array_intersect("weighted", "item_weighted"))
    alike = common / (F.size("weighted") + F.size("item_weighted") - common)
    return (near.join(prints.select("doc_id", "start", "length", numbered(F.col("shingles")).alias("weighted")),
                      ["doc_id", "start", "length"])
            .join(items.select("item_id", F.col("weighted").alias("item_weighted")), "item_id")
            .select("doc_id", "item_id", alike.alias("similarity"), "start",
                    (F.size("weighted") + SHINGLE_WORDS - 1).alias("n_words"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n_words")).alias("m"))
            .select("doc_id", "item_id", "m.similarity", (-F.col("m.back")).alias("start"), "m.n_words"))


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contaminated_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark passage."""
    found = contaminated_passages(docs, benchmark).select(F.col("doc_id").alias("leaked_doc")).distinct()
    return docs.join(found, docs["doc_id"] == found["leaked_doc"], "left_anti")
