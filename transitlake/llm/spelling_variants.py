"""Group the spelling variants of a corpus's words by walking a trie that is a table.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  The words' trie is an edge table (node, letter, child), and a
frontier table holds states: a word, where it stands in the trie, and the
letters still to read.  Each state makes its one edit in the first step; every
further step reads a letter by a join with the edges.  States that reach the
end of a word are near pairs.

Near words agree in their first or last half, so there are two tries, one of
the words and one of the reversed words, and an edit is only made in the second
half of each.  That keeps the frontier small: few words share half a word.

All joins are hinted to sort and merge.  Tables of words are small on disk, so
Spark would broadcast one for nearly every letter read, and hold them all in
the driver's memory until the walk ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import materialize, scratch_path

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A near word is a word's form if it is this many times as frequent.
RATIO = 5
#: Letters read one by one after an edit; what longer words still have is read in one step, so steps stay few.
LEVELS = 16
#: Marks the end of a word in the trie.
END = "\0"
_PRIME, _BASE = (1 << 61) - 1, 1_000_003_579
_ROWS = 50_000

EDGES = pa.schema([("node", pa.int64()), ("letter", pa.string()), ("replaced", pa.string()), ("child", pa.int64())])
STATES = pa.schema([("id", pa.int64()), ("node", pa.int64()), ("letter", pa.string()), ("own", pa.string()),
                    ("ahead", pa.string()), ("tail", pa.string())])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n (occurrences in all texts), A to Z in lower case, for words that are long and frequent enough."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _prefix_nodes(word: str, root: int) -> list[int]:
    """The trie nodes along ``word``.  Should two prefixes share a number, the final comparison tells them apart."""
    nodes = [root]
    for letter in word:
        nodes.append((nodes[-1] * _BASE + ord(letter) + 1) % _PRIME)
    return nodes


def _tries(word: str) -> tuple[int, list[tuple[str, list[int], list[int]]]]:
    """The word's number, and its path in both tries: letters, nodes, and nodes of what is left after each letter."""
    back = word[::-1]
    ahead, behind = _prefix_nodes(word, 1), _prefix_nodes(back, 2)
    return ahead[-1], [(word, ahead, behind[::-1]), (back, behind, ahead[::-1])]


def _edges(words: Iterator[str]) -> Iterator[tuple]:
    """Edges of the second halves: one letter read; or one replaced and the next read; or all that is left read."""
    for word in words:
        number, tries = _tries(word)
        yield number, "", "", number  # a finished state stays where it is
        for letters, nodes, rest in tries:
            letters, nodes = letters + END, [*nodes, number]
            for at in range(len(word) // 2, len(letters)):
                yield nodes[at], letters[at], "", nodes[at + 1]
                if at < len(word):
                    yield nodes[at], letters[at + 1], letters[at], nodes[at + 2]
                if at > len(word) // 2 + LEVELS:
                    yield nodes[at], str(rest[at]), "", number


def _states(words: Iterator[str]) -> Iterator[tuple]:
    """Where a word can be edited: its node there, the letter after the edit, its own letter, and what follows."""
    for word in words:
        number, tries = _tries(word)
        for letters, nodes, rest in tries:
            letters += END
            for at in range(len(word) // 2, len(word)):
                stop = at + 2 + LEVELS
                yield (number, nodes[at], letters[at + 1], letters[at], letters[at + 2:stop],
                       str(rest[stop]) if stop < len(letters) else "")


def _table(words: DataFrame, rows, schema: pa.Schema, sql_schema: str) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = rows(word for batch in batches for word in batch.column("word").to_pylist())
        while chunk := list(islice(made, _ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)
    return words.select("word").mapInArrow(make, sql_schema)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, other) that differ by exactly one inserted, deleted or replaced letter, in both directions.

    ``words`` (word string) holds each word once and no null.
    """
    spark = words.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = materialize(words.select("word").repartition(tasks, "word"), scratch_path(spark, "spelling-words"))
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    spread = words.repartition(tasks, "word")
    trie = materialize(_table(spread, _edges, EDGES, "node long, letter string, replaced string, child long"),
                       scratch_path(spark, "spelling-trie"))

    # Words share nodes; an edge is kept once, or a state would be copied for each word behind it.
    edges = trie.repartition("node", "letter").groupBy("node", "letter", "replaced").agg(F.min("child").alias("child"))
    deleted = (F.col("replaced") == "") & (F.col("letter") != F.col("own"))
    replaced = F.col("replaced") > F.col("own")  # the other direction is added at the end
    frontier = (_table(spread, _states, STATES, "id long, node long, letter string, own string, ahead string, tail string")
                .join(edges.hint("merge"), ["node", "letter"]).where(deleted | replaced)
                .select("id", F.col("child").alias("node"), "ahead", "tail"))
    steps = trie.where("replaced = ''").repartition("node", "letter").groupBy("node", "letter").agg(F.min("child").alias("child"))
    reads = [F.substring("ahead", level + 1, 1) for level in range(min(LEVELS, longest // 2 + 1))]
    if longest // 2 + 1 > LEVELS:
        reads.append(F.col("tail"))
    for letter in reads:
        frontier = (frontier.withColumn("letter", letter).join(steps.hint("merge"), ["node", "letter"])
                    .select("id", F.col("child").alias("node"), "ahead", "tail"))

    number = F.udf(lambda word: _prefix_nodes(word, 1)[-1], "long")
    named = materialize(words.select("word", number("word").alias("id")), scratch_path(spark, "spelling-numbers"))
    pairs = (frontier.select("id", "node").distinct()
             .join(named.hint("merge"), "id").join(named.toDF("other", "node").hint("merge"), "node")
             .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
             .select("word", "other"))
    pairs = materialize(pairs, scratch_path(spark, "spelling-pairs"))
    return pairs.union(pairs.select("other", "word")).distinct()


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): the last word reached from each ``word`` along ``form``.  Each round doubles the steps taken."""
    spark = links.sparkSession
    reached = links.select("word", F.col("form").alias("root"))
    while True:
        on = reached.toDF("root", "next")
        moved = materialize(reached.join(on.hint("merge"), "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                            scratch_path(spark, "spelling-roots"))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """One row per frequent word of the texts: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word (of equals the first in code-point
    order) if it occurs at least ``ratio`` times as often; else null.  ``root``
    follows the forms to the last one and is the word itself where there is no
    form.  Null and empty texts have no words; repeated rows count again; other
    columns are not read.  No texts give no rows.
    """
    spark = docs.sparkSession
    words = materialize(word_counts(docs, min_letters, min_count), scratch_path(spark, "spelling-counts"))
    best = (near_words(words).join(words.toDF("other", "other_n").hint("merge"), "other").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("back"), "other")).alias("best")))
    frequent = -F.col("best.back") >= ratio * F.col("n")
    found = materialize(words.join(best.hint("merge"), "word", "left")
                        .select("word", F.when(frequent, F.col("best.other")).alias("form"), "n",
                                F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(frequent, -F.col("best.back")).alias("form_n")),
                        scratch_path(spark, "spelling-forms"))
    return (found.join(_roots(found.where("form is not null")).hint("merge"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
