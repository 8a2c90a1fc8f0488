"""Find licence texts by the digest of their canonical form.

Spelling, case, punctuation, line breaks and copyright lines vary between
copies of one licence.  With those evened out, equal licences have equal
digests, and a hash join against the known ones names them.  A whole document
is looked up, and so is each of its lines, since a notice is often one line.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.tables import read_table

from .license_texts import FULL_TEXTS, NOTICE_FORMS, NOTICE_NAMES

#: A line that states who holds the copyright.
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\p{N}(©\n]*(copyright\s*(\(c\)|©|\d|<|\[|\{|by\b)|\(c\)\s*(copyright|\d)|©)[^\n]*$"
                  r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$")
#: More texts than this are not sent to every executor.
MAX_KNOWN = 10_000
#: Every known one-line notice has one of these words, so other lines need no digest.
NOTICE_WORDS = r"(?i)licen[cs]e|released"
#: (pattern, replacement) of spellings that mean the same, in lower-case words with single spaces.
EQUIVALENTS = (
    (r"licence", "license"),
    (r"non commercial", "noncommercial"),
    (r"copyright (owner|holder)s?", "copyright holder"),
    # The BSD licences name the organisation in these three places.
    (r"\b(neither the names? of|software is provided by|in no event shall) (?:[^ ]+ ){1,12}?"
     r"(?=nor the names of|(?:and|or) contributors\b)", "$1 copyright holder "),
    (r"\bhttps? (www )?", ""),
    (r"\bv(ersion)? ?(?=\d)", ""),
)


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, in lower case, with one spelling and single spaces between words."""
    text = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, ""))
    text = F.regexp_replace(F.replace(text, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]+", " ")
    for pattern, replacement in EQUIVALENTS:
        text = F.regexp_replace(text, pattern, replacement)
    return F.trim(text)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form; empty, not null, for null.

    A column that can't be null needs no null test before a join, which would
    compute the canonical form a second time.
    """
    return F.coalesce(F.sha2(canonical(text), 256), F.lit(""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(digest, license) of the built-in texts and notices; a few hundred rows."""
    rows = FULL_TEXTS + [(name, form.format(spelling)) for name, spellings in NOTICE_NAMES.items()
                         for spelling in spellings for form in NOTICE_FORMS]
    known = spark.createDataFrame(rows, "license string, text string")
    return known.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """What licences each document states.

    Returns, per row of ``docs``: doc_id, digest (of the whole text), license
    (the known text that the whole document is, else null) and notices (the
    sorted names of known texts that stand on a line of their own, possibly
    empty).  Null texts have an empty digest, those without letters or digits
    the digest of nothing; neither matches.  Every row is judged by itself,
    whether or not its doc_id is null or repeated.

    ``known`` (digest, license) is sent to every executor and has at most
    ``MAX_KNOWN`` rows.
    """
    rows = known.select("digest", "license").limit(MAX_KNOWN + 1).collect()
    if len(rows) > MAX_KNOWN:
        raise ValueError(f"at most {MAX_KNOWN} licence texts can be looked up at once")
    names = F.from_json(F.lit(json.dumps({r["digest"]: r["license"] for r in rows})), "map<string,string>")
    lines = F.filter(F.split("text", r"[\r\n]+"), lambda line: line.rlike(NOTICE_WORDS))
    notices = F.array_compact(F.transform(lines, lambda line: F.try_element_at(names, digest(line))))
    return (docs.select("doc_id", digest(F.col("text")).alias("digest"),
                        F.coalesce(F.array_sort(F.array_distinct(notices)), F.array().cast("array<string>")).alias("notices"))
            .join(F.broadcast(known.select("digest", "license")), "digest", "left")
            .select("doc_id", "digest", "license", "notices"))


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document for known licences."""
    return scan_licenses(read_table(spark, tables_dir, "documents"), known_licenses(spark))
