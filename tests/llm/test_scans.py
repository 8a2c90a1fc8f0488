"""URL rules, licence digests and benchmark passages on small rows."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from pathlib import Path

import pytest

from transitlake.llm import decontamination, license_scan, url_filter
from transitlake.llm.license_texts import FULL_TEXTS, NOTICE_FORMS


def test_url_rules_and_judgement(spark):
    urls = {1: "https://WWW.Example.com/en/1?x#y", 2: "http://a.example.com/en/2", 3: "http://example.com/EN/", 4: "http://x.net/es/1",
            5: "http://net/fr/", 6: "http://x.com", 7: None, 8: "mailto:x", 9: "https://casino-win.example.org/free-spins",
            10: "https://museum.example.org/en/5", 11: "http://notexample.com/en/", 12: "a://b.org#c/d?e", 13: ""}
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in url_filter.judge_urls(pages, url_filter.train_url_model(url_filter.labelled_urls(spark))).collect()}
    assert got[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert got[2] == ("a.example.com", "/en/2", "example.com/en/", "block")
    assert got[3] == ("example.com", "/EN/", "com/", "allow")
    assert got[4] == ("x.net", "/es/1", "net/es/", "block") and got[5] == ("net", "/fr/", "net/fr/", "block")
    assert got[6][:3] == ("x.com", "", None) and got[11][2] == "com/" and got[12][:3] == ("b.org", "", None)
    assert got[7][:3] == got[8][:3] == got[13][:3] == ("", "", None)
    assert got[9][2:] == (None, "block") and got[10][2:] == (None, "allow")


def test_licenses_are_found_in_any_dress(spark):
    name, text = next(x for x in FULL_TEXTS if x[0] == "MIT")
    dressed = "Copyright (c) 2020 A. Person\n\n" + re.sub(r"\s+", "  \n * ", text.upper().replace('"', "“"))
    rows = [(1, dressed), (2, text + " and more"), (3, None), (4, " !? "), (5, "Intro\nReleased under the MIT Licence.\nText"),
            (6, "A story.\n  LICENSED UNDER CC BY-NC 4.0 \nLicensed under the Apache License, Version 2.0.\n"), (7, "plain")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, license string")
    got = {r.doc_id: (r.license, r.notices) for r in license_scan.scan_licenses(
        docs, license_scan.known_licenses(spark)).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, []), 4: (None, []), 5: (None, ["MIT"]),
                   6: (None, ["Apache-2.0", "CC-BY-NC-4.0"]), 7: (None, [])}
    assert all(re.search(license_scan.NOTICE_WORDS, form) for form in NOTICE_FORMS)


def test_rows_keep_their_own_notices(spark):
    notice = "Released under the MIT Licence."
    docs = spark.createDataFrame([(None, notice), (None, "plain"), (1, notice), (1, "plain"), (1, "plain")], "doc_id long, text string")
    got = license_scan.scan_licenses(docs, license_scan.known_licenses(spark))
    assert sorted((r.doc_id or 0, r.notices) for r in got.collect()) == [(0, []), (0, ["MIT"]), (1, []), (1, []), (1, ["MIT"])]
    assert license_scan.scan_licenses(docs.limit(0), license_scan.known_licenses(spark)).collect() == []


def test_long_licenses_and_named_organisations_are_found(spark):
    folder = Path(license_scan.__file__).parent / "licenses"
    texts = {file.stem: file.read_text(encoding="utf-8") for file in folder.glob("*.txt")}
    assert set(texts) == {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0"}
    rows = [(name, text.replace("[yyyy] [name of copyright owner]", "2020 A. Person")) for name, text in texts.items()]
    rows += [("Apache-2.0", texts["Apache-2.0"].split("   APPENDIX")[0]), (None, texts["GPL-3.0"][:9000])]
    for name in ("BSD-2-Clause", "BSD-3-Clause"):
        text = next(t for n, t in FULL_TEXTS if n == name)
        # A made-up organisation.
        named = (text.replace("the name of the copyright holder", "the name of Example Works, Inc.")
                 .replace("BY THE COPYRIGHT HOLDERS AND", "BY EXAMPLE WORKS AND")
                 .replace("SHALL THE COPYRIGHT HOLDER OR", "SHALL EXAMPLE WORKS OR"))
        rows += [(name, text), (name, "Copyright 2020, Example Works, Inc.\nAll rights reserved.\n" + named)]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.license for r in license_scan.scan_licenses(docs, license_scan.known_licenses(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def words(start: int, count: int) -> str:
    return " ".join(f"w{(start * 7919 + i * i * 31) % 100003}" for i in range(count))


@pytest.mark.parametrize("limit", [0, 2_000_000])
def test_benchmark_passages(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", limit)
    items = {1: words(1, 40), 2: words(2, 30), 3: "too short here", 4: None}
    near = items[1].split()
    near[1] = "changed"
    docs = {10: words(50, 80) + " " + items[1].upper().replace(" ", ", ") + " " + words(60, 9), 11: " ".join(near),
            12: words(70, 200), 13: None, 14: "", 15: items[1] + " . " + items[2], 16: " ".join(near[:20]), 17: items[3]}
    frame = spark.createDataFrame([(k, t, 0) for k, t in docs.items()] + [(10, docs[10], 0), (None, items[1], 0)],
                                  "doc_id long, text string, start int")
    benchmark = spark.createDataFrame([*items.items(), (1, items[1])], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.start, r.n_words)
           for r in decontamination.contaminated_passages(frame, benchmark).collect()}
    assert got == {(10, 1): (1.0, 80, 40), (11, 1): (round(34 / 38, 3), 0, 40), (15, 1): (1.0, 0, 40), (15, 2): (1.0, 40, 30)}
    kept = decontamination.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {12, 13, 14, 16, 17, None}


def test_similar_passages_with_distant_fingerprints_are_found(spark):
    # Eight of ten shingles in common, but fingerprints that differ in 22 bits.
    rest = " ".join(f"w{k}" for k in range(1106, 1118))
    docs = spark.createDataFrame([(1, "v1216 " + rest)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(2, "v0 " + rest)], "item_id long, text string")
    got = decontamination.contaminated_passages(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.similarity, r.start) for r in got] == [(1, 2, 0.8, 0)]


def shingle_counts(words: list[str]) -> list[tuple]:
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def most_similar_window(text: str, item: str) -> float:
    """The largest weighted similarity of any window of ``text`` with ``item``."""
    rows, wanted = shingle_counts(text.split()), Counter(shingle_counts(item.split()))
    length, best = wanted.total(), 0.0
    for at in range(max(1, len(rows) - length + 1)):
        window = Counter(rows[at:at + length])
        common = (window & wanted).total()
        best = max(best, common / (window.total() + length - common))
    return best


def test_benchmark_passages_equal_those_of_all_windows(spark):
    draw = random.Random(8)
    text = lambda n, size: " ".join(f"w{draw.randrange(size)}" for _ in range(n))
    items = [text(draw.randint(20, 70), 5000) for _ in range(12)] + ["again " * 30 + text(30, 50), "a b " * 20]
    docs = []
    for item in items * 4:
        words = item.split()
        cut = draw.randint(8, len(words) - 8)
        moved = words[cut:] + words[:cut]
        for _ in range(draw.randint(0, 2)):
            moved[draw.randrange(len(moved))] = "other"
        docs.append(" ".join([text(draw.randint(0, 60), 5000), *draw.choice([words, moved, moved]), text(draw.randint(0, 60), 5000)]))
    docs += ["again " * 200, "a b " * 100, "b a " * 7]
    want = {(i, k): round(found, 9) for i, doc in enumerate(docs) for k, item in enumerate(items)
            if (found := most_similar_window(doc, item)) >= 0.8}
    assert any(0.8 <= v < 0.9 for v in want.values())
    got = decontamination.contaminated_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                                spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got.collect()} == want


def test_a_word_repeated_thousands_of_times_is_quick(spark):
    docs = spark.createDataFrame([(1, "again " * 8000)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "again " * 400), (2, "again " * 9 + words(1, 391))], "item_id long, text string")
    began = time.monotonic()
    got = decontamination.contaminated_passages(docs, benchmark).collect()
    assert [(r.item_id, r.similarity, r.start) for r in got] == [(1, 1.0, 0)] and time.monotonic() - began < 30


def test_no_rows_hold_no_passages(spark):
    docs = spark.createDataFrame([(1, words(1, 40))], "doc_id long, text string")
    benchmark = docs.toDF("item_id", "text")
    assert decontamination.contaminated_passages(docs.limit(0), benchmark).collect() == []
    assert decontamination.contaminated_passages(docs, benchmark.limit(0)).collect() == []
