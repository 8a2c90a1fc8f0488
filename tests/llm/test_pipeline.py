"""The corpus pipeline on a small corpus made by the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = [f"{a}{b}" for a in "ba de ko li mu ne ro sa ti vu".split() for b in "n r s la mi to".split()]

    def prose(count: int = 60) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(count))

    docs, labels = {}, []
    for i in range(300):
        text = prose()
        if i % 6 == 1:  # made-up abuse
            text = text.replace(" ", " idiot ", 1) + " stupid scum"
        elif i % 6 == 2:
            text = " ".join(f"{w.upper()}!!" for w in text.split())
        docs[i] = text
        labels.append((i, int(i % 6 != 2), int(i % 6 == 1)))
    item = prose(40)
    docs |= {900: docs[0], 901: docs[3].upper(), 902: prose() + " " + item, 903: None, 904: ""}
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs.items()],
                          "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert kept - {903, 904} == {i for i in range(300) if i % 6 not in (1, 2)}
    assert all(r.round_trip in (True, None) for r in rows)
