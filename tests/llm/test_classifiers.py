"""The trained classifiers on held-out texts made by the test, odd rows included."""

from __future__ import annotations

import random
import zlib

from transitlake.llm import language_id, quality, toxicity

WORDS = {
    "en": "the and of with which this that weather house river morning evening there where thought nothing",
    "de": "der und die mit welche dieses dass wetter haus fluss morgen abend dort gedanke nichts zwischen",
    "fr": "le et la avec lequel cette que temps maison rivière matin soir où pensée rien entre",
    "es": "el y los con cual esta que tiempo casa río mañana tarde donde pensamiento nada entre",
}


def sentence(rng: random.Random, lang: str, count: int = 40) -> str:
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(count))


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(list(WORDS) * 40)]
    odd = [(900, None, "en", "x"), (901, "", None, "x"), (902, "½ 12 ² Ⅷ ① !?", "de", "x"), (903, sentence(rng, "fr"), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, lang_pred string")
    model = language_id.train_languages(docs.where("doc_id % 4 != 1 or doc_id % 8 = 1"), per_language=25)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict_languages(docs, model).collect()}
    assert all(got[i][0] == lang for i, _, lang, _ in rows) and got[903][0] == "fr"
    assert got[900] == got[901] == got[902] == ("und", 0.0) and all(0 <= s <= 1 for _, s in got.values())
    empty = language_id.train_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict_languages(docs, empty).collect()} == {"und"}


def test_quality_separates_junk_and_takes_odd_rows(spark):
    rng = random.Random(2)
    good = [sentence(rng, "en") for _ in range(120)]
    bad = [" ".join(f"{w.upper()}!!" for w in sentence(rng, "en").split()) for _ in range(60)]
    bad += [" ".join([rng.choice(WORDS["en"].split())] * 40) for _ in range(60)]
    rows = [(i, t, "x") for i, t in enumerate(good + bad)] + [(900, None, "x"), (901, "", "x"), (902, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 3] + [(900, 1), (5000, 0), (7, None)],
                                   "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    assert len(ids & set(range(120))) >= 118 and len(ids & set(range(120, 240))) <= 2
    assert quality.keep_good(docs, labels.limit(0)).count() == len(rows)
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_toxic_texts_are_dropped(spark):
    rng = random.Random(3)
    texts = []
    for i in range(300):  # made-up abuse: a few insults scattered in every fifth text
        words = sentence(rng, "en").split()
        if i % 5 == 0:
            words[3], words[20] = rng.sample(["idiot", "scum", "stupid", "pathetic", "moron"], 2)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(900, None, 1), (901, "", 1)],
                                 "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300) if i % 3] + [(4, None)], "doc_id long, toxic int")
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in range(300) if i % 5} | {900, 901}
    assert toxicity.drop_toxic(docs, labels.limit(0)).count() == docs.count()


def test_categories_can_come_with_the_labels(spark):
    rng = random.Random(4)  # made-up words stand for abuse
    texts = [sentence(rng, "en") + (" grobbled" if i % 3 == 0 else "") + (" snark" if i % 6 == 0 else "") for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 6 == 0)) for i in range(240)], "doc_id long, toxic int, insult int")
    chain = toxicity.train_toxicity(docs, labels)
    got = docs.select("doc_id", toxicity.toxicity_scores(docs, chain).alias("p")).select("doc_id", "p.*").collect()
    assert all((r.insult > 0.5) == (r.doc_id % 6 == 0) and (r.toxic > 0.5) == (r.doc_id % 3 == 0) for r in got)


def test_jobs_learn_only_from_rows_that_are_not_held_out(spark, tmp_path):
    rng = random.Random(5)
    crc = lambda i: zlib.crc32(str(i).encode())
    # Held-out rows carry wrong labels, which would show if anything were learned from them.
    rows, labels = [], []
    for i in range(400):
        lang, good = list(WORDS)[i % 4], i % 3 > 0
        text = sentence(rng, lang) if good else " ".join(f"{w.upper()}!!" for w in sentence(rng, lang).split())
        rows += [(i, text, "xx" if crc(i) % 4 == 2 else lang)]
        labels += [(i, int(good != (crc(i) % 5 == 0)))]
    rows += [(1000, None, None), (1001, "", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    langs = {r.doc_id: r for r in language_id.language_id_job(spark, str(tmp_path)).collect()}
    assert all(langs[i].held_out == (crc(i) % 4 == 2) and langs[i].lang_pred == list(WORDS)[i % 4] for i in range(400))
    scores = {r.doc_id: r for r in quality.quality_scores_job(spark, str(tmp_path)).collect()}
    assert len(langs) == len(scores) == 402
    assert all(r.held_out == (crc(i) % 5 == 0) and r.predicted == int(r.score >= 0.3) for i, r in scores.items())
    assert sum(scores[i].predicted == int(i % 3 > 0) for i in range(400)) >= 392
