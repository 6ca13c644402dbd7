"""Language identification: held-out accuracy, mixed texts and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from vectorloom.llm.language_mixture import document_languages, learn_profiles, mixture_shares, predicted_language
from vectorloom.session import read_table


def test_held_out_accuracy(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    found = document_languages(spark, sf01)
    assert found.count() == docs.count()
    held = found.where("held_out").join(docs.where("lang is not null"), "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_mixed_and_odd_texts(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    profiles = learn_profiles(docs)
    text = {lang: docs.where(F.col("lang") == lang).orderBy(F.desc("n_chars")).first().text for lang in ("de", "fr")}
    mixed = text["de"][:3000] + "\n" + text["fr"][:1000]
    rows = [(0, None), (1, ""), (2, "12 34 .,;"), (3, mixed), (4, text["fr"] * 20), (5, "a"), (5, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = table.select("doc_id", predicted_language(spark, profiles, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang for r in found[:5]] == ["und", "und", "und", "de", "fr"]
    assert 0.55 < found[3].p.score < 0.95 and found[4].p.score > 0.9
    assert found[5] == found[6] and found[5].p.lang in profiles.languages
    nothing = learn_profiles(docs.limit(0))
    assert table.select(predicted_language(spark, nothing, F.col("text")).alias("p")).distinct().count() == 1


def test_rare_languages_are_learned(spark):
    # Made-up languages, each with letters of its own; the last ones are the rarest.
    words = {f"x{k:02d}": " ".join(chr(0x4E00 + 40 * k + (7 * i) % 40) * 2 for i in range(60)) for k in range(70)}
    rows = [(100 * k + copy, text, lang) for k, (lang, text) in enumerate(words.items()) for copy in range(1 + (k < 60))]
    profiles = learn_profiles(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert profiles.languages == sorted(words)
    assert [lang for lang, _ in profiles.predict(list(words.values()))] == list(words)


def test_texts_in_many_languages():
    # Five languages of six, 40 stretches each but for the first with 80; then a text in one language.
    spoken = np.repeat([0, 0, 1, 2, 3, 4, 5], 40)
    likelihood = np.where(spoken[:, None] == np.arange(6), 0.0, -20.0)
    shares = mixture_shares(likelihood, np.array([0, 240]))
    assert np.allclose(shares, [[2 / 6, 1 / 6, 1 / 6, 1 / 6, 1 / 6, 0], [0, 0, 0, 0, 0, 1]], atol=1e-3)
