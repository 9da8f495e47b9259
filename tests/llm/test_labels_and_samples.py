"""Labels of licenses, languages and quality, over texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from martcheck.llm import languages, licenses, quality
from martcheck.llm.sampling import drawn


def _labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["labels"] for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()]


def test_a_mere_name_is_no_license(spark):
    assert _labels(spark, [
        "The report was published by MIT in 1999.", "Hills covered by Boost.", "The terms of PHP are strange.", "Technology licensed by MIT.",
        "Available under Python 3", "Subject to Apache raids", "A Ruby tutorial"]) == [""] * 7
    assert _labels(spark, ["Published under the MIT license", "Licensed under MIT.", "Available under a GPL v2", "The PHP licence", "Covered by LGPL"]) == [
        "mit", "mit", "gpl", "php", "lgpl"]


def test_every_sentence_of_a_license_text_is_found(spark):
    # Written as in source files: capitals, comment marks and line ends between the words.
    texts, want = [], []
    for label, _, pattern, _ in licenses.STATEMENTS:
        plain = re.sub(r"\(\?:([^|)]*)[^)]*\)\??", r"\1", pattern).replace("e?", "e")
        texts.append(" * " + "\n * ".join(w.capitalize() for w in plain.split()) + ".")
        want.append(label)
    found = _labels(spark, texts)
    assert [label in got.split(",") for label, got in zip(want, found)] == [True] * len(want)


def test_phrases_are_counted_as_by_hand(spark):
    draw = random.Random(2)
    parts = ["MIT", "license", "Apache", "general", "public", "GENERAL", "x", "é", "\n", "-", ". ", "permit", "licenses"]
    texts = [" ".join(draw.choices(parts, k=40)) for _ in range(200)] + ["", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in licenses.scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").translate({c: c + 32 for c in range(65, 91)}))
        starts = {i: label for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
                  if words[i : i + phrase.count(" ") + 1] == phrase.split()}
        assert (row["n_words"], row["n_base"]) == (len(words), len(starts))
        assert (row["first_word"], row["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert row["base_labels"] == ",".join(sorted(set(starts.values())))


def test_draws_hold_for_tables_of_any_size(spark):
    rows = spark.range(200_000)
    assert rows.where(drawn("id", 1.0, 1)).count() == 200_000
    assert rows.where(drawn("id", 0.01, 1)).count() == pytest.approx(2000, rel=0.1)
    # Of a hundred billion rows, 20,000 are a share of 2e-7: below one in a million, and still not none.
    assert spark.range(50_000_000).where(drawn("id", 2e-7, 1)).count() > 0


def test_a_rare_language_is_learnt(spark):
    draw = random.Random(3)
    sounds = {"often": ["ka", "ri", "to", "ne"], "rare": ["sch", "ung", "ei", "ber"]}
    words = lambda x: " ".join("".join(draw.choices(sounds[x], k=3)) for _ in range(20))
    rows = [(i, words(x), x) for i, x in enumerate(["often"] * 3000 + ["rare"] * 12)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(table, rows=40)
    assert model.languages == ["often", "rare"]
    found = table.select("lang", languages.predict_language(model, table["text"]).alias("p")).where("doc_id >= 2900").collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found)
    none = languages.fit_languages(table.where("doc_id < 0"))
    assert {r[0]["lang"] for r in table.limit(3).select(languages.predict_language(none, table["text"])).collect()} == {"und"}


def test_long_clean_texts_are_kept_and_repetitive_ones_are_not(spark):
    draw = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in ("ara", "eno", "ilu", "osi") for c in ("n", "s", "", "t", "rum")]
    clean = lambda k: " ".join(draw.choices(words, k=k)).capitalize() + "."
    poor = lambda k: " ".join(w for w in draw.choices(words, k=k) for _ in (1, 2)).capitalize() + "."
    rows = [(i, clean(draw.choice((12, 60, 3000))) if i % 3 else poor(draw.choice((6, 30, 1500))), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    model = quality.fit_quality(table.where("doc_id < 600"))
    found = table.where("doc_id >= 600").select("bad", quality.unwanted_evidence(model, table["text"]).alias("p")).collect()
    assert sum((r["p"] > 0.5) == bool(r["bad"]) for r in found) >= 297
