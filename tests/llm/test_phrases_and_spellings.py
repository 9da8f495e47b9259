"""Collocations and spelling groups against brute-force versions, over texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from martcheck.llm import spellings
from martcheck.llm.collocations import collocations


def _phrase_docs() -> list[tuple]:
    draw = random.Random(7)
    rows = []
    for i in range(900):
        words = draw.choices(["ab", "Cd", "ef", "gh", "ij", "rare%d" % i, "the", "of", "new york city"], [4, 3, 2, 2, 1, 1, 9, 6, 2], k=30)
        marks = draw.choices([" ", "\t ", ". ", "\n", ", ", "\x0b"], [20, 2, 2, 1, 1, 1], k=30)
        rows.append(("".join(w + m for w, m in zip(words, marks)), draw.choice(["x", "y", None]), "other"))
    return rows + [(None, "x", "a"), ("", None, "a"), (" .,\n", "z", "a"), ("ÀB àb　ab " * 40, "x", "a"), ("w " * 5000, "long", "a")]


def _expected_phrases(rows: list[tuple], most: int) -> set[tuple]:
    counts = defaultdict(Counter)
    for text, lang, _ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    expected = set()
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= 30}
        rows = []
        for phrase, a in phrases.items():
            inside = [n for q, n in phrases.items() if len(q) > len(phrase)
                      and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if 100 * max(inside, default=0) >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            expected.add((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return expected


@pytest.mark.parametrize("most", [2000, 5])
def test_collocations_are_those_of_all_counts(spark, most):
    rows = _phrase_docs()
    docs = spark.createDataFrame(rows, "text string, lang string, phrase string")
    found = [tuple(r) for r in collocations(docs, most).collect()]
    assert len(found) == len(set(found)) and set(found) == _expected_phrases(rows, most)


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    from martcheck.llm import collocations as module

    counted = spark.createDataFrame([("x", "a b", 2, 9 * 10**15), ("x", "a", 1, 9 * 10**15 + 1), ("x", "b", 1, 9 * 10**15 + 4)],
                                    "lang string, phrase string, size int, n long")
    monkeypatch.setattr(module, "_phrase_counts", lambda *_: counted)
    row = module.collocations(spark.createDataFrame([("a", "x")], "text string, lang string")).first()
    assert row["score"] == 2_000_000 * 9 * 10**15 // (18 * 10**15 + 5) == 999_999


def test_no_texts_have_no_collocations(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _vocabulary() -> dict[str, int]:
    draw = random.Random(3)
    stems = ["".join(draw.choices("abcÿ", k=k)) for k in (1, 2, 5, 6, 6, 7, 8, 9, 12, 40)]
    words = set(stems)
    for stem in stems * 12:
        at = draw.randrange(len(stem))
        words |= {stem[:at] + stem[at + 1 :], stem[:at] + draw.choice("abc") + stem[at:], stem[:at] + "x" + stem[at + 1 :]}
    words.add("z" * 3000)
    words.add("z" * 2999)
    return {w: draw.choice([1, 5, 5, 25, 125, 10**12]) for w in sorted(words - {""})}


@pytest.mark.parametrize("group_words", [1024, 4])
def test_spelling_groups_are_those_of_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spellings.near_words, "__defaults__", (group_words,))
    counts = _vocabulary()
    near = {w: [v for v in counts if v != w and _one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")], "word string, n long, form string")
    found = {r["word"]: tuple(r)[1:] for r in spellings.group_spellings(words).collect()}
    assert found == {w: (form.get(w), root(w), counts[w], len(near[w]), counts[form[w]] if w in form else None) for w in counts}


def test_pairs_in_small_tiles_are_those_in_one():
    words = [w for w in _vocabulary() if len(w) < 50]
    whole, tiled = spellings.near_pairs(words), spellings.near_pairs(words, tile_cells=500)
    assert {*zip(*map(list, whole))} == {*zip(*map(list, tiled))}


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([("ÀB ÀB-c1dĀE", 1), (None, 1), ("", 2), ("c", 2), ("c", 2)], "text string, n int")
    assert {r["word"]: r["n"] for r in spellings.count_words(docs).collect()} == {"Àb": 2, "c": 3, "d": 1, "e": 1}
    assert spellings.frequent_spellings(docs.where("n > 9")).isEmpty()
