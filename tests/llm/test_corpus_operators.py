"""The corpus operators against brute-force versions, over small rows made up here."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from martcheck.llm import fingerprints, languages, licenses, mixing, near_duplicates, packing, posting_groups, quality, repeats, token_files, vectors
from martcheck.llm.encoding import tokenizer_file
from martcheck.llm.words import shingles

WORDS = [f"{a}{b}{c}" for a in ("ba", "ko", "ti", "mu") for b in ("ra", "ne", "lo", "si") for c in ("n", "s", "", "t")]


def _texts() -> list[str | None]:
    """Invented prose with exact copies, edited copies, a passage that many texts share, and odd texts."""
    draw = random.Random(4)
    prose = [" ".join(draw.choices(WORDS, k=k)) for k in (90, 120, 200, 150, 3000)]
    passage = " ".join(draw.choices(WORDS, k=90))
    edited = [" ".join("edit" if draw.random() < 0.015 else w for w in prose[1].split()) for _ in range(12)]
    shared = [f"{' '.join(draw.choices(WORDS, k=25))} {passage} {' '.join(draw.choices(WORDS, k=25))}" for _ in range(6)]
    odd = [None, "", " \n\t", "one", "one", "Two Words", "ε" * 500, "ab" * 900, "a  b \n\n c　d", "MIT License, the Apache license"]
    return prose + [prose[0], prose[4]] + edited + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, text, "kept?", f"s{i % 3}" if i % 7 else None) for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, source string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def _smallest_reachable(ids, links):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


@pytest.mark.parametrize("block_rows", [4096, 3])
def test_near_duplicates_are_the_components_of_all_pairs(docs, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates.linked_pairs, "__defaults__", (block_rows,))
    rows = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, shingle_words=4).collect()}
    sets = {r["doc_id"]: set(shingles(r["text"], 4).tolist()) for r in docs.collect()}
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {i: r["component_id"] for i, r in rows.items()} == _smallest_reachable(sets, links)
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (r["component_id"] == i) for i, r in rows.items())


def test_members_unlike_their_hub_are_compared_two_blocks_at_a_time(spark):
    def compare(payloads):
        assert len(payloads) <= 48, "more than two blocks in one task"
        values = payloads.to_numpy()
        return lambda at: values == values[at]

    # 160 members share their keys, and each is linked to one other.
    items = spark.range(160)
    postings = items.selectExpr("id", "explode(array(1L, 2L)) AS key")
    links = posting_groups.linked_pairs(postings, items.selectExpr("id", "id % 80 AS payload"), compare, 16).collect()
    assert {(min(r), max(r)) for r in links if r["a"] != r["b"]} == {(i, i + 80) for i in range(80)}


def test_near_duplicate_vectors_are_those_of_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    near = [c + draw.normal(0, s, 16) for c in centres for s in (0, 0.1, 0.2, 0.25)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0], (2 * centres[0]).tolist(), []]
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist()) for i, v in enumerate(near + odd)]
    found = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = {i: u for i, v in rows if (u := vectors._unit(np.array(v, float) if v is not None else None)) is not None}
    links = [(a, b) for a in units for b in units if a < b and len(units[a]) == len(units[b]) and units[a] @ units[b] >= 0.95]
    assert {i: r["component_id"] for i, r in found.items()} == _smallest_reachable(range(len(rows)), links)
    assert all(r["n_links"] == sum(i in pair for pair in links) for i, r in found.items())


@pytest.mark.parametrize("group_rows", [2000, 1])
def test_repeated_strings_are_removed_to_the_byte(docs, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    length, data = 200, {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - length + 1):
            seen[text[i : i + length]] = seen.get(text[i : i + length], 0) + 1
    for row in repeats.without_repeats(docs.select("doc_id", "text"), length).collect():
        text, gone = data[row["doc_id"]], set()
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone.update(range(i, i + length))
        assert bytes(row["kept"]) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert row["n_spans"] == sum(i - 1 not in gone for i in gone) and row["n_removed"] == len(gone)


def test_corpus_keeps_no_repeated_passage_of_more_than_50_words(spark):
    draw = random.Random(6)
    fresh = (f"{a}{i}" for i in range(10_000) for a in "xyz")
    some = lambda k: [next(fresh) for _ in range(k)]
    long, short = draw.choices(WORDS, k=51), draw.choices(WORDS, k=50)
    unspaced = "".join(some(200))
    assert len(" ".join(long)) < 400 <= len(unspaced)
    parts = [(some(9), some(70)) for _ in range(6)]
    passages = [" ".join(long), "\n".join(long), " ".join(short), " ".join(short), unspaced, unspaced]
    rows = [(i, f"{' '.join(a)} {p} {' '.join(b)}") for i, ((a, b), p) in enumerate(zip(parts, passages))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r["doc_id"]: "".join(r["text"].split()) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {i: "".join(a + (short if i in (2, 3) else []) + b) for i, (a, b) in enumerate(parts)}


def test_token_files_give_back_every_id(spark, docs, tmp_path, monkeypatch):
    path = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path)
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[row["doc_id"]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_grammar_compression_round_trip_and_random_access():
    draw = np.random.default_rng(1)
    ids = np.concatenate([draw.integers(0, 6, 4000), np.zeros(999, int), np.tile([5, 6, 7], 700)]).astype(np.uint32)
    symbols, rules = token_files.compress(ids, 1000)
    assert len(symbols) < len(ids) / 2 and (token_files.expand(symbols, rules, 1000) == ids).all()
    shard = {"symbols": symbols.tobytes(), "rules": rules.tobytes(), "first_rule": 1000,
             "lengths": token_files.rule_lengths(rules, 1000).tobytes()}
    for start, count in ((0, 1), (4500, 700), (len(ids) - 1, 1), (17, 2000)):
        assert (token_files.read_ids(shard, start, count) == ids[start : start + count]).all()


def test_grammar_compression_goes_on_until_no_pair_is_frequent():
    draw = np.random.default_rng(5)
    copies = np.tile(draw.integers(0, 50_000, 512), 40)
    ids = np.concatenate([copies, draw.integers(0, 50_000, 1 << 20)]).astype(np.uint32)
    symbols, rules = token_files.compress(ids, 1 << 20)
    assert len(symbols) < (1 << 20) + 40 and (token_files.expand(symbols, rules, 1 << 20) == ids).all()


def test_packing_takes_the_tightest_sequence_and_leaves_no_gap(docs):
    draw = np.random.default_rng(2)
    lengths, rooms = draw.integers(1, 65, 500), []
    sequences, offsets = packing.best_fit_decreasing(lengths, 64)
    for at in np.argsort(-lengths, kind="stable"):
        fits = [r for r in rooms if r >= lengths[at]]
        rooms.append((rooms.pop(rooms.index(min(fits))) if fits else 64) - lengths[at])
    assert sequences.max() + 1 == len(rooms)
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=100).toPandas()
    for _, packed in rows.sort_values("offset").groupby("sequence_id"):
        assert packed["length"].sum() <= 100 and (packed["length"].cumsum() - packed["length"] == packed["offset"]).all()
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces = rows.sort_values("piece").groupby("doc_id")["ids"].agg(lambda ids: np.frombuffer(b"".join(ids), "<u4").tolist())
    assert pieces.to_dict() == {
        r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}


def test_mix_meets_every_target_and_limit(docs):
    sized = docs.select("doc_id", "source", mixing.count_words(docs["text"]).alias("size"))
    rows = mixing.mix_sources(sized).toPandas().merge(sized.toPandas()[["doc_id", "source"]], on="doc_id")
    assert (rows["taken"] <= 2 * rows["size"]).all() and len(rows) == docs.count()
    for _, source in rows.groupby("source", dropna=False):
        assert source["taken"].sum() == int(source["target"].iloc[0]) <= 2 * source["size"].sum()
    targets = rows.groupby("source", dropna=False)["target"].first().sum()
    assert targets == pytest.approx(1.5 * rows["size"].sum())


def test_fingerprints_estimate_resemblance(docs):
    rows = fingerprints.compare_with_edits(docs).orderBy("doc_id").collect()
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    for i, (row, text) in enumerate(zip(rows, texts)):
        half, after = len(text) // 2, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - half] + after[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = set(shingles(text.replace("　", "x"), 5).tolist()), set(shingles(edited.replace("　", "x"), 5).tolist())
        assert row["near_edited"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.2)


def test_license_phrases_and_overlapping_rules(spark):
    texts = ["Use the MIT\nLicense; or mit license.", "Licensed under the GNU Lesser General Public License, version 3",
             "permit license", None, "CC BY-NC 4.0", "Licensed under CC BY-NC 4.0.", "mit-license apache license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["n_words"]) == (2, 2, 5, 7)
    assert (rows[1]["base_labels"], rows[1]["labels"]) == ("gpl", "gpl,lgpl")
    assert rows[2]["labels"] == rows[3]["labels"] == "" and rows[3]["n_words"] == 0
    assert rows[5]["labels"] == "cc-by-nc" and rows[6]["base_labels"] == "apache,mit"


def test_license_phrases_are_found_across_lines_and_marks(spark):
    texts = ["All rights\n * reserved", "released\nunder the GPL", "dedicated to the public\n# domain", "Subject  to: GPL"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == ["all-rights-reserved", "gpl", "public-domain", "gpl"]
    assert all(r["score"] > 0 for r in rows)
    assert [[tuple(x)[:3] for x in r["detections"]] for r in rows] == [
        [(0, 2, "all-rights-reserved")], [(0, 3, "gpl")], [(0, 4, "public-domain")], [(0, 2, "gpl")]]


def test_language_of_held_out_texts(spark):
    draw = random.Random(8)
    sounds = {"xa": ["ka", "ri", "to", "ne"], "xb": ["sch", "ung", "ei", "ber"], "xc": ["ção", "os", "lh", "im"]}
    rows = [(i, " ".join("".join(draw.choices(sounds[x], k=3)) for _ in range(30)), x) for i, x in enumerate(sorted(sounds) * 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit_languages(table.where("doc_id % 4 <> 2"))
    found = table.select("lang", languages.predict_language(model, table["text"]).alias("p")).where("doc_id % 4 = 2").collect()
    assert all(r["p"]["lang"] == r["lang"] for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r[0]["lang"] for r in odd.select(languages.predict_language(model, odd["text"])).collect()} == {"und"}


def test_sites_with_few_documents_follow_the_level_above(spark):
    rows = [(i, "bad", "p", 0.9) for i in range(200)] + [(i, "good", "p", 0.05) for i in range(200, 600)] + [
        (600, "bad", "new", 0.5), (601, "good", "new", 0.5), (602, None, None, 0.5)]
    judged = spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")
    found = {r["doc_id"]: r for r in quality.combine_with_sites(judged).collect()}
    assert len(found) == 603 and not found[600]["kept"] and found[601]["kept"]
    assert found[600]["path_rate"] == pytest.approx(found[600]["host_rate"], abs=0.02)


def test_empty_tables(docs, empty, spark, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty.select("doc_id", "text")).count() == 0
    assert packing.pack_documents(empty, path).count() == 0
    assert fingerprints.compare_with_edits(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert mixing.mix_sources(empty.selectExpr("doc_id", "source", "1L AS size")).count() == 0
    assert vectors.near_duplicate_vectors(empty.selectExpr("doc_id AS vec_id", "array(1.0D) AS embedding")).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
    model = quality.fit_quality(empty.selectExpr("doc_id", "text", "1 AS bad"))
    assert docs.where(quality.unwanted_evidence(model, docs["text"]) > 0.5).count() == 0


def test_remaining_text_is_returned(spark, tmp_path):
    passage = "".join(random.Random(5).choices("abcdefgh ", k=500))  # made up for the test
    rows = [(1, "one " + passage), (2, passage + " zwei é"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in repeats.documents_without_repeats(spark, str(tmp_path)).collect()}
    assert {i: r["text"] for i, r in found.items()} == {1: "one ", 2: " zwei é", 3: ""}
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in found.values())
