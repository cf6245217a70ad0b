"""Corpus operators against brute-force versions, on small rows made up for the tests:
nulls, empty and repeated rows, near copies, and columns whose names clash."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cartcast.llm import (chat, embedding_links, fingerprints, language_id, line_dedup, mixing, ngram_join, packing,
                          substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, source string, size string, key string, id string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    out = [None, "", "  \n ", "one", "One", "é, ü! don't"]
    for i in range(40):
        text = [rng.choice(words) for _ in range(rng.randint(5, 60))]
        out.append(" ".join(text))
        if i % 4 == 0:  # a copy, and a copy with one word changed
            out += [" ".join(text), " ".join(text[:-1] + ["changed"])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_similar_documents_match_all_pairs(docs, texts):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    rows = ngram_join.similar_documents(docs, "doc_id", "text", ngram_join.Similarity(4, 85)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_connected_near_copies_are_not_compared_again(spark, monkeypatch):
    base = [f"w{i}" for i in range(200)]
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in range(0, 200, 4)]
    outsider = " ".join(base[:100] + [f"x{i}" for i in range(16)])  # shares n-grams, but too few to be similar
    df = spark.createDataFrame(list(enumerate([*copies, outsider])), "doc_id long, text string")
    seen, find = [], ngram_join.NgramJoin._open_groups
    monkeypatch.setattr(ngram_join.NgramJoin, "_open_groups", lambda *a: seen.append(find(*a)) or seen[-1])
    rows = ngram_join.similar_documents(df, "doc_id", "text").collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 for i in range(len(copies))} | {len(copies): len(copies)}
    groups = seen[0].groupBy("ngram").agg(F.count_if("outside").alias("outside"), F.count(F.lit(1)).alias("size")).collect()
    assert groups and all(g.outside == 1 and g.size > 20 for g in groups)


def test_repeated_passages_match_all_substrings(docs, texts):
    first, want = {}, {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, s in enumerate(strings):
            gone[k:k + 50] |= first.get(s, i) < i
        for s in strings:
            first.setdefault(s, i)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    rows = substring_dedup.drop_repeated_passages(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in rows} == want
    assert any(removed for _, removed, _ in want.values())


def test_packed_pieces_hold_every_token_once(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    limits = packing.Limits(64, 8, 64)
    rows = packing.pack_texts(docs, "doc_id", "text", path, 1, limits).collect()
    for i, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1]]
        assert sum(p.length for p in pieces) == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces)
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert len(own) <= 8 and sum(r.length for r in own) <= 64
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]


def test_corpus_ends_in_sequences_of_token_ids(spark, docs, texts):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    found = [i for r in packing.sequences(pieces).collect() for i in r.ids]
    want = [i for t in texts for i in [*plain.encode(t or "", add_special_tokens=False).ids, corpus_pipeline.END_OF_TEXT]]
    assert sorted(found) == sorted(want)
    by_text = {}
    for r in sorted(pieces.collect(), key=lambda r: r.start):
        by_text.setdefault(r.doc_id, []).extend(r.ids)
    assert [i for k in range(len(texts)) for i in by_text[k]] == want


def test_mix_keeps_to_caps_and_columns(spark, docs):
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 30), (None, 1)], "source string, weight int")
    rows = mixing.mix_sources(docs, mixing.word_count(F.col("text")), "source", weights).collect()
    assert len(rows) == docs.count() and {"text", "key", "id"} <= set(rows[0].asDict())
    assert all(0 <= r.copies <= 3 and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    total = sum({r.source: r.target for r in rows}.values())
    assert total == pytest.approx(sum({r.source: r.source_size for r in rows}.values()))


def test_chat_round_trip_over_windows(spark):
    control = r"</s>[INST] ok [/INST] <\/s>"  # made up to look like the template's marks
    turns = [(1, 0, "system", "be brief"), *[(1, i, ["assistant", "user"][i % 2], f"{control} word {i}") for i in range(1, 30)],
             (2, 0, None, None), (None, 0, "assistant", "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(df, chat.Budget(60, 30)).select(
        "conv_id", "window", "repeated", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_loss(F.col("formatted"), F.col("loss")).alias("loss")).orderBy("window").collect()
    own = [r for r in out if r.conv_id == 1]
    assert len(own) > 3 and all(r.turns[0].role == "system" for r in own)
    assert [(t.role, t.text) for r in own for t in r.turns[r.repeated:]] == [(t[2], t[3]) for t in turns[:30]]
    assert "".join(r.loss for r in own) == "".join(t[3] for t in turns[:30] if t[2] == "assistant")


def test_fingerprints_estimate_shared_shingles(spark):
    words = [f"w{i}" for i in range(400)]
    rows = [(" ".join(words), " ".join(words[:300] + [f"x{i}" for i in range(100)])), ("", None), ("a b", "A  B"), ("a", "")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    near = [r.near for r in fingerprints.compare_texts(df, {"near": ("a", "b")}).collect()]
    assert near[0] == pytest.approx(296 / 496, abs=0.1) and near[1:] == [1, 1, 0]


def test_repeated_lines_go_but_first_stay(spark):
    df = spark.createDataFrame([(1, "a\nb\nc\nd", 1), (2, "x\na\nb\nc\nd\ny", 1), (3, None, 1), (4, "a\nb", 1)],
                               "doc_id long, text string, n_lines int")
    rows = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(df, "doc_id", "text").collect()}
    assert rows == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: (None, 0), 4: ("a\nb", 0)}


def test_embedding_groups_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(30, 8))
    vectors = np.vstack([base, base[:5] + 0.01, base[:3] * 2])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    want = {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.95).sum(1))} | {90: 0, 91: 0, 92: 0}
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v").collect()
    assert {r.k: r.n_links for r in found} == want
    assert {r.k for r in found if not r.kept} == {i for i in range(30, 38)}


def all_links(vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    return unit @ unit.T >= 0.95


def smallest_reached(linked):
    label = np.arange(len(linked))
    for _ in label:
        label = np.array([label[row].min() for row in linked])
    return label


def test_cells_around_one_pivot_meet_without_a_list_of_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 4)
    monkeypatch.setattr(embedding_links, "PIVOTS", 2)
    listed, find = [], embedding_links._part_pairs
    monkeypatch.setattr(embedding_links, "_part_pairs", lambda *a: listed.append(find(*a)) or listed[-1])
    vectors = np.random.default_rng(4).normal(size=(40, 3))
    linked = all_links(vectors)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v").collect()
    assert {r.k: (r.n_links, r.component_id) for r in found} == {
        i: (int(linked[i].sum()) - 1, c) for i, c in enumerate(smallest_reached(linked))}
    assert 0 < len(listed[0][0]) + len(listed[0][1]) <= 16


def test_a_tight_group_is_counted_without_comparing_its_vectors(spark, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 16)
    rng = np.random.default_rng(6)
    group = rng.normal(size=16) + rng.normal(size=(200, 16)) * 0.01
    vectors = np.vstack([group, rng.normal(size=(60, 16)), group[:3] + 0.2, group[:5]])
    linked = all_links(vectors)
    listed, find = [], embedding_links._part_pairs
    monkeypatch.setattr(embedding_links, "_part_pairs", lambda parts, *a: listed.append((parts, *find(parts, *a))) or listed[-1][1:])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    found = embedding_links.link_embeddings(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v").collect()
    assert {r.k: (r.n_links, r.component_id) for r in found} == {
        i: (int(linked[i].sum()) - 1, c) for i, c in enumerate(smallest_reached(linked))}
    parts, meet, _ = listed[0]
    compared = sum(parts[x].size * parts[y].size for x, y in meet)
    assert compared < len(vectors) ** 2 / 2


def test_a_tight_group_among_scattered_vectors_is_one_node():
    rng = np.random.default_rng(7)
    vectors = np.vstack([rng.normal(size=(1500, 32)), rng.normal(size=32) + rng.normal(size=(1500, 32)) * 0.01])
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1)[:, None])
    tree = embedding_links.cover_tree(vectors)
    count, compared = np.zeros(len(vectors), int), 0
    for rows, others, linked in embedding_links.near_pairs(vectors, vectors, tree, tree, 0.95):
        count[rows] += len(others) if linked is None else linked.sum(1)
        compared += 0 if linked is None else linked.size
    assert (count == (vectors @ vectors.T >= 0.95).sum(1)).all()
    assert compared < 0.4 * len(vectors) ** 2


def test_learned_scores_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    prototypes = language_id.learn_prototypes(docs.where("doc_id % 4 != 0"), "text", "lang")
    judged = language_id.identify(docs.where("doc_id % 4 = 0"), "text", prototypes)
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    toxic = [np.array([1, 2, i]) for i in range(10, 60)]
    model = toxicity.fit_risk(toxic, toxic[:5] + [np.array([3, i]) for i in range(100, 200)], 0.05)
    assert model.weights[1] > 0 and model.weights[3] == 0


def test_unlabelled_corpus_keeps_documents_with_letters(spark):
    rows = [(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "", None), (5, "7 \u0436", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, df, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in kept) == [(1, "some words", None), (5, "7 \u0436", None)]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert ngram_join.similar_documents(none, "doc_id", "text").count() == 0
    assert substring_dedup.drop_repeated_passages(none, "doc_id", "text").count() == 0
    assert line_dedup.drop_repeated_lines(none, "doc_id", "text").count() == 0


def test_rows_without_a_key_keep_their_lines(spark):
    three = "a b\nc d\ne f"
    df = spark.createDataFrame([(None, three, 1, "x"), (0, three, 2, "x"), (None, "only\nthese\nlines", 3, "x")],
                               "doc_id long, text string, lines int, key string")
    rows = {r.lines: (r.text, r.n_removed) for r in line_dedup.drop_repeated_lines(df, "doc_id", "text").collect()}
    assert rows == {1: (three, 0), 2: ("", 3), 3: ("only\nthese\nlines", 0)}


def test_a_document_without_a_key_links_others(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [(1, " ".join(words[:92])), (None, " ".join(words)), (2, " ".join(words[8:]))]
    rows = ngram_join.similar_documents(spark.createDataFrame(texts, "id long, text string"), "id", "text",
                                        ngram_join.Similarity(5, 90)).collect()
    assert {r.id: r.component_id for r in rows} == {1: 1, 2: 1, None: 1}


def test_clashing_columns_of_judged_texts(spark):
    df = spark.createDataFrame([(1, "some words", "x", "y")], "doc_id long, text string, found string, row string")
    judged = language_id.identify(df, "text", language_id.learn_prototypes(df.withColumn("lang", F.lit("en")), "text", "lang"))
    assert [(r.found, r.row, r.lang_pred) for r in judged.collect()] == [("x", "y", "en")]


def test_fingerprints_compared_in_one_pass(spark, docs):
    both = docs.select("text", F.lit("one").alias("other"), fingerprints.fingerprint(F.col("text")).alias("a"),
                       fingerprints.fingerprint(F.lit("one")).alias("b"))
    want = fingerprints.compare_texts(both, {"near": ("a", "b")}).select("text", "a", "b", "near").collect()
    found = docs.select("text", fingerprints.compare_new_texts(
        {"a": F.col("text"), "b": F.lit("one")}, {"near": ("a", "b")}).alias("f")).select("text", "f.*").collect()
    assert sorted(found, key=str) == sorted(want, key=str)
