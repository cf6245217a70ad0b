"""Corpus operators against plain loops over the same rows, and on empty tables.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartcast.llm import (chat, embedding_links, fingerprints, language_id, line_dedup, mixing, packing, queries,
                          toxicity)


def test_runs_of_letters_are_bound_and_bundled():
    texts = ["ab cd", "", None, "Ab  cd!", " xyz ", "q", "42", "ab cd"]
    letters, codes = language_id.letter_vectors().astype(int), language_id.letter_codes()
    found, has_letter = language_id.bundle(texts)
    for text, vector in zip(texts, found):
        spaced = "".join(c if c.isalpha() else " " for c in text or "").split()
        row = [int(codes[ord(c)]) for c in " " + " ".join(spaced) + " "] if spaced else []
        want = np.zeros(language_id.DIMENSIONS)
        for a, b, c in zip(row, row[1:], row[2:]):
            want += np.roll(letters[a], 2) * np.roll(letters[b], 1) * letters[c]
        assert (vector == want).all(), text
    assert has_letter.tolist() == [True, False, False, True, True, True, False, True]


def test_targets_match_a_plain_resharing(spark):
    sizes, weights = {"a": 1000, "b": 10, "c": 90, "d": 400, "e": 0}, {"a": 1, "b": 9, "c": 3, "d": 2, "e": 5}
    want, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        capped = {s for s in free if share[s] > 3 * sizes[s]}
        if not capped:
            want |= share
            break
        want |= {s: 3 * sizes[s] for s in capped}
        left, free = left - sum(want[s] for s in capped), free - capped
    df = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.share_targets(df, 3.0).collect()} == pytest.approx(want)


def test_every_row_is_taken_as_often_as_expected_or_once_more(spark):
    rng = random.Random(8)
    rows = [(i % 500, rng.randint(0, 60), "hot" if i % 3 else f"s{i % 4}") for i in range(3000)]  # keys repeat
    df = spark.createDataFrame(rows, "doc_id long, words long, source string")
    weights = spark.createDataFrame([("hot", 1), ("s0", 5), ("s1", 2), ("s2", 0)], "source string, weight int")
    taken = [mixing.mix_sources(d, F.col("words"), "source", weights).collect() for d in (df, df.repartition(7))]
    assert sorted(taken[0]) == sorted(taken[1])
    for source in ("hot", "s0", "s1", "s2", "s3"):
        own = [r for r in taken[0] if r.source == source]
        size = sum(r[1] for r in rows if r[2] == source)
        rate = own[0].target / size
        assert {r.source_size for r in own} == {size}
        assert all(np.floor(rate) <= r.copies <= np.ceil(rate) for r in own)
        assert abs(sum(r.copies for r in own) - rate * len(own)) <= 1
        assert sum(r.copies * r.size for r in own) == pytest.approx(own[0].target, rel=0.02)


def test_windows_of_turns_match_a_plain_loop(spark):
    rng, budget = random.Random(9), chat.Budget(40, 15)
    turns = {c: [("system" if c % 2 and not i else ["user", "assistant"][i % 2], " ".join(["word"] * rng.randint(0, 50 if i == 7 else 12)))
                 for i in range(rng.randint(1, 25))] for c in range(12)}
    want = {}
    for c, own in turns.items():
        begin = np.cumsum([0] + [len(text.split()) + 3 for _, text in own]).tolist()
        windows = []
        for i in range(len(own)):
            bucket = begin[i] // budget.new
            first = next(begin[j] for j in range(len(own)) if begin[j] // budget.new == bucket)
            if first == begin[i] or begin[i + 1] - first > budget.new:
                before = [j for j in range(i) if begin[j] >= begin[i] - budget.history]
                system = [0] if i and own[0][0] == "system" and 0 not in before else []
                windows.append((system + before, []))
            windows[-1][1].append(i)
        for number, (before, new) in enumerate(windows):
            text = "".join(f"[INST]{own[j][0]}[/INST]{own[j][1]}</s>" for j in before + new)
            want[c, number] = (text, len(before), "".join(own[j][1] for j in new if own[j][0] == "assistant"))
    df = spark.createDataFrame([(c, i, *t) for c, own in turns.items() for i, t in enumerate(own)],
                               "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(df, budget).withColumn("said", chat.read_loss(F.col("formatted"), F.col("loss")))
    assert {(r.conv_id, r.window): (r.formatted, r.repeated, r.said) for r in found.collect()} == want


def test_repeated_lines_match_a_plain_loop(spark):
    rng = random.Random(10)
    pool = [f"line {i}" for i in range(12)] + ["", "  "]
    texts = {i: "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 40))) for i in range(40)}
    texts[50] = "\n".join(f"own {i}" for i in range(5000)) + "\n" + texts[3]  # a long one
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        lines, gone = text.split("\n"), set()
        full = [n for n, line in enumerate(lines) if line.strip()]
        for window in zip(full, full[1:], full[2:]):
            passage = tuple(lines[n] for n in window)
            if passage in seen:
                gone |= set(range(window[0], window[2] + 1))
            seen.add(passage)
        want[i] = ("\n".join(line for n, line in enumerate(lines) if n not in gone), len(gone))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = line_dedup.drop_repeated_lines(df, "doc_id", "text").collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == want


def test_toxic_texts_are_found_among_held_out_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")  # the smaller ones have too few toxic texts to learn from
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    toxic, found, clean, wrong = held_out.agg(
        F.expr("count_if(toxic = 1)"), F.expr("count_if(toxic = 1 AND predicted = 1)"),
        F.expr("count_if(toxic = 0)"), F.expr("count_if(toxic = 0 AND predicted = 1)")).first()
    assert found / toxic > 0.8 and wrong / clean < 0.01


def test_a_corpus_goes_through_all_stages(spark, tmp_path):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(500)]
    passage = "\n".join(" ".join(rng.choices(words, k=8)) for _ in range(4))
    own = [" ".join(rng.choices(words, k=60)) for _ in range(30)]
    texts = [*own, own[2] + " more", own[5], "12 + 3", None, "", f"{own[7][:50]}\n{passage}", passage]
    rows = [(i, t, "en" if i % 2 else None, "web", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Near and exact copies, texts without a letter, and what only repeats an earlier passage are gone.
    assert {r.doc_id for r in pieces} == {*range(30), 35}
    assert all(r.length == len(r.ids) for r in pieces)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, toxic int")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    vectors = spark.createDataFrame([], "k long, v array<double>")
    weights = spark.createDataFrame([], "source string, weight int")
    vocabulary = queries.tokenizer_file()
    model = toxicity.learn_toxicity(docs, docs, "doc_id", "text", "toxic")
    results = [
        mixing.take_copies(mixing.mix_sources(docs, mixing.word_count(F.col("text")), "source", weights)),
        chat.format_conversations(turns),
        embedding_links.link_embeddings(vectors, "k", "v"),
        packing.pack_texts(docs, "doc_id", "text", vocabulary, 1),
        docs.select(toxicity.toxicity(F.col("text"), model)),
        docs.select(fingerprints.fingerprint(F.col("text"))),
        language_id.identify(docs, "text", language_id.learn_prototypes(docs, "text", "lang")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
