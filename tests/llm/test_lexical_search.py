"""Ranked search against scoring every document, on small texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from cartcast.llm import lexical_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def score_all(docs, queries, top):
    """Every query's best documents, by scoring each document with each query."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n = sum(1 for _, own in counts if own)
    total = sum(own.total() for _, own in counts)
    df = Counter(t for _, own in counts for t in own)
    found = []
    for item, text in queries:
        scores = []
        for key, own in counts:
            length = 50 + 50 * own.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * length)) for t in set(terms(text)) if own[t])
            if score > 0:
                scores.append((-score, key is None, key or 0))
        found += [(item, rank, None if none else key, -score)
                  for rank, (score, none, key) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    some = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=rng.randint(1, 80))) for _ in range(400)]
    odd = [None, "", " .,!", "W1 w1-W2_w3", "É é ÉW1", "w5 " * 30_000]
    return [*enumerate(some + odd + some[:60]), (None, "w1 w2 w250"), (7, "w1 w2 w250"), (7, "w1 w2 w250")]


@pytest.mark.parametrize("segment, window, block", [(1 << 19, 2048, 1 << 20), (300, 16, 40)])
def test_best_documents_match_scoring_all(spark, texts, monkeypatch, segment, window, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(lexical_search, "WINDOW", window)
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", block)
    queries = [(1, "w1 w2 w3 w250 w1"), (2, "W299, w298; w297 w0 é"), (3, None), (4, "nowhere"), (None, "w5 w0"),
               (1, "w1 w2 w3 w250 w1"), (5, " ".join(f"w{i}" for i in range(0, 300, 7)))]
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in texts], "id long, body string, score int, rank string").repartition(3)
    asked = spark.createDataFrame([(k, t, 1) for k, t in queries], "item long, text string, docs int")
    found = lexical_search.search(docs, "id", "body", asked, "item", "text", top=20).collect()
    assert sorted(map(tuple, found), key=str) == score_all(texts, queries, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    some = spark.createDataFrame([(1, "a b")], "id long, text string")
    for docs, queries in ((none, some), (some, none), (none, none)):
        found = lexical_search.search(docs, "id", "text", queries.withColumnRenamed("id", "item"), "item", "text")
        assert found.columns == ["item", "rank", "id", "score"] and found.count() == 0
