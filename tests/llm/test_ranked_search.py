"""Ranked search against scores of every document, on texts made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from odd_rows import TEXTS, documents

from eventlake.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def _expected(docs, items, k):
    counts = [(i, _terms(text)) for i, text in docs]
    documents, every = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            norm = 75 + 25 * c.total() * documents // max(every, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * norm))
                for term, n in _terms(text).items()
            )
            scores += [(-score, doc_id)] * (score > 0)
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def _texts(seed: int, count: int) -> list[tuple[int, str]]:
    """Texts over frequent and rare words, with copies, and with one word many times in some."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 900}" for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(count)]
    return [(i, texts[i - i % 4 if i % 3 else i] + " w7" * (i % 50)) for i in range(count)]


@pytest.mark.parametrize(("k", "chunk", "item_terms"), [(20, 8_000_000, 200_000), (3, 5_000, 10)])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, k, chunk, item_terms):
    monkeypatch.setattr(ranked_search, "CHUNK_CHARS", chunk)
    monkeypatch.setattr(ranked_search, "ITEM_TERMS", item_terms)
    docs, items = _texts(1, 600), [(i, text[:200]) for i, text in _texts(2, 12)]
    frame = spark.createDataFrame([(i, text, 0, 0) for i, text in items], "item_id bigint, text string, item int, score int")
    got = ranked_search.ranked_documents(documents(spark, docs).repartition(3), frame, k).collect()
    assert sorted(map(tuple, got)) == _expected(docs, items, k)


def test_odd_rows(spark):
    items = [(1, "One short text."), (2, None), (3, ""), (4, "?!"), (5, "你好 DON'T é́"), (6, "nowhere to be found"), (7, "xx aaaa aaaa")]
    schema = "item_id bigint, text string"
    frame = spark.createDataFrame([*items, items[0], (None, "short")], schema)
    got = ranked_search.ranked_documents(documents(spark, [*TEXTS, (None, "short")]), frame).collect()
    assert sorted(map(tuple, got)) == _expected(TEXTS, items, 20)
    assert ranked_search.ranked_documents(documents(spark, []), frame).count() == 0
    assert ranked_search.ranked_documents(documents(spark), frame.limit(0)).count() == 0
    repeated = ranked_search.ranked_documents(documents(spark, [(1, "a b"), (1, "a b"), (2, "c")]), spark.createDataFrame([(1, "a")], schema)).collect()
    assert [(r["rank"], r["doc_id"]) for r in sorted(repeated)] == [(1, 1), (2, 1)]
