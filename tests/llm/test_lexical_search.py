"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from panelstats.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _ranked(docs: list, queries: list, count: int) -> list:
    """(item_id, rank, doc_id, score) by scoring all pairs."""
    counted = [(doc_id, _terms(text)) for doc_id, text in docs]
    n_docs = sum(1 for _, terms in counted if terms)
    n_terms = sum(terms.total() for _, terms in counted)
    df = Counter(term for _, terms in counted for term in terms)
    out = []
    for item_id, text in queries:
        scores = []
        for doc_id, terms in counted:
            if terms:
                m = 100 - 50 + (50 * terms.total() * n_docs) // n_terms
                score = 0
                for term in _terms(text).keys() & terms.keys():
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += weight * ((1_000_000_000 * terms[term]) // (1000 * terms[term] + 20 * m))
                if score:
                    scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:count], 1)]
    return sorted(out)


def _texts(choose: random.Random) -> list[str | None]:
    words = ["".join(choose.choices("abcdeé中", k=choose.randint(1, 5))) for _ in range(400)]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = []
    for _ in range(500):
        size = choose.choice([1, 3, 30, 200]) if choose.random() < 0.98 else 8000
        texts.append(choose.choice([" ", ", ", "\x00", "-"]).join(choose.choices(words, weights, k=size)))
    return texts + [None, "", "?!", texts[3].upper(), *[texts[7]] * 80]


@pytest.mark.parametrize("count, at_once", [(5, 256), (50, 7)])
def test_equals_scoring_all_documents(spark, monkeypatch, count, at_once):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", at_once)
    choose = random.Random(count)
    texts = _texts(choose)
    docs = [(i * 3, text) for i, text in enumerate(texts)]
    docs += [docs[5], (15, "a b c")]  # a repeated row, and an id with two texts
    queries = [(i, " ".join((choose.choice(texts) or "").split(" ")[:40])) for i in range(20)] + [(20, None), (21, ""), (22, "unheardof")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = lexical_search.search(table, lexical_search.build_index(table), spark.createDataFrame(queries, "item_id long, text string"), count)
    assert sorted(map(tuple, found.collect())) == _ranked(docs, queries, count)


def test_empty_tables_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "one word"), (None, "other"), (4, "word")], "doc_id long, text string")
    queries = spark.createDataFrame([("x", "word")], "item_id string, text string")
    index = lexical_search.build_index(docs)
    assert {(row.item_id, row.doc_id) for row in lexical_search.search(docs, index, queries).collect()} == {("x", None), ("x", 4)}
    assert lexical_search.search(docs, index, queries.limit(0)).count() == 0
    none = docs.limit(0)
    assert lexical_search.search(none, lexical_search.build_index(none), queries).count() == 0
