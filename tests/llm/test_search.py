"""Ranked search against scoring every document for every query."""

import math
import random
import re

import numpy as np

from rivulet.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, items, top=10):
    texts = [(i, terms_of(t)) for i, t in docs]
    n, total = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    rows = []
    for item, text in items:
        scores = []
        for doc, terms in texts:
            score = 0
            for term in set(terms_of(text)):
                times = terms.count(term)
                if times:
                    df = sum(term in t for _, t in texts)
                    m = 100 - 90 + (90 * len(terms) * n) // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * ((10**9 * times) // (1000 * times + 8 * m))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


def test_search_equals_scoring_everything(spark):
    rng = random.Random(1)
    names = ["The", "of", "Éa", "x1", "naïve", *(f"w{i}" for i in range(60))]
    weights = [1 / (i + 1) for i in range(len(names))]
    docs = [(i, " ".join(rng.choices(names, weights, k=rng.randint(1, 40)))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(15)] + [(2000, None), (2001, ""), (2002, " ?! "), (2003, "w59 " * 3000)]
    items = [(i, ", ".join(rng.choices(names, weights, k=12))) for i in range(12)]
    items += [(50, docs[7][1]), (51, None), (52, "unheard"), (53, "..."), (54, "w59 W59 w59")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, size int").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    for pass_queries in (lexical_search.PASS_QUERIES, 5):
        found = lexical_search.search(frame, queries, pass_queries=pass_queries)
        assert sorted(map(tuple, found.collect())) == by_hand(docs, items)


def test_blocks_are_skipped_and_nothing_is_lost():
    """Many small blocks: the bounds rule most of them out, and the best stay."""
    rng = np.random.default_rng(2)
    docs, terms = 3000, 40
    held = rng.random((docs, terms)) < np.linspace(0.01, 0.6, terms)
    scores = np.where(held, rng.integers(1, 100, (docs, terms)) * np.linspace(40, 1, terms).astype(int), 0)
    doc, term = np.nonzero(held)
    segment = lexical_search.Segment(doc, term, scores[doc, term], terms)
    queries = [np.sort(rng.choice(terms, 12, replace=False)) for _ in range(20)]
    best = lexical_search.BestDocuments(queries, terms, block_docs=16)
    judged = []
    candidates = lexical_search.TermBlocks.candidates

    class Counted(lexical_search.TermBlocks):
        def candidates(self, query, least):
            found = candidates(self, query, least)
            judged.append((len(found), len(self.postings)))
            return found

    lexical_search.TermBlocks, kept = Counted, lexical_search.TermBlocks
    try:
        best.search(segment, np.arange(docs), np.arange(docs))
    finally:
        lexical_search.TermBlocks = kept
    for query, (score, ids, _) in zip(queries, best.found):
        total = scores[:, query].sum(axis=1)
        want = np.lexsort((np.arange(docs), -total))[:10]
        assert ids.tolist() == want.tolist() and score.tolist() == total[want].tolist()
    assert sum(n for n, _ in judged) < 0.7 * sum(n for _, n in judged)


def test_search_in_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
