"""Ranked lexical search: the best documents for every query by weighted term frequencies.

A term is a run of ASCII letters, digits and non-ASCII characters; case is ignored for
A-Z.  Rare terms weigh more, and a term adds less the longer its document is (see
``term_weight`` and ``term_score``).  All scores are whole numbers.

One pass over the texts counts terms and keeps, for every document, those that some
query asks for.  Statistics are sums over all documents.  The search then goes through the
documents in segments.  In each, the posting list of every term is cut into blocks of
similar documents: they are grouped around evenly spaced members by a short random
projection of their scores.  A block's summary holds the highest score that any of its
documents has for each term.  Added up over a query's terms it bounds the query's score
for the whole block, and only if the bound is below the query's tenth best score so far
is the block skipped.  So results are exact.  Terms are taken from rare to common.
A document is judged in the list of its rarest term, so summaries need only that term
and more common ones.

Null and empty texts have no terms and match nothing.  Queries without terms have no
results; queries with the same id are answered one by one.  Equal scores are ranked by
document id, null ids last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.decontaminate import words
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

TOP = 10

#: Queries that are answered in one pass over the documents.
PASS_QUERIES = 2_000

#: Documents that are searched together, and of one block on average.
SEGMENT_DOCS = 16_384
BLOCK_DOCS = 64

#: Length of the projection that tells which documents are similar.
PROJECTED = 12

NO_ID = 2**63 - 1


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_score(weight, times, size, documents: int, total: int):
    """What a term adds that occurs ``times`` in a document of ``size`` terms."""
    length = 10 + 90 * size * documents // total
    return weight * (1_000_000_000 * times // (1000 * times + 8 * length))


def _postings(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, size, terms, times``: every document's number of terms and how often it has those of the queries."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, times = [], [0], [], []
            for text in batch["text"]:
                sequence = words(text.as_py())
                found = Counter(map(numbers.get, sequence))
                found.pop(None, None)
                sizes.append(len(sequence))
                terms += found.keys()
                times += found.values()
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        counted, "doc_id long, size long, terms array<int>, times array<int>"
    )


class TermBlocks:
    """The posting list of one term, in blocks of similar documents with their summaries."""

    def __init__(self, segment: Segment, postings: np.ndarray, block_docs: int):
        self.segment, self.postings = segment, postings
        near = segment.projected[segment.doc[postings]]
        blocks = -(-len(postings) // block_docs)
        middles = near[np.arange(blocks) * len(near) // blocks]
        self.block = (near @ middles.T).argmax(axis=1)
        entries, owner = segment.rest_of(postings)
        first = segment.term[postings[0]]
        self.highest = np.zeros((blocks, segment.terms - first), np.int64)
        np.maximum.at(self.highest, (self.block[owner], segment.term[entries] - first), segment.score[entries])
        self.first = first

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Postings in blocks that may reach ``least`` for the query's terms from this one on."""
        bound = self.highest[:, query - self.first].sum(axis=1)
        return self.postings[(bound >= least)[self.block]]


class Segment:
    """Scores of some documents for the queries' terms, by document and from rare to common."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, score: np.ndarray, terms: int):
        order = np.argsort(doc * terms + term)
        self.doc, self.term, self.score, self.terms = doc[order], term[order], score[order], terms
        documents = int(self.doc[-1]) + 1 if len(doc) else 0
        self.ends = np.searchsorted(self.doc, np.arange(documents), side="right")
        axes = np.random.default_rng(0).normal(size=(terms, PROJECTED))
        self.projected = np.stack(
            [np.bincount(self.doc, self.score * axes[self.term, k], documents) for k in range(PROJECTED)], axis=1
        )
        self.projected /= np.maximum(np.linalg.norm(self.projected, axis=1, keepdims=True), 1e-9)

    def lists(self) -> Iterator[tuple[int, np.ndarray]]:
        """Every term with its postings, from rare to common."""
        order = np.argsort(self.term, kind="stable")
        cuts = np.nonzero(np.diff(self.term[order]))[0] + 1
        for postings in np.split(order, cuts) if len(order) else ():
            yield int(self.term[postings[0]]), postings

    def rest_of(self, postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All entries from each posting to the end of its document, and the place of the posting they belong to."""
        sizes = self.ends[self.doc[postings]] - postings
        owner = np.repeat(np.arange(len(postings)), sizes)
        return np.arange(len(owner)) - np.repeat(sizes.cumsum() - sizes - postings, sizes), owner


class BestDocuments:
    """The best documents of every query among those seen so far."""

    def __init__(self, queries: list[np.ndarray], terms: int, top: int = TOP, block_docs: int = BLOCK_DOCS):
        self.queries, self.terms, self.top, self.block_docs = queries, terms, top, block_docs
        self.asking: dict[int, list[int]] = {}
        for number, query in enumerate(queries):
            for term in query.tolist():
                self.asking.setdefault(term, []).append(number)
        self.wanted = np.zeros((len(queries), terms), bool)
        for number, query in enumerate(queries):
            self.wanted[number, query] = True
        empty = np.zeros(0, np.int64)
        self.found = [(empty, empty, empty)] * len(queries)  # score, id and row of the best, in order
        self.least = [1] * len(queries)

    def search(self, segment: Segment, doc_ids: np.ndarray, rows: np.ndarray) -> None:
        """Take in a segment, given the id and a unique number of each of its documents."""
        for term, postings in segment.lists():
            blocks = TermBlocks(segment, postings, self.block_docs)
            for number in self.asking[term]:
                query = self.queries[number]
                chosen = blocks.candidates(query[np.searchsorted(query, term) :], self.least[number])
                if len(chosen):
                    entries, owner = segment.rest_of(chosen)
                    asked = self.wanted[number, segment.term[entries]]
                    scores = np.bincount(owner[asked], segment.score[entries[asked]], len(chosen)).astype(np.int64)
                    good = scores >= self.least[number]
                    docs = segment.doc[chosen[good]]
                    self._add(number, scores[good], doc_ids[docs], rows[docs])

    def _add(self, number: int, scores: np.ndarray, doc_ids: np.ndarray, rows: np.ndarray) -> None:
        """Keep the best.  A document seen again, in the list of a more common term, has a lower score then."""
        scores, doc_ids, rows = (np.concatenate(x) for x in zip(self.found[number], (scores, doc_ids, rows)))
        order = np.lexsort((rows, doc_ids, -scores))
        _, first = np.unique(rows[order], return_index=True)
        order = order[np.sort(first)[: self.top]]
        self.found[number] = scores[order], doc_ids[order], rows[order]
        if len(order) == self.top:
            self.least[number] = int(scores[order[-1]])


def _searched(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, ranks: np.ndarray, n: int, total: int, top: int):
    """The best documents of every query in each partition: ``query, doc_id, score``."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(queries, len(weights), top)
        seen = 0
        for batch in batches:
            for at in range(0, batch.num_rows, SEGMENT_DOCS):
                part = batch.slice(at, SEGMENT_DOCS)
                sizes = part["size"].to_numpy()
                lists = part["terms"]
                doc = np.repeat(np.arange(len(sizes)), lists.value_lengths().to_numpy())
                term = ranks[lists.flatten().to_numpy()]
                times = part["times"].flatten().to_numpy().astype(np.int64)
                score = term_score(weights[term], times, sizes[doc], n, total)
                ids = part["doc_id"].fill_null(NO_ID).to_numpy()
                best.search(Segment(doc, term, score, len(weights)), ids, np.arange(seen, seen + len(ids)))
                seen += len(ids)
        number = np.repeat(np.arange(len(queries)), [len(f[0]) for f in best.found])
        scores, ids = (np.concatenate([f[k] for f in best.found]) for k in (0, 1))
        yield pa.record_batch([pa.array(number), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], ["query", "doc_id", "score"])

    return postings.mapInArrow(searched, "query long, doc_id long, score long")


def _answered(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], top: int) -> DataFrame:
    """The best documents for the queries of one pass."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    path = work_dir(spark, "postings")
    _postings(docs, numbers).write.parquet(path)
    postings = spark.read.parquet(path)
    n, total = postings.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    holding = np.zeros(len(numbers), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    order = np.argsort(holding, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    weights = np.array([term_weight(n, h) for h in holding[order].tolist()], np.int64)
    queries = [np.sort(ranks[[numbers[t] for t in terms]]) for _, terms in items]
    best = _searched(postings, queries, weights, ranks, n, max(total or 0, 1), top)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "query long, item_id long")
    place = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, top: int = TOP, pass_queries: int = PASS_QUERIES) -> DataFrame:
    """The ``top`` best documents (``doc_id, text``) for the text of each item (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``.  Items come in blocks of ``pass_queries``, each
    answered by a pass over the documents and written before the next is read.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "answers")
    schema = "item_id long, rank int, doc_id long, score long"
    answers = [spark.createDataFrame([], schema)]
    block: list[tuple[int | None, list[bytes]]] = []

    def answer() -> None:
        place = f"{path}/{len(answers)}"
        _answered(docs, block, top).write.parquet(place)
        answers.append(spark.read.schema(schema).parquet(place))
        block.clear()

    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    for item, text in texts.toLocalIterator():
        terms = sorted(set(words(bytes(text) if text else None)))
        if terms:
            block.append((item, terms))
            if len(block) == pass_queries:
                answer()
    if block:
        answer()
    return reduce(DataFrame.unionByName, answers)


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the whole ``documents`` table most like each row of the ``benchmark`` table."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
