"""Ranked lexical search: the best documents for each query of a given set.

A document scores, for each query term it holds, the term's weight times a share that
rises with the term's occurrences and falls with the document's length.  Everything
but the weight's logarithm is integer arithmetic, so scores never depend on the order
of addition.  Results are exact; only work is skipped.

1. Each text is read once and becomes its length and the counts of the queries' terms.
2. A task indexes blocks of documents.  Every term's posting list is clustered by document
   similarity, and each cluster keeps a summary: the largest share of every term in it.
3. A query walks its lists from the strongest term on.  A cluster is opened only if the
   summary's score, which no document inside can exceed, reaches the query's tenth best
   score so far.  A query stops when its remaining lists together cannot reach it.

Null and empty texts match nothing, and so do queries without terms.  Documents that
repeat an id rank one after another; those without an id come last among equals.
Queries are read in blocks of ``QUERIES``; rows that repeat a query's id are one query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.text import arrow_rows
from churnwise.llm.tokens import small_batches
from churnwise.sources.staging import stage

TOP = 10
QUERIES = 1000        # queries answered by one pass over the documents
CELLS = 1 << 23       # documents times terms of one indexed block
CLUSTER = 64          # documents of a cluster, about
SKETCH = 16           # numbers by which documents are compared when clustering
LAST_ID = (1 << 63) - 1

#: Bytes of a term stay (A-Z in lower case), all others become blanks.
_FOLD = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20
              for b in range(256))


def terms(text: str | bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters, in UTF-8."""
    raw = text.encode("utf-8", "replace") if isinstance(text, str) else text or b""
    return raw.translate(_FOLD).split()


def term_counts(docs: DataFrame, vocabulary: list[bytes], doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """doc_id, n (all terms of the text), and which terms of ``vocabulary`` occur how often."""
    numbers = {t: i for i, t in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n, sizes, found, times = [], [0], [], []
            for value in batch.column(1).cast(pa.large_binary()):
                words = terms(value.as_py())
                own = Counter(map(numbers.get, words))
                own.pop(None, None)
                n.append(len(words))
                sizes.append(sizes[-1] + len(own))
                found += own.keys()
                times += own.values()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "n": pa.array(n, pa.int64()),
                "terms": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                                  pa.array(found, pa.int32())),
                "times": pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                                  pa.array(times, pa.int64()))})

    chosen = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID)).alias("doc_id"),
                         F.col(text).alias("text"))
    return chosen.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>")


class Best:
    """The best documents of one query so far: scores and ids, best first."""

    def __init__(self, own: np.ndarray, weights: np.ndarray, top: int):
        self.terms, self.weights, self.top = own, weights[own], top
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score from which a document still matters."""
        return max(1, int(self.scores[-1])) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        scores = np.concatenate((self.scores, scores[good]))
        ids = np.concatenate((self.ids, ids[good]))
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]


def clusters(posting: np.ndarray, sketch: np.ndarray, size: int
             ) -> tuple[np.ndarray, np.ndarray]:
    """A posting list ordered by cluster, and where each cluster starts."""
    if len(posting) <= size:
        return posting, np.zeros(1, np.int64)
    nearest = np.argmax(sketch[posting] @ sketch[posting[::size]].T, axis=1)
    order = np.argsort(nearest, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(nearest[order]) != 0))
    return posting[order], starts


def search_block(ids: np.ndarray, share: np.ndarray, weights: np.ndarray,
                 queries: list[Best], size: int = CLUSTER) -> None:
    """Add a block's best documents to each query.

    ``share`` has a row per document and a column per term.  Clusters have about
    ``size`` documents.
    """
    strongest = weights * share.max(axis=0)
    signs = np.random.default_rng(7).choice([-1.0, 1.0], (share.shape[1], SKETCH))
    signs = (signs * weights[:, None]).astype(np.float32)
    sketch = np.concatenate([share[a:a + 256].astype(np.float32) @ signs
                             for a in range(0, len(ids), 256)])
    sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9
    holders: dict[int, list[tuple[int, int]]] = {}
    for q, query in enumerate(queries):
        order = np.argsort(-strongest[query.terms], kind="stable")
        left = np.cumsum(strongest[query.terms][order][::-1])[::-1]
        for term, rest in zip(query.terms[order].tolist(), left.tolist()):
            if strongest[term]:
                holders.setdefault(term, []).append((q, rest))
    seen = np.zeros((len(queries), len(ids)), dtype=bool)
    place = np.zeros(share.shape[1], np.int64)
    for term in sorted(holders, key=lambda t: -strongest[t]):
        asking = [q for q, rest in holders[term] if rest >= queries[q].least]
        if not asking:
            continue
        posting, starts = clusters(np.flatnonzero(share[:, term]), sketch, size)
        columns = np.unique(np.concatenate([queries[q].terms for q in asking]))
        place[columns] = np.arange(len(columns))
        summary = np.maximum.reduceat(share[np.ix_(posting, columns)], starts, axis=0)
        cluster = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(posting))))
        for q in asking:
            query = queries[q]
            bound = summary[:, place[query.terms]] @ query.weights
            first = bound == bound.max()
            for chosen in (first, ~first):  # the best cluster raises the bar for the others
                open_ = posting[(chosen & (bound >= query.least))[cluster]]
                open_ = open_[~seen[q, open_]]
                if len(open_):
                    seen[q, open_] = True
                    query.add(share[np.ix_(open_, query.terms)] @ query.weights, ids[open_])


def _search(counts: DataFrame, weights: np.ndarray, queries: dict[int, np.ndarray],
            documents: int, length: int, top: int) -> DataFrame:
    """The best documents of every query in each task's part of the corpus."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows, most = [], 0, max(1, CELLS // max(1, len(weights)))
        for batch in batches:
            for at in range(0, batch.num_rows, most):
                piece = batch.slice(at, most)
                if rows + piece.num_rows > most:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
                held.append(piece)
                rows += piece.num_rows
        if held:
            yield pa.Table.from_batches(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [Best(own, weights, top) for own in queries.values()]
        for table in blocks(batches):
            lists = table["terms"].combine_chunks()
            term = lists.flatten().to_numpy()
            row = np.repeat(np.arange(table.num_rows), np.diff(lists.offsets.to_numpy()))
            times = table["times"].combine_chunks().flatten().to_numpy()
            norm = 10 + 90 * table["n"].to_numpy() * documents // max(1, length)
            share = np.zeros((table.num_rows, len(weights)), np.int32)
            share[row, term] = 1_000_000_000 * times // (1000 * times + 8 * norm[row])
            search_block(table["doc_id"].to_numpy(), share, weights, asked)
        for item, best in zip(queries, asked):
            if len(best.ids):
                yield pa.RecordBatch.from_pydict({
                    "item_id": pa.array([item] * len(best.ids), pa.int64()),
                    "doc_id": best.ids, "score": best.scores})

    # Counts are small to read but slow to search: more tasks than their files give.
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.where("size(terms) > 0").repartition(parts).mapInArrow(
        search, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, top: int, *parts: str) -> DataFrame:
    order = Window.partitionBy("item_id", *parts).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text"
                   ) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``top`` documents for each item."""
    asked = items.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text"))
    passes = max(1, -(-asked.count() // QUERIES))
    answers = []
    for k in range(passes):
        own: dict[int, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).collect():
            own.setdefault(row["id"], set()).update(terms(row["text"]))
        vocabulary = sorted(set().union(*own.values()))
        number = {t: i for i, t in enumerate(vocabulary)}
        with arrow_rows(docs.sparkSession):
            counts = stage(term_counts(docs, vocabulary, doc_id, text), "term-counts")
        documents, length = counts.agg(F.count(F.when(F.col("n") > 0, 1)),
                                       F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        held = counts.select(F.explode("terms").alias("term")).groupBy("term").count()
        for row in held.collect():     # a row per term of the queries
            weights[row["term"]] = math.floor(1000 * math.log((2 * documents + 2)
                                                              / (2 * row["count"] + 1)))
        queries = {i: np.array(sorted(number[t] for t in words), np.int64)
                   for i, words in own.items() if words}
        found = _search(counts, weights, queries, documents, length, top)
        answers.append(found.withColumn("part", F.spark_partition_id() % 64))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    # Parts are ranked first, so that no task sees the finds of all tasks.
    best = _ranked(_ranked(found, top, "part").drop("rank"), top)
    return best.select("item_id", "rank", F.when(F.col("doc_id") != LAST_ID, F.col("doc_id"))
                       .alias("doc_id"), "score")
