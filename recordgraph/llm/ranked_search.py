"""Ranked search for many queries at once, with the work that queries share done once.

A document's score for a query is a sum over the query's terms. Terms that stand in the same queries are added up first, and
queries that begin with the same such sets, the most shared first, go on from the same partial sum. Every document passes
through this graph of sums once for all queries. Each task keeps only its best documents for each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .scratch import Scratch

QUERY_TERMS_AT_ONCE = 200_000
CELLS = 1 << 21
BYTES_AT_ONCE = 1 << 20
POSTINGS = "id long, n long, terms array<int>, counts array<int>"
# Letters and digits of ASCII, A to Z in lower case, and all other characters' bytes stay; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded length."""
    text, start = text.translate(TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


@dataclass
class Queries:
    """Some queries, their vocabulary, and the graph of sums that gives all their scores.

    Set ``s`` adds up, for each of its leaves, the score of a term times its repeats in the query. Node ``n`` adds the set
    ``sets[n]`` to the node ``parents[n]``; node 0 is nothing. The nodes of a level stand together, after their parents.
    """

    ids: list
    vocabulary: dict[bytes, int] = field(default_factory=dict)
    leaves: list[tuple[int, int, int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    sets: list[int] = field(default_factory=lambda: [0])
    levels: list[int] = field(default_factory=lambda: [0, 1])
    ends: list[int] = field(default_factory=list)

    @classmethod
    def plan(cls, ids: list, texts: list[Counter]) -> Queries:
        """The graph for queries given as terms with their repeats."""
        self = cls(ids)
        users: dict[tuple[bytes, int], list[int]] = {}
        for query, counts in enumerate(texts):
            for leaf in sorted(counts.items()):
                users.setdefault(leaf, []).append(query)
        shared: dict[tuple[int, ...], list[tuple[bytes, int]]] = {}
        for leaf, queries in users.items():
            shared.setdefault(tuple(queries), []).append(leaf)
        paths: list[list[int]] = [[] for _ in texts]
        # The most shared sets come first, so that queries part as late as they can.
        for number, queries in enumerate(sorted(shared, key=lambda q: (-len(q), q))):
            for term, repeats in shared[queries]:
                self.leaves.append((self.vocabulary.setdefault(term, len(self.vocabulary)), repeats, number))
            for query in queries:
                paths[query].append(number)
        self.ends, depth = [0] * len(texts), 0
        while going := [query for query, path in enumerate(paths) if len(path) > depth]:
            made: dict[tuple[int, int], int] = {}
            for query in going:
                step = self.ends[query], paths[query][depth]
                if step not in made:
                    made[step] = len(self.parents)
                    self.parents.append(step[0])
                    self.sets.append(step[1])
                self.ends[query] = made[step]
            self.levels.append(len(self.parents))
            depth += 1
        return self


def in_blocks(queries: DataFrame, id_col: str, text_col: str, most_terms: int) -> Iterator[Queries]:
    """The queries in blocks of about ``most_terms`` different terms each; the driver holds one block at a time."""
    ids, texts, size = [], [], 0
    rows: Iterable[Row] = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).distinct().toLocalIterator()
    for row in rows:
        counts = Counter(term for part in terms(bytes(row["text"] or b"")) for term in part)
        if counts:
            ids.append(row["id"])
            texts.append(counts)
            size += len(counts)
        if size >= most_terms:
            yield Queries.plan(ids, texts)
            ids, texts, size = [], [], 0
    if texts:
        yield Queries.plan(ids, texts)


def _postings(batches: Iterable[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Each document's number of terms, and how often it has each term of the vocabulary."""
    for batch in batches:
        rows = []
        for number, text in zip(batch["id"], batch["text"], strict=True):
            n, counts = 0, Counter()
            for part in terms(text):
                n += len(part)
                counts.update([vocabulary[term] for term in part if term in vocabulary])
            rows.append((number, n, list(counts), list(counts.values())))
        yield pd.DataFrame(rows, columns=["id", "n", "terms", "counts"])


class Scorer:
    """Scores documents for all queries of a block and keeps the ``k`` best of each."""

    def __init__(self, queries: Queries, weights: np.ndarray, n_documents: int, n_terms: int, k: int):
        self.queries, self.weights, self.n_documents, self.n_terms, self.k = queries, weights, n_documents, n_terms, k
        leaves = np.array(sorted(queries.leaves), np.int64).reshape(-1, 3)
        self.repeats, self.leaf_set = leaves[:, 1], leaves[:, 2]
        self.first = np.searchsorted(leaves[:, 0], np.arange(len(queries.vocabulary) + 1))
        self.parents, self.sets, self.ends = (np.array(x) for x in (queries.parents, queries.sets, queries.ends))
        self.documents_at_once = max(16, CELLS // len(queries.parents))
        self.least = np.ones(len(queries.ids), np.int64)
        self.best = np.zeros((3, 0), np.int64)

    def term_scores(self, batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every term of every document: the document's place, the term and its score."""
        place = np.repeat(np.arange(len(batch)), batch["terms"].str.len())
        term, count = (np.concatenate(batch[name].to_numpy()).astype(np.int64) for name in ("terms", "counts"))
        # 75 * n * N can exceed 64 bits, so the length part is taken in Python's integers.
        length = np.array([25 + 75 * n * self.n_documents // self.n_terms for n in batch["n"].tolist()], np.int64)
        return place, term, self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[place]))

    def add(self, batch: pd.DataFrame) -> None:
        """Take some documents into account."""
        place, term, score = self.term_scores(batch)
        width, graph = len(batch), self.queries
        leaves = self.first[term + 1] - self.first[term]
        each = np.repeat(np.arange(len(term)), leaves)
        leaf = np.arange(len(each)) - np.repeat(np.cumsum(leaves) - leaves, leaves) + self.first[term][each]
        sets = np.zeros(width * (int(self.leaf_set.max()) + 1), np.int64)
        np.add.at(sets, self.leaf_set[leaf] * width + place[each], self.repeats[leaf] * score[each])
        sets = sets.reshape(-1, width)
        sums = np.zeros((len(graph.parents), width), np.int64)
        for start, end in zip(graph.levels[1:], graph.levels[2:]):
            np.add(sums[self.parents[start:end]], sets[self.sets[start:end]], out=sums[start:end])
        scores = sums[self.ends]
        query, where = np.nonzero(scores >= self.least[:, None])
        self.keep(np.stack([query, batch["id"].to_numpy()[where], scores[query, where]]))

    def keep(self, found: np.ndarray) -> None:
        """Merge rows of query, document and score into the best so far."""
        both = np.concatenate([self.best, found], axis=1)
        both = both[:, np.lexsort((both[1], -both[2], both[0]))]
        rank = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        self.best = both[:, rank < self.k]
        last = both[:, rank == self.k - 1]
        self.least[last[0]] = last[2]


def _best(batches: Iterable[pd.DataFrame], scorer: Scorer) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch[batch["terms"].str.len() > 0]
        for start in range(0, len(batch), scorer.documents_at_once):
            scorer.add(batch.iloc[start:start + scorer.documents_at_once])
    query, document, score = scorer.best
    ids = pd.Series([scorer.queries.ids[q] for q in query], dtype=object)
    yield pd.DataFrame({"query": query, "query_id": ids, "id": document, "score": score})


def search(documents: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text", query_terms_at_once: int = QUERY_TERMS_AT_ONCE) -> DataFrame:
    """The ``k`` best documents of each query with a score above 0: the query's id, rank, the document's id and score.

    Equal scores go by ascending document id. Repeated documents are ranked one by one; documents without an id are left out.
    Equal rows of ``queries`` are one query; one without terms finds nothing. Queries are taken in blocks, each of which reads
    the documents once.
    """
    spark = documents.sparkSession
    ship_code(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    texts = texts.where("id IS NOT NULL")
    query_id = queries.schema[query_id_col].dataType.simpleString()
    scratch = Scratch(spark, "ranked-search")
    found = [_search(texts, block, k, scratch, f"block-{number}", query_id)
             for number, block in enumerate(in_blocks(queries, query_id_col, query_text_col, query_terms_at_once))]
    none = spark.createDataFrame([], f"query_id {query_id}, rank int, id long, score long")
    return reduce(DataFrame.union, found, none).toDF(query_id_col, "rank", id_col, "score")


def _search(texts: DataFrame, queries: Queries, k: int, scratch: Scratch, name: str, query_id: str) -> DataFrame:
    vocabulary = queries.vocabulary
    postings = scratch.keep(texts.mapInPandas(lambda batches: _postings(batches, vocabulary), POSTINGS), name)
    size = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    best = postings.mapInPandas(lambda batches: _best(batches, Scorer(queries, weights, *size, k)),
                                f"query int, query_id {query_id}, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
