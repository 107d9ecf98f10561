"""Ranked search against a plain computation of every score."""

import math
import re
from collections import Counter

from recordgraph.llm import ranked_search

DOCUMENT, QUERY = "doc_id long, text string, item_id string, score string", "item_id long, text string, rank string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_search(documents, queries, k=10):
    """Every document scored for every query, term by term."""
    words = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counted = [(i, Counter(words.findall(lowered(text)))) for i, text in documents if i is not None]
    n_documents, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    out = set()
    for item, text in set(queries):
        found = []
        for i, counts in counted:
            length = 25 + (75 * counts.total() * n_documents) // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                        for t in words.findall(lowered(text)) if counts[t])
            found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1) if score < 0}
    return out


def found(result):
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_odd_rows_and_many_blocks(spark):
    documents = [(1, "Blue fish, BLUE sky."), (2, "blue fish blue sky"), (3, None), (4, ""), (5, "!!! ---"), (None, "blue fish"),
                 (6, "Été   ÉTÉ été"), (7, "fish " * 300_000 + "blue"), (8, "x1 42 fish_sky"), (9, "x1"), (10, "sky sky sky")]
    queries = [(1, "blue fish"), (1, "blue fish"), (1, "the sky"), (2, "blue blue fish sky"), (3, None), (4, "..."), (5, "Été été"),
               (6, "42 X1"), (None, "fish"), (7, "sky blue fish"), (8, "absent words")]
    d = spark.createDataFrame([(*row, "other", "other") for row in documents], DOCUMENT).repartition(3)
    q = spark.createDataFrame([(*row, "other") for row in queries], QUERY)
    for at_once in (1, 5, 1000):
        result = ranked_search.search(d, q, k=3, query_terms_at_once=at_once)
        assert result.columns == ["item_id", "rank", "doc_id", "score"]
        assert found(result) == plain_search(documents, queries, k=3)


def test_shared_terms_are_added_once():
    texts = [Counter("a b c d".split()), Counter("a b c e".split()), Counter("a b f f".split()), Counter("a b c d".split())]
    plan = ranked_search.Queries.plan([1, 2, 3, 4], texts)
    assert len(plan.parents) - 1 < sum(map(len, texts))
    assert plan.ends[0] == plan.ends[3] and len({plan.ends[0], plan.ends[1], plan.ends[2]}) == 3


def test_empty_tables(spark):
    documents, queries = spark.createDataFrame([], DOCUMENT), spark.createDataFrame([(1, "a", "")], QUERY)
    assert ranked_search.search(documents, queries).collect() == []
    assert ranked_search.search(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).collect() == []


def test_query(spark, odd_dir):
    documents, queries = ([tuple(r) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").select(column, "text").collect()]
                          for name, column in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert found(ranked_search.benchmark_matches(spark, odd_dir)) == plain_search(documents, queries)
