"""Vector codes against the same steps in Python's own integers."""

import hashlib
import math
from fractions import Fraction

import numpy as np
import pytest

from recordgraph.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """The contract in plain Python: {(id, vector): (code, error)} and the digest of the codebooks."""
    kept = sorted(((i, v) for i, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    size = len(kept[0][1]) // parts
    cut = [[tuple(math.floor(Fraction(x) * 1024) for x in v[p * size:(p + 1) * size]) for p in range(parts)] for _, v in kept]
    books = [[row[p] for row in cut[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for row in cut:
                members.setdefault(nearest(row[p], books[p])[1], []).append(row[p])
            for i, points in members.items():
                books[p][i] = tuple(sum(xs) // len(points) for xs in zip(*points))
    found = {}
    for (i, v), row in zip(kept, cut):
        best = [nearest(row[p], books[p]) for p in range(parts)]
        found[i, tuple(v)] = "".join(f"{index:02x}" for _, index in best), sum(apart for apart, _ in best)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return found, hashlib.sha256(text.encode()).hexdigest()


def coded(spark, rows, **settings):
    table = spark.createDataFrame([(*row, 7, "was here") for row in rows], SCHEMA).repartition(3)
    books = vector_codes.fit(table, **settings)
    got = vector_codes.encode(table, books)
    assert got.columns == ["vec_id", "embedding", "label", "code", "error"]
    return {(r["vec_id"], tuple(r["embedding"])): (r["code"], r["error"]) for r in got.collect()}, books.digest()


def test_codes_equal_plain_integers(spark):
    rng = np.random.default_rng(5)
    rows = [(int(i), rng.normal(size=8).round(2).tolist()) for i in rng.permutation(60)]
    rows += [(3, rows[0][1]), (3, rows[0][1]), (70, [0.0] * 8), (71, [-0.0] * 8), (72, None), (73, [1.0] * 7 + [None]),
             (None, [0.5] * 8), (74, [float("nan")] * 8), (75, [float("inf")] + [0.0] * 7)]
    assert coded(spark, rows, entries=9) == plain_codes(rows, entries=9)


@pytest.mark.parametrize("size", [3e4, 7e11, 1e200])
def test_huge_components_stay_exact(spark, size):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=8) * (size if i % 5 == 0 else 1)).tolist()) for i in range(40)]
    want, digest = plain_codes(rows, entries=6)
    want = {key: (code, error if error < 2**63 else None) for key, (code, error) in want.items()}
    assert coded(spark, rows, entries=6) == (want, digest)


def test_vectors_of_another_length_have_no_code(spark):
    got, _ = coded(spark, [(1, [1.0] * 4), (2, [1.0] * 5), (3, [])])
    assert {key[0]: value for key, value in got.items()} == {1: ("00000000", 0), 2: (None, None), 3: (None, None)}


def test_matrix_products_equal_integer_products():
    rng = np.random.default_rng(7)
    for bits in (5, 20, 26, 28):
        points, entries = (rng.integers(-2**bits, 2**bits, (50, 16)) for _ in range(2))
        apart = ((points[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2)
        index, least = vector_codes.nearest_entries(points, entries)
        assert index.tolist() == apart.argmin(axis=1).tolist() and least.tolist() == apart.min(axis=1).tolist()


def test_query(spark, small_dir, tmp_path):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    want, digest = plain_codes([(r["vec_id"], r["embedding"]) for r in table])
    labels = {r["vec_id"]: r["label"] for r in table}
    errors = {}
    for (i, _), (_, error) in want.items():
        errors[labels[i]] = errors.get(labels[i], 0) + error
    got = {tuple(r) for r in vector_codes.embedding_codes(spark, small_dir).collect()}
    assert got == {(i, code, error, errors[labels[i]], digest) for (i, _), (code, error) in want.items()}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).collect() == []
