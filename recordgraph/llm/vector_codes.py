"""Short codes for vectors: each part of a vector becomes the index of the nearest entry of its codebook.

All arithmetic is exact, so the codes are the same on every machine and for any split of the rows. Components are
integers, ``floor(1024 * x)``. Their dot products come from ordinary floating-point matrix products over limbs that are
narrow enough for every sum to stay below 2**53, put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .scratch import Scratch

SCALE = 1024
ROWS_AT_ONCE = 4_096
LARGEST = 2**63 - 1
SUMS = "part int, limb int, entry int, n long, sums array<long>"


@dataclass
class Codebooks:
    """For each part of a vector of ``size`` components, the integer entries in rows."""

    size: int
    parts: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for part in self.parts for x in part.ravel().tolist()).encode()).hexdigest()


def scaled(vectors: np.ndarray) -> np.ndarray:
    """``floor(1024 * x)`` for each component, in 64 bits, or in Python's integers where one needs more."""
    with np.errstate(over="ignore"):
        whole = np.floor(vectors * SCALE)
    if np.abs(whole).max(initial=0) < 2**62:
        return whole.astype(np.int64)
    return np.frompyfunc(lambda x: int(x) * SCALE if abs(x) > 2**52 else math.floor(x * SCALE), 1, 1)(vectors)


def limb_width(size: int) -> int:
    """Bits of a limb so that ``size`` products of two limbs add up to 2**53 at most."""
    return (53 - max(size - 1, 1).bit_length()) // 2


def limbs(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Arrays of floats whose sum, each shifted by ``width`` bits more than the one before, is ``values``."""
    out = []
    while np.abs(values).max(initial=0) > 2**width:
        out.append((values & (2**width - 1)).astype(float))
        values = values >> width
    return [*out, values.astype(float)]


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``points``, the first of the nearest ``entries`` and its squared distance."""
    size = points.shape[1]
    largest = int(max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)))
    exact = np.int64 if 4 * size * largest**2 <= LARGEST else object
    width, dots = limb_width(size), 0
    for i, a in enumerate(limbs(points, width)):
        for j, b in enumerate(limbs(entries, width)):
            dots = dots + ((a @ b.T).astype(np.int64).astype(exact) << width * (i + j))
    points, entries = points.astype(exact), entries.astype(exact)
    apart = (entries * entries).sum(axis=1) - 2 * dots
    index = apart.argmin(axis=1)
    return index, apart[np.arange(len(points)), index] + (points * points).sum(axis=1)


def assign(vectors: np.ndarray, books: Codebooks) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part: its integer points, the index of each point's entry, and the squared distance."""
    for points, entries in zip(np.array_split(scaled(vectors), len(books.parts), axis=1), books.parts, strict=True):
        # A single huge value must not slow down the rows around it.
        huge = np.abs(points).max(axis=1, initial=0) > 2**24
        index, apart = np.zeros(len(points), np.int64), np.zeros(len(points), object if huge.any() else np.int64)
        for rows in (~huge, huge):
            if rows.any():
                index[rows], found = nearest_entries(points[rows], entries)
                apart = apart.astype(object) if found.dtype == object else apart
                apart[rows] = found
        yield points, index, apart


def usable(vectors: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds neither nulls nor infinite or undefined components."""
    return vectors.where(F.col(vector_col).isNotNull() & F.forall(
        F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _part_sums(batches, books: Codebooks):
    """Per part and entry, how many points it has and their sums by limb: a few rows for each task."""
    held: dict = {}
    counts = [np.zeros(len(entries), np.int64) for entries in books.parts]
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            vectors = np.stack(batch["vector"].iloc[start:start + ROWS_AT_ONCE].to_numpy())
            for part, (points, index, _) in enumerate(assign(vectors, books)):
                here = (np.arange(len(counts[part]))[:, None] == index).astype(float)
                counts[part] += here.sum(axis=1).astype(np.int64)
                for limb, values in enumerate(limbs(points, limb_width(points.shape[1]))):
                    held[part, limb] = held.get((part, limb), 0) + (here @ values).astype(np.int64)
    for (part, limb), sums in held.items():
        used = np.nonzero(counts[part])[0]
        yield pd.DataFrame({"part": part, "limb": limb, "entry": used, "n": counts[part][used], "sums": list(sums[used])})


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
        vector_col: str = "embedding") -> Codebooks | None:
    """Codebooks learned from all usable vectors; null when there are none. The table is read once for each round.

    The entries start as the parts of the vectors with the smallest ids (ties: the smallest vector; null ids last). Each
    round replaces every entry by the floor of the mean of the points nearest to it; an entry without points stays. Vectors
    have the length of the first; where it does not divide evenly, the first parts are one longer. Only the codebooks and
    their sums pass through the driver, whatever the number of vectors.
    """
    ship_code(vectors.sparkSession)
    rows = usable(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    order = (F.asc_nulls_last("id"), F.asc("vector"))
    first = rows.orderBy(*order).limit(1).collect()
    if not first:
        return None
    size = len(first[0]["vector"])
    rows = rows.where(F.size("vector") == size)
    start = scaled(np.array([r["vector"] for r in rows.orderBy(*order).limit(entries).collect()], float).reshape(-1, size))
    books = Codebooks(size, np.array_split(start, parts, axis=1))
    for _ in range(rounds):
        def part_sums(batches, now=books):
            return _part_sums(batches, now)

        sums = rows.select("vector").mapInPandas(part_sums, SUMS).select("part", "limb", "entry", "n", F.posexplode("sums").alias("place", "value"))
        sums = sums.groupBy("part", "limb", "entry", "place").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
        books = Codebooks(size, _means(books.parts, sums.collect()))
    return books


def _means(parts: list[np.ndarray], sums: list) -> list[np.ndarray]:
    """The entries after a round: each the floor of its points' mean, or as it was."""
    totals: dict = {}
    for row in sums:
        key, width = (row["part"], row["entry"], row["place"]), limb_width(parts[row["part"]].shape[1])
        total, n = totals.get(key, (0, row["n"]))
        # A task without huge values has no high limbs, so the lowest limb alone counts every point.
        totals[key] = total + (row["value"] << width * row["limb"]), max(n, row["n"])
    new = [part.astype(object) for part in parts]
    for (part, entry, place), (total, n) in totals.items():
        new[part][entry, place] = total // n
    return [part.astype(np.int64) if np.abs(part).max(initial=0) < 2**62 else part for part in new]


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding") -> DataFrame:
    """The usable rows with ``code``, two hex digits for each part's index, and ``error``, the squared distance.

    Columns of these names are replaced. Both are null for a vector of another length than the codebooks', and ``error``
    where it exceeds 64 bits.
    """
    ship_code(vectors.sparkSession)

    @F.pandas_udf("code string, error long")
    def look_up(column: pd.Series) -> pd.DataFrame:
        codes, errors = np.full(len(column), None, object), np.full(len(column), None, object)
        fits = np.nonzero([v is not None and len(v) == books.size for v in column])[0]
        for start in range(0, len(fits), ROWS_AT_ONCE):
            rows = fits[start:start + ROWS_AT_ONCE]
            found = [(index, apart) for _, index, apart in assign(np.stack(column.iloc[rows].to_numpy()), books)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            codes[rows] = [row.tobytes().hex() for row in digits]
            total = sum(apart.astype(object) for _, apart in found)
            errors[rows] = np.where(total <= LARGEST, total, None)
        return pd.DataFrame({"code": codes, "error": pd.array(errors, dtype="Int64")})

    kept = usable(vectors, vector_col)
    others = [c for c in kept.columns if c not in ("code", "error")]
    return kept.withColumn("_coded", look_up(F.col(vector_col).cast("array<double>"))).select(*others, "_coded.code", "_coded.error")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    table = read_table(spark, tables_dir, "embeddings")
    books = fit(table)
    if books is None:
        return table.limit(0).select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))])
    coded = Scratch(spark, "vector-codes").keep(encode(table, books).select("vec_id", "label", "code", "error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.expr("label <=> of_label")).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
