"""Approximate nearest neighbours by cosine: a small-world graph for each shard, shard results merged."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .small_world import SmallWorld

SHARD_VECTORS = 8_192
QUERIES_AT_ONCE = 20_000
GRAPH = "size int, shard long, vectors array<double>, ids array<long>, n_ids array<long>, nodes array<array<long>>, links array<array<long>>"


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    return (table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull())
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` nearest vectors found for each query, never its own id: query_id, rank, the id and the cosine.

    Ties go to smaller ids. Vectors that are null, zero or hold null or non-finite components take no part; vectors of
    different length are never compared. Repeated ids count once for each different vector.
    """
    spark = vectors.sparkSession
    ship_code(spark)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest, so a large group of copies stays small.
    rows = _usable(vectors, id_col, vector_col)
    first = rows.distinct().withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("place") <= k + 1)
    nodes = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    asked = _usable(queries, id_col, vector_col).distinct()
    n_shards = max(1, math.ceil(rows.count() / shard_vectors))
    n_parts = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    size = F.size("vector").alias("size")
    shards = (nodes.select(size, F.pmod(F.xxhash64("vector"), F.lit(n_shards)).alias("shard"), "ids", "vector")
              .groupBy("size", "shard").applyInPandas(_build, GRAPH)
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))))
    spread = (asked.select(size, "id", "vector", F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int").alias("part"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))))

    def look_up(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        return _search(graph, wanted, k)

    keys = ("size", "shard", "part")
    found = shards.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(look_up, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    best = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard in one row: its vectors, their ids, and each layer's nodes and neighbours, all flat."""
    vectors, ids = np.stack(rows["vector"].to_numpy()), rows["ids"].to_numpy()
    layers = SmallWorld.build(_unit(vectors)).layers
    return pd.DataFrame({
        "size": rows["size"].iloc[:1].to_numpy(), "shard": rows["shard"].iloc[:1].to_numpy(), "vectors": [vectors.ravel()],
        "ids": [np.concatenate(ids)], "n_ids": [np.array([len(i) for i in ids])],
        "nodes": [[nodes for nodes, _ in layers]], "links": [[links.ravel() for _, links in layers]]})


def _search(shard: pd.DataFrame, wanted: pd.DataFrame, k: int) -> pd.DataFrame:
    """The nearest ids of one shard for each query, with exact cosines of the original vectors."""
    if not len(shard) or not len(wanted):
        return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
    row = shard.iloc[0]
    vectors = np.asarray(row["vectors"]).reshape(-1, row["size"])
    ends = np.cumsum(row["n_ids"])
    layers = [(np.asarray(nodes), np.asarray(links).reshape(len(nodes), -1)) for nodes, links in zip(row["nodes"], row["links"], strict=True)]
    world = SmallWorld(_unit(vectors).astype(np.float32), layers)
    queries, query_ids = np.stack(wanted["vector"].to_numpy()), wanted["id"].to_numpy()
    found = world.search(_unit(queries), k + 1)
    q, place = np.nonzero(found >= 0)
    node = found[q, place]
    a, b = queries[q], vectors[node]
    score = (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
    copies = np.asarray(row["n_ids"])[node]
    each = np.repeat(np.arange(len(q)), copies)
    within = np.arange(len(each)) - np.repeat(np.cumsum(copies) - copies, copies)
    out = pd.DataFrame({"query_id": query_ids[q][each], "id": np.asarray(row["ids"])[(ends - row["n_ids"])[node][each] + within], "score": score[each]})
    return out[out["query_id"] != out["id"]]


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
