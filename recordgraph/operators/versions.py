"""Versions of keyed records: choosing the latest, and comparing consecutive ones.

A key's versions are ordered by harvest time (a missing time is older than
any other), then batch, then value in byte order, then collection id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir
from .graph import structural_label

VERSION_ORDER = ("harvested_at", "batch_id", "value", "collection_id")


def latest_versions(df: DataFrame, key: str = "record_key", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (nulls count as oldest).

    ``max_by`` aggregates partially inside each task before the shuffle, so
    a key with a large share of the rows sends one candidate per task.
    """
    cols = df.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(winner.alias("_w")).select(*[F.col("_w")[c].alias(c) for c in cols])


def structural_graph(graph: Column) -> Column:
    """A graph with blank labels reduced to role and position, so equal structure compares equal."""
    return F.transform(graph, lambda t: F.struct(
        structural_label(t["subject"]).alias("subject"), t["predicate"].alias("predicate"),
        F.when(t["object_kind"] == "bnode", structural_label(t["object"])).otherwise(t["object"]).alias("object"),
        t["object_kind"].alias("object_kind"), t["datatype"].alias("datatype")))


def previous_versions(versions: DataFrame, value_col: str, key: str = "record_key",
                      order: Sequence[str] = VERSION_ORDER, partitions: int | None = None) -> DataFrame:
    """Each version with ``_prev``, the ``value_col`` of the key's previous version (null for the first).

    Versions are range-partitioned on (key, order), so a key with very many
    versions spans several partitions instead of landing in one task.
    Neighbours are paired inside each partition's slice of a key; the first
    version of a slice is paired with the last version of the partition
    before it, from a table with one row per partition.
    """
    spark = versions.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    asc = [F.col(c).asc_nulls_first() for c in order]
    ranged = versions.repartitionByRange(n, F.col(key), *asc).withColumn("_pid", F.spark_partition_id())
    # Range bounds are sampled anew whenever the exchange runs again; the branches below must see one layout.
    shared_dir(spark)
    ranged = ranged.checkpoint()
    ranged = ranged.withColumn("_pos", F.struct(F.col(key), *[F.col(c) for c in order]))
    slice_w = Window.partitionBy("_pid", key).orderBy(*asc)
    paired = ranged.select("*", F.lag(value_col).over(slice_w).alias("_lag"),
                           F.row_number().over(slice_w).alias("_n"))
    # One row per non-empty partition: its first position and its last (key, value).
    parts = ranged.groupBy("_pid").agg(F.min("_pos").alias("_first"),
                                       F.max_by(F.struct(F.col(key).alias("k"), F.col(value_col).alias("v")),
                                                "_pos").alias("_last"))
    before = Window.orderBy("_pid")
    parts = parts.select("_pid", "_first", F.lag("_last").over(before).alias("_before"))
    heads = paired.where(F.col("_n") == 1).join(parts, "_pid").where(
        (F.col("_pos") == F.col("_first")) & (F.col("_before.k") == F.col(key)))
    fixed = heads.select("_pid", "_pos", F.col("_before.v").alias("_fix"))
    out = paired.join(fixed, ["_pid", "_pos"], "left")
    return out.select(*versions.columns, F.coalesce("_lag", "_fix").alias("_prev"))


def version_changes(mapped: DataFrame, key: str = "record_key", order: Sequence[str] = VERSION_ORDER,
                    partitions: int | None = None) -> DataFrame:
    """For each version after a key's first: triples added and removed against the previous version.

    ``mapped`` holds one row per distinct version with its ``graph``; blank
    labels are compared by role and position.
    """
    df = mapped.select(*mapped.columns, structural_graph(F.col("graph")).alias("_sg"))
    df = previous_versions(df, "_sg", key, order, partitions).where(F.col("_prev").isNotNull())
    return df.select(key, "batch_id", "harvested_at",
                     F.size(F.array_except("_sg", "_prev")).cast("bigint").alias("n_added"),
                     F.size(F.array_except("_prev", "_sg")).cast("bigint").alias("n_removed"))
