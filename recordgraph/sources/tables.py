"""Reading the catalogue tables and the harvest feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph as G
from ..operators import records as R


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` partitions when the scan gives fewer.

    Mapping is CPU-bound per record, so a table stored as one large file
    would otherwise be mapped by one task. A scan that already yields enough
    splits (the usual case for a large table) is left as it is, with no
    shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def harvest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harvest feed with each value decoded: input columns plus ``body`` and ``error_code``."""
    return R.decode_records(spread(read_table(spark, tables_dir, "harvest_records")))


def mapped_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvest row mapped by the built-in mapping (see :func:`graph.map_records`).

    Blank labels hash the record key together with the exact value, so rows
    that differ in either never share a node.
    """
    return G.map_records(harvest_feed(spark, tables_dir), id_col="record_key")


def prepared_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harvest feed parsed, with per-key views and validation, before the rules run."""
    return R.prepare_records(harvest_feed(spark, tables_dir))
