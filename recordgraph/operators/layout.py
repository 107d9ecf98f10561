"""Spreading records over partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PARTITIONS = 4


def rebalance(df: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The same rows spread round-robin over exactly ``partitions`` partitions.

    Round-robin ignores keys, so a hot key cannot skew it; Spark sorts rows
    before assigning them, so a retried task rebuilds the same partitions.
    """
    return df.repartition(partitions)


def partition_sizes(df: DataFrame, partitions: int) -> DataFrame:
    """Rows per partition index 0..partitions-1, zero for an empty partition."""
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("n_rows"))
    ids = df.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"))
    return ids.join(counts, "partition", "left").select(
        "partition", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
