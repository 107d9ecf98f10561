"""Queries over the harvest history: versions, lateness, duplicates and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import graph as G
from ..operators import records as R
from ..operators.components import connected_keys
from ..operators.layout import DEFAULT_PARTITIONS, partition_sizes, rebalance
from ..operators.versions import latest_versions, version_changes
from ..session import new_scratch_path
from ..sources.tables import mapped_feed, read_table, spread

HARVEST_COLUMNS = ("record_key", "collection_id", "batch_id", "harvested_at", "value")

# The latest version of each key straight from the base table, for cross-checking in DuckDB.
LATEST_HARVEST_VERSION_SQL = """
SELECT record_key, collection_id, batch_id, harvested_at, value
FROM (SELECT *, row_number() OVER (PARTITION BY record_key
        ORDER BY harvested_at DESC NULLS LAST, batch_id DESC, value DESC, collection_id DESC NULLS LAST) AS rn
      FROM harvest_records)
WHERE rn = 1
"""

# Rows behind the watermark of earlier batches, for cross-checking in DuckDB.
LATE_HARVEST_ROWS_SQL = """
WITH per_batch AS (
  SELECT batch_id, max(harvested_at) AS latest FROM harvest_records GROUP BY batch_id),
marks AS (
  SELECT batch_id, max(latest) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 24 HOUR AS watermark
  FROM per_batch)
SELECT h.record_key, h.batch_id, h.harvested_at, m.watermark,
       (epoch_us(m.watermark) - epoch_us(h.harvested_at)) // 1000000 AS lag_seconds
FROM harvest_records h JOIN marks m USING (batch_id)
WHERE h.harvested_at < m.watermark
"""

WATERMARK_DELAY = "24 hours"


def latest_harvest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest harvested version of each record key, all five columns."""
    return latest_versions(read_table(spark, tables_dir, "harvest_records").select(*HARVEST_COLUMNS))


def batch_watermarks(feed: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """``(batch_id, watermark)``: the latest event time of all earlier batches, minus ``delay``.

    The window runs over one row per batch, so its size is the number of
    batches, not of rows.
    """
    per_batch = feed.groupBy("batch_id").agg(F.max("harvested_at").alias("latest"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch_id", (F.max("latest").over(earlier) - F.expr(f"INTERVAL {delay}"))
                            .alias("watermark"))


def late_harvest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows harvested before the watermark in force when their batch arrived, with the lag."""
    feed = read_table(spark, tables_dir, "harvest_records").select("record_key", "batch_id", "harvested_at")
    marks = batch_watermarks(feed)
    late = feed.join(marks, "batch_id").where(F.col("harvested_at") < F.col("watermark"))
    lag = F.floor((F.unix_micros("watermark") - F.unix_micros("harvested_at")) / 1_000_000).cast("bigint")
    return late.select("record_key", "batch_id", "harvested_at", "watermark", lag.alias("lag_seconds"))


def harvest_version_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples added and removed by each re-harvested version of a key against the one before."""
    raw = read_table(spark, tables_dir, "harvest_records").select(*HARVEST_COLUMNS)
    distinct = raw.withColumn("_h", F.sha2("value", 256)).dropDuplicates(
        ["record_key", "collection_id", "batch_id", "harvested_at", "_h"]).drop("_h")
    mapped = G.map_records(R.decode_records(spread(distinct)), id_col="record_key")
    mapped = mapped.where(F.col("error_code").isNull()).select(*HARVEST_COLUMNS, "graph")
    return version_changes(mapped)


def quarantine_rejects(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Every failed harvest row, unchanged, with its error, written as a table and read back."""
    rejects = mapped_feed(spark, tables_dir).where(F.col("error_code").isNotNull())
    rejects = rejects.select(*HARVEST_COLUMNS, "error_code", "error_field")
    path = path or new_scratch_path(spark, "quarantine")
    rejects.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def repartition(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Rows per partition after spreading the feed over ``partitions`` partitions."""
    return partition_sizes(rebalance(read_table(spark, tables_dir, "harvest_records"), partitions), partitions)


def shared_iri_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys grouped by chains of shared item or thumbnail IRIs, with group size."""
    mapped = mapped_feed(spark, tables_dir).where(F.col("error_code").isNull())
    edges = mapped.select("record_key", F.explode(F.array("url_item", "thumb_iri")).alias("iri")).where(
        F.col("iri").isNotNull())
    groups = connected_keys(edges, key="record_key", term="iri")
    sizes = groups.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes.hint("merge"), "group_key").select("record_key", "group_key", "group_size")
