"""Keeping a target table at the latest mapped version of every record key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph as G
from ..operators import records as R
from ..operators.merge import apply_batches
from ..session import new_scratch_path
from ..sources.tables import read_table, spread

TARGET_COLUMNS = ("record_key", "collection_id", "batch_id", "harvested_at", "value", "error_code", "graph")

# Harvest batches merged per committed snapshot by the registered queries.
BATCHES_PER_STEP = 24


def map_for_target(rows: DataFrame) -> DataFrame:
    """Raw harvest rows as target rows: the row, its error code and its graph."""
    return G.map_records(R.decode_records(spread(rows)), id_col="record_key").select(*TARGET_COLUMNS)


def merge_harvest(spark: SparkSession, tables_dir: str, target: str | None = None,
                  batches_per_step: int = BATCHES_PER_STEP) -> DataFrame:
    """Apply every harvest batch in order to a keyed target; return the final snapshot."""
    feed = read_table(spark, tables_dir, "harvest_records")
    batch_ids = [r[0] for r in feed.select("batch_id").distinct().collect()]
    target = target or new_scratch_path(spark, "harvest-target")
    return spark.read.parquet(apply_batches(spark, feed, target, map_for_target, batch_ids, batches_per_step))


def harvest_upsert_mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record key from its latest version: outcome code and graph size."""
    target = merge_harvest(spark, tables_dir)
    return target.select("record_key", "collection_id", "batch_id", "harvested_at", "error_code",
                         G.triple_count().alias("n_triples"))


def triples_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The triples of every key's latest version; a failed latest version has none."""
    return G.to_triples(merge_harvest(spark, tables_dir))
