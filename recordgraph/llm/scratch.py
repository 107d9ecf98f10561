"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one job: once written, they need neither their lineage nor the shuffle files that led to them."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder = spark, new_scratch_path(spark, name)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        """Write a table, free its shuffle files, and read it back. A table of that name grows by the new rows."""
        before = self.spark.conf.get(CLEANUP)
        self.spark.conf.set(CLEANUP, "true")
        try:
            table.write.mode("append").option("compression", "zstd").parquet(f"{self.folder}/{name}")
        finally:
            self.spark.conf.set(CLEANUP, before)
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete a table that ``keep`` wrote and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
