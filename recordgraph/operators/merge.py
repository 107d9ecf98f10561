"""Merging harvest batches into a keyed target, one committed snapshot per step.

The target holds the latest version of every key (see
:func:`versions.latest_versions`). A step reads the last committed
snapshot, regroups only the keys the next harvest batches touch, keeps
the latest version of each and writes a new snapshot; Spark's
``_SUCCESS`` marker commits it. Because
"latest version" is a maximum, re-applying a batch changes nothing, a late
row never replaces a newer version, and a stopped run resumes after its
last committed snapshot.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import latest_versions

SNAPSHOT = re.compile(r"^step=(\d+)-upto=(-?\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_snapshot(spark: SparkSession, target: str) -> tuple[int, int, str] | None:
    """``(step, last batch applied, path)`` of the newest committed snapshot, or None."""
    fs, root, jvm = _fs(spark, target)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        m = SNAPSHOT.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            step, upto = int(m.group(1)), int(m.group(2))
            if best is None or step > best[0]:
                best = (step, upto, status.getPath().toString())
    return best


def apply_batches(spark: SparkSession, feed: DataFrame, target: str,
                  prepare: Callable[[DataFrame], DataFrame], batch_ids: Sequence[int],
                  batches_per_step: int = 1, key: str = "record_key") -> str:
    """Merge the feed's batches, in ``batch_ids`` order, into the target; return the final snapshot path.

    ``prepare`` turns raw feed rows into target rows (for example, maps them).
    Batches up to the last committed one are skipped, so a restarted run
    continues at the next unapplied batch.
    """
    state = committed_snapshot(spark, target)
    step, done, current = (state if state else (0, None, None))
    todo = [b for b in sorted(batch_ids) if done is None or b > done]
    for i in range(0, len(todo), batches_per_step):
        chunk = todo[i:i + batches_per_step]
        incoming = prepare(feed.where(F.col("batch_id").isin(chunk))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if current is None:
                merged = latest_versions(incoming, key=key)
            else:
                # Only keys of the incoming batches can change. Splitting the target by
                # those keys (a join Spark broadcasts when the key set is small) leaves the
                # untouched rows unshuffled; only the touched keys are regrouped.
                existing = spark.read.parquet(current)
                keys = incoming.select(key).distinct()
                untouched = existing.join(keys, key, "left_anti")
                touched = existing.join(keys, key, "left_semi").unionByName(incoming)
                merged = untouched.unionByName(latest_versions(touched, key=key))
            step += 1
            path = f"{target.rstrip('/')}/step={step}-upto={chunk[-1]}"
            merged.write.mode("overwrite").parquet(path)
            current = path
        finally:
            incoming.unpersist()
    if current is None:
        raise ValueError("no batch to apply and no committed snapshot")
    return current
