"""Connected components of a bipartite graph of keys and shared terms.

Label propagation: each key starts with itself as its label; each term
takes the smallest label among its keys, and each key the smallest label
among its terms, until no label changes. The result is exact: every key
ends with the smallest key of its component. Each round is two grouped
minimums, which Spark aggregates partially before shuffling, so a term
shared by a large share of keys costs one row per task. Lineage is cut
with a reliable checkpoint every round. Joins are merge joins: a broadcast
would send edges or labels through the driver again in every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_keys(edges: DataFrame, key: str = "key", term: str = "term") -> DataFrame:
    """``(key, group_key)`` for every key of ``edges``: the smallest key connected to it.

    ``edges`` holds (key, term) pairs; two keys are connected when a chain of
    shared terms links them.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select(F.col(key).alias("k"), F.col(term).alias("t")).distinct().checkpoint()
    labels = e.select("k").distinct().select("k", F.col("k").alias("label")).checkpoint()
    while True:
        term_labels = e.join(labels.hint("merge"), "k").groupBy("t").agg(F.min("label").alias("tl"))
        proposed = e.join(term_labels.hint("merge"), "t").groupBy("k").agg(F.min("tl").alias("tl"))
        new = (labels.join(proposed.hint("merge"), "k", "left")
               .select("k", "label", F.least("label", F.coalesce("tl", "label")).alias("new_label")))
        new = new.checkpoint()
        changed = new.where(F.col("new_label") < F.col("label")).limit(1).count()
        labels = new.select("k", F.col("new_label").alias("label"))
        if changed == 0:
            break
    return labels.select(F.col("k").alias(key), F.col("label").alias("group_key"))
