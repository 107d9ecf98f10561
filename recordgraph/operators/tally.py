"""Counting items and the rows that hold them, in one pass without row ids.

Many reports need, per key, both the number of items (triples, nodes,
literals) and the number of input rows holding at least one. Each row
emits its items flagged as items plus its distinct keys flagged as rows;
a single grouped sum then gives both counts. Partial aggregation runs
before the shuffle, so a hot key costs one row per task, not one per item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tally(df: DataFrame, keys: Column, names: Sequence[str], item_count: str, row_count: str) -> DataFrame:
    """Group the ``struct`` elements of the array ``keys`` by their fields ``names``.

    Returns ``names`` plus ``item_count`` (elements, repeats counted) and
    ``row_count`` (rows with at least one such element).
    """
    as_item = F.transform(keys, lambda k: F.struct(k.alias("k"), F.lit(1).alias("i"), F.lit(0).alias("r")))
    as_row = F.transform(F.array_distinct(keys), lambda k: F.struct(k.alias("k"), F.lit(0).alias("i"),
                                                                     F.lit(1).alias("r")))
    flat = df.select(F.explode(F.concat(as_item, as_row)).alias("e"))
    return (flat.groupBy(*[F.col("e.k")[n].alias(n) for n in names])
                .agg(F.sum("e.i").cast("bigint").alias(item_count), F.sum("e.r").cast("bigint").alias(row_count)))
