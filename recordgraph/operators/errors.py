"""Error policies: what a job does with records that fail to map.

A failed record never fails the run. It is either kept with its error put
inline in place of the output text, or set aside in a rejects table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .turtle import turtle_document


def inline_errors(mapped: DataFrame, mode: str = "code", key_col: str | None = "record_key",
                  out_col: str = "value") -> DataFrame:
    """One row per record: the Turtle of a mapped record, else its error inline.

    ``mode="code"`` puts the bare error code (keyed records); ``"message"``
    puts the message ``CODE: field``. With ``key_col`` the key is kept as
    ``key``; the row count is unchanged either way.
    """
    inline = {"code": F.col("error_code"), "message": F.col("error_message")}[mode]
    text = F.coalesce(inline, turtle_document(F.col("graph")))
    cols = ([F.col(key_col).alias("key")] if key_col else []) + [text.alias(out_col)]
    return mapped.select(*cols)


def split_errors(mapped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(mapped rows, rejected rows): the same rows split by whether they map."""
    ok = F.col("error_code").isNull()
    return mapped.where(ok), mapped.where(~ok)


def outcome(mapped: DataFrame) -> DataFrame:
    """Adds ``outcome``: ``mapped`` or ``rejected``."""
    return mapped.withColumn("outcome", F.when(F.col("error_code").isNull(), "mapped").otherwise("rejected"))


def write_outcomes(mapped: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write every row under its outcome in one pass; return the (mapped, rejected) rows as stored."""
    outcome(mapped).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored = mapped.sparkSession.read.schema(outcome(mapped).schema).parquet(path)
    return stored.where("outcome = 'mapped'"), stored.where("outcome = 'rejected'")
