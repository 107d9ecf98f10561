"""Removing passages that an earlier document already has.

Windows of words that also start in an earlier document are found by hash joins over the whole corpus. Each maximal run of words that
such windows cover is one factor: a stretch that could be copied from earlier documents. Windows across the boundary of two factors
are looked up like any other, so that no repeated word is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .repeats import FRAME_CHARS, Measure, mark_repeats, repeated_items
from .segments import stretches
from .windows import Texts

WINDOW_WORDS = 50


def factors(repeated: np.ndarray) -> np.ndarray:
    """Start and end of each maximal run of true items."""
    edge = np.diff(np.r_[0, repeated.astype(np.int8), 0])
    return np.stack([np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)], axis=1)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document's id with ``n_words``, ``factors`` (start and end word of each passage removed) and ``kept``, the other words
    joined by single spaces.

    A passage goes if each of its words lies in ``window_words`` words that also start in a document with a smaller id. Null and
    empty texts have no words. Rows with equal ids do not count against each other; rows without an id keep everything.
    """
    ship_code(docs.sparkSession)
    measure = Measure("words", window_words, max(1, window_words * 2 // 5))
    marked = mark_repeats(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), measure, earlier_only=True)

    @F.pandas_udf("n_words long, factors array<array<long>>, kept string")
    def parse(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, repeats in batches:
            at = 0
            for texts in stretches(text, FRAME_CHARS):
                known, at = repeats.iloc[at:at + len(texts)].tolist(), at + len(texts)
                repeated, bounds = repeated_items(Texts(texts), known, measure)
                rows = []
                for i, t in enumerate(texts):
                    words, gone = (t or "").encode("utf-8", "surrogatepass").split(), repeated[bounds[i]:bounds[i + 1]]
                    kept = [w for w, g in zip(words, gone, strict=True) if not g] if gone.any() else words
                    rows.append((len(words), factors(gone).tolist(), b" ".join(kept).decode("utf-8", "surrogatepass")))
                yield pd.DataFrame(rows, columns=["n_words", "factors", "kept"])

    return marked.withColumn("__parsed", parse("text", "repeats")).select(F.col("id").alias(id_col), "__parsed.*")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    parsed = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("factors", F.lit(0).cast("long"), lambda n, f: n + f[1] - f[0])
    return parsed.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
