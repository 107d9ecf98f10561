"""Token counts under a byte-level tokenizer, also for texts far too long to encode in one go.

Huge texts are encoded in overlapping chunks. Two neighbouring chunks are spliced
at a boundary that both have in the overlap: from there on the tokenizer sees the
same text in either chunk, so their tokens agree to the end. Where an overlap has no
common boundary (a long run without white space) it is widened and tried again.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import ship_code
from ..sources.tables import read_table
from .segments import SEGMENT, SPACE, Memo, stretches

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000
FRAME_CHARS = 2_000_000
TOKEN_LIMIT = 512


class TokenCounter:
    """Counts tokens as the tokenizer gives them, without the special tokens that it may add around a text."""

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if any(set(SPACE) & set(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("a special token holds white space, where texts are cut")
        self.chunk, self.overlap = chunk, overlap
        self.memo = Memo(self._encode_segments)

    def count(self, texts: list[str]) -> list[int]:
        short = [t for t in texts if len(t) <= self.chunk]
        counts = iter([sum(c) for c in self.memo.look_up(short)])
        return [next(counts) if len(t) <= self.chunk else self._count_huge(t) for t in texts]

    def _count_huge(self, text: str) -> int:
        total, start, overlap = 0, 0, self.overlap
        while start + self.chunk + overlap < len(text):
            cut = start + self.chunk
            bounds, counts = self._chunk(text, start, cut + overlap)
            later = set(accumulate(map(len, SEGMENT.findall(text, cut, cut + overlap)), initial=cut)) - {cut, cut + overlap}
            common = next((i for i, b in enumerate(bounds) if b in later), None)
            if common is None:
                overlap *= 2
                continue
            total += sum(counts[:common])
            start, overlap = bounds[common], self.overlap
        return total + sum(self._chunk(text, start, len(text))[1])

    def _chunk(self, text: str, start: int, end: int) -> tuple[list[int], list[int]]:
        """Where the segments of a chunk begin in the text, and how many tokens each has."""
        piece = text[start:end]
        return (list(accumulate(map(len, SEGMENT.findall(piece)), initial=start))[:-1], self.memo.look_up([piece])[0])

    def _encode_segments(self, segments: list[str]) -> list[int]:
        """Token counts of distinct segments, encoded as one chained text and told apart by their offsets."""
        chained = [i for i, s in enumerate(segments) if s[0] in " \n" and not s.isspace()]
        counts = np.zeros(len(segments), np.int64)
        for at in range(0, len(chained), 5_000):
            part = chained[at:at + 5_000]
            starts = np.cumsum([0] + [len(segments[i]) for i in part])
            offsets = self.tokenizer.encode("".join(segments[i] for i in part), add_special_tokens=False).offsets
            owner = np.searchsorted(starts, np.array(offsets, np.int64)[:, 0], side="right") - 1
            counts[part] = np.bincount(owner, minlength=len(part))
        rest = sorted(set(range(len(segments))) - set(chained))
        for i, encoding in zip(rest, self.tokenizer.encode_batch([segments[i] for i in rest], add_special_tokens=False), strict=True):
            counts[i] = len(encoding)
        return counts.tolist()


@functools.lru_cache(maxsize=2)
def counter(definition: str) -> TokenCounter:
    """One counter per worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(definition)


def tokenizer_definition(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, text_col: str = "text", definition: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``, the number of tokens of each whole text; 0 for null and empty texts.

    Special tokens written out in a text count as the tokenizer takes them. An input
    column named ``n_tokens`` is replaced.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition or tokenizer_definition())

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(shared.value)
        for batch in tokens.memo.each(batches):
            for texts in stretches(batch, FRAME_CHARS):
                yield pd.Series(tokens.count([t or "" for t in texts]))

    return docs.withColumn("n_tokens", n_tokens(F.col(text_col)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
