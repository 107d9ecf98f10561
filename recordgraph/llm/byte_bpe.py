"""Byte-level BPE encoding and decoding with numpy matrices.

Pieces of equal length class are encoded together as rows of one padded matrix.
In each round every row merges its leftmost pair of least rank; rows without a
mergeable pair leave the matrix.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .hashing import ABSENT, HashTable
from .segments import SPACE, Memo, stretches

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|[" + SPACE
           + r"]+(?![^" + SPACE + r"])|[" + SPACE + "]+")
LONG_PIECE = 256
ROWS_AT_ONCE = 20_000
FRAME_CHARS = 2_000_000


class ByteBPE:
    """Encoder and decoder for a vocabulary in which a token's rank is its id."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN):
        self.tokens = [b""] * len(rank_file.splitlines())
        for line in rank_file.splitlines():
            token, rank = line.split()
            self.tokens[int(rank)] = base64.b64decode(token)
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.pieces = regex.compile(pattern)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.size = len(self.tokens)
        keys, merged = [], []
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.size + right)
                    merged.append(rank)
        self.pairs = HashTable(np.array(keys), np.array(merged))
        self.memo = Memo(self._encode_segments)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [b"".join(ids) for ids in self.memo.look_up(texts)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        cut = [self.pieces.findall(s) for s in segments]
        distinct = list({p for pieces in cut for p in pieces})
        ids = dict(zip(distinct, self._encode_pieces([p.encode("utf-8", "surrogatepass") for p in distinct]), strict=True))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(self.single[np.frombuffer(piece, np.uint8)]).astype("<u4").tobytes()
            else:
                buckets.setdefault((len(piece) + 3) // 4 * 4, []).append(i)
        for width, members in buckets.items():
            for at in range(0, len(members), ROWS_AT_ONCE):
                rows = members[at:at + ROWS_AT_ONCE]
                packed = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8)
                lengths = np.array([len(pieces[i]) for i in rows])
                ids, lengths = self._merge_rows(self.single[packed.reshape(len(rows), width)], lengths)
                flat = ids.astype("<u4")
                for row, i in enumerate(rows):
                    out[i] = flat[row, :lengths[row]].tobytes()
        return out

    def _merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, width = ids.shape
        done_ids, done_lengths = ids.copy(), lengths.copy()
        ranks = np.full((n, width), ABSENT)
        ranks[:, :-1] = self.pairs.get(ids[:, :-1] * self.size + ids[:, 1:])
        ranks[np.arange(width) >= (lengths - 1)[:, None]] = ABSENT
        rows, lengths, columns = np.arange(n), lengths.copy(), np.arange(width)
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            over = best == ABSENT
            if over.any():  # compaction: finished rows leave
                done_ids[rows[over]], done_lengths[rows[over]] = ids[over], lengths[over]
                going = ~over
                rows, ids, ranks, lengths, at, best = (x[going] for x in (rows, ids, ranks, lengths, at, best))
                if not len(rows):
                    break
            here = np.arange(len(rows))
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ranks[:, -1] = ABSENT
            ids[here, at] = best
            lengths -= 1
            ranks[here, at] = np.where(at + 1 < lengths, self.pairs.get(best * self.size + ids[here, np.minimum(at + 1, width - 1)]), ABSENT)
            before = np.maximum(at - 1, 0)
            ranks[here, before] = np.where(at > 0, self.pairs.get(ids[here, before] * self.size + best), ranks[here, before])
        return done_ids, done_lengths

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """One long piece: all pairs of the least rank at once, where no merge could give a pair that comes earlier."""
        while len(ids) > 1:
            ranks = self.pairs.get(ids[:-1] * self.size + ids[1:])
            best = ranks.min()
            if best == ABSENT:
                break
            at = np.flatnonzero(ranks == best)
            starts = np.r_[True, np.diff(at) > 1]
            run = np.arange(len(at)) - np.flatnonzero(starts)[np.cumsum(starts) - 1]
            at = at[run % 2 == 0]
            merged = self._merge_at(ids, at, best)
            if len(at) > 1 and len(merged) > 1 and self.pairs.get(merged[:-1] * self.size + merged[1:]).min() < best:
                merged = self._merge_at(ids, at[:1], best)
            ids = merged
        return ids

    @staticmethod
    def _merge_at(ids: np.ndarray, at: np.ndarray, merged: int) -> np.ndarray:
        ids = ids.copy()
        ids[at] = merged
        return np.delete(ids, at + 1)


@functools.lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> ByteBPE:
    """One encoder per worker process and vocabulary."""
    return ByteBPE(rank_file)


def rank_file(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, text_col: str = "text", ranks: bytes | None = None) -> DataFrame:
    """``docs`` with ``token_ids``: the text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. An input column named ``token_ids`` is replaced.
    """
    ship_code(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks or rank_file())

    @F.pandas_udf("binary")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(vocabulary.value)
        for batch in bpe.memo.each(batches):
            for texts in stretches(batch, FRAME_CHARS):
                yield pd.Series(bpe.encode_all([t or "" for t in texts]), dtype=object)

    return docs.withColumn("token_ids", token_ids(F.col(text_col)))


def decode(docs: DataFrame, ids_col: str = "token_ids", ranks: bytes | None = None) -> DataFrame:
    """``docs`` with ``decoded``: the bytes that the ids stand for (null ids: no bytes).

    An input column named ``decoded`` is replaced.
    """
    ship_code(docs.sparkSession)
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks or rank_file())

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(vocabulary.value)
        for batch in batches:
            yield pd.Series([bpe.decode(ids or b"") for ids in batch], dtype=object)

    return docs.withColumn("decoded", decoded(F.col(ids_col)))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the ids and of the decoded bytes, for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return decode(encode(docs)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
