"""Removing byte strings that stand anywhere else in a corpus.

Every string of the wanted length owns one anchor: the first of its short substrings with the least hash. Equal strings own equal anchors
at equal places, so strings are only compared within an anchor. All strings that own an anchor at one place form a group, which is
known by the bytes that they have in common and by the bytes that they span. Groups that span equal bytes repeat as a whole. Where only
the common bytes are shared, the group is divided and its parts, which have more in common, are compared in turn, up to single strings.
Groups equal to others are divided once for all, so that thousands of copies cost no more than two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .repeated_passages import factors
from .repeats import FRAME_CHARS, LAST
from .scratch import Scratch
from .segments import stretches
from .windows import _BYTE, Runs, Texts, mix, window_starts

STRING_BYTES = 400
PARTS = (20, 1)  # strings in a part of a group, at each division
ROW = ["row", "sum"]
GROUP = ["place", "anchor", "low", "high", "group", "times"]


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first least value among each value and the ``width - 1`` after it."""
    n, bits = len(values), np.uint64(width.bit_length())
    padded = np.full(-(-(n + width) // width) * width, LAST)
    padded[:n] = values
    rows = (padded.reshape(-1, width) >> bits << bits) | np.arange(width, dtype=np.uint64)
    at = np.arange(n)
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
    ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1:width - 1 + n]
    near = back >> bits <= ahead >> bits
    column = np.where(near, back, ahead) & ((np.uint64(1) << bits) - np.uint64(1))
    return np.where(near, at, at + width - 1) // width * width + column.astype(np.int64)


def _spanned(runs: Runs, place: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all bytes of the strings that start from ``high`` to ``low`` bytes before ``place``, and of these two numbers."""
    limits = (low.astype(np.uint64) << np.uint64(32)) | high.astype(np.uint64)
    return mix(runs.hashes(place - high, place - low + length) ^ mix(limits)).view(np.int64)


def _groups(length: int, anchor: int) -> Callable:
    """Each anchor of each text, with the distances from it to the nearest and farthest start of a string that owns it."""
    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in stretches(batch["text"], FRAME_CHARS):
                rows, at = batch.iloc[at:at + len(texts)], at + len(texts)
                held = Texts(texts)
                runs = held.byte_runs()
                starts, text = window_starts(held.bounds, length)
                if not len(starts):
                    continue
                grams = np.full(len(held.bytes), LAST)
                places, _ = window_starts(held.bounds, anchor)
                grams[places] = runs.hashes(places, places + anchor)
                owner = first_least(grams, length - anchor + 1)[starts]
                first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                last = np.r_[first[1:], len(owner)] - 1
                place, text = owner[first], text[first]
                low, high = place - starts[last], place - starts[first]
                yield pd.DataFrame({"row": rows["row"].to_numpy()[text], "sum": rows["sum"].to_numpy()[text], "place": place - held.bounds[text],
                                    "anchor": grams[place].view(np.int64), "low": low, "high": high,
                                    "spanned": _spanned(runs, place, low, high, length)})
    return groups


def _slices(length: int) -> Callable:
    """The bytes that each wanted group of a text spans."""
    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = 0
            for texts in stretches(batch["text"], FRAME_CHARS):
                rows, at = batch.iloc[at:at + len(texts)], at + len(texts)
                data = [text.encode("utf-8", "surrogatepass") for text in texts]
                of = np.repeat(np.arange(len(texts)), rows["place"].map(len))
                found = pd.DataFrame({c: rows[c].to_numpy()[of] for c in ROW} | {c: np.concatenate(rows[c].tolist()) for c in GROUP})
                starts, ends = found["place"] - found["high"], found["place"] - found["low"] + length
                found["bytes"] = [data[i][a:b] for i, a, b in zip(of.tolist(), starts.tolist(), ends.tolist(), strict=True)]
                yield found
    return slices


def _parts(length: int, width: int) -> Callable:
    """Groups divided into parts of ``width`` strings, each with hashes of the bytes in common and the bytes spanned."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["bytes"].str.len().to_numpy(np.int64)
            runs = Runs(_BYTE[np.frombuffer(b"".join(batch["bytes"]), np.uint8)])
            place = np.cumsum(sizes) - sizes + batch["high"].to_numpy()
            low, high = batch["from"].to_numpy(np.int64), batch["to"].to_numpy(np.int64)
            count = high // width - low // width + 1
            of = np.repeat(np.arange(len(batch)), count)
            part = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count) + (low // width)[of]
            low, high, place = np.maximum(low[of], part * width), np.minimum(high[of], part * width + width - 1), place[of]
            common = runs.hashes(place - part * width, place - part * width - width + 1 + length).view(np.int64)
            yield pd.DataFrame({"anchor": batch["anchor"].to_numpy()[of], "group": batch["group"].to_numpy()[of], "times": batch["times"].to_numpy()[of],
                                "part": part, "common": common, "from": low, "to": high, "spanned": _spanned(runs, place, low, high, length)})
    return parts


def _contested(groups: DataFrame, common: list[str]) -> DataFrame:
    """Groups that share their common bytes with others that span different bytes, if any of these stands only once."""
    rivals = groups.groupBy(*common).agg(F.count("*").alias("n"), F.min("times").alias("least")).where("n > 1 AND least = 1")
    return groups.join(rivals.select(*common), common)


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Rows of ``docs`` (row, sum, text) with ``spans``: start and end byte of stretches of strings that stand anywhere else."""
    scratch = Scratch(docs.sparkSession, "strings")
    found = scratch.keep(docs.where(F.octet_length("text") >= length).select(*ROW, "text").mapInPandas(
        _groups(length, max(1, length // 4)), "row long, sum long, place long, anchor long, low int, high int, spanned long"), "found")
    alike = ["anchor", "low", "high", "spanned"]
    groups = scratch.keep(found.groupBy(*alike).agg(F.count("*").alias("times"), F.min(F.struct(*ROW, "place")).alias("at"))
                          .select(*alike, "times", "at.*"), "groups")
    again = found.join(groups.where("times > 1").select(*alike), alike)
    spans = [again.select(*ROW, "place", F.col("low").alias("from"), F.col("high").alias("to"))]

    wanted = _contested(groups, ["anchor"]).withColumnRenamed("spanned", "group").groupBy(*ROW).agg(
        F.collect_list(F.struct(*GROUP)).alias("groups"))  # no more than a text's own anchors
    slices = scratch.keep(docs.join(wanted, ROW).select(*ROW, "text", *(f"groups.{c}" for c in GROUP)).mapInPandas(
        _slices(length), "row long, sum long, place long, anchor long, low int, high int, group long, times long, bytes binary"), "slices")
    whole = slices.select("anchor", "group", "times", "high", "bytes", F.col("low").alias("from"), F.col("high").alias("to"))
    for width in PARTS:
        parts = scratch.keep(whole.mapInPandas(_parts(length, width), "anchor long, group long, times long, part int, common long, "
                                               "`from` int, `to` int, spanned long"), f"parts-{width}")
        alike = ["anchor", "part", "common", "spanned"]
        sums = parts.groupBy(*alike).agg(F.sum("times").alias("times"), F.min(F.struct("group", "from", "to")).alias("one"))
        single = parts.where("times = 1").join(sums.where("times > 1").select(*alike), alike)
        reach = single.groupBy("anchor", "group").agg(F.min("from").alias("from"), F.max("to").alias("to"))
        spans.append(slices.where("times = 1").join(reach, ["anchor", "group"]).select(*ROW, "place", "from", "to"))
        if width > 1:
            open_ = _contested(sums, ["anchor", "part", "common"]).select("anchor", "one.*", "times")
            whole = slices.select("anchor", "group", "high", "bytes").join(open_, ["anchor", "group"])
    every = spans[0].union(spans[1]).union(spans[2])
    ends = F.struct((F.col("place") - F.col("to")).alias("start"), (F.col("place") - F.col("from") + length).alias("end"))
    return docs.join(every.groupBy(*ROW).agg(F.collect_set(ends).alias("spans")), ROW, "left")


def _covered(size: int, spans: np.ndarray) -> np.ndarray:
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, spans[:, 0], 1)
    np.add.at(edge, spans[:, 1], -1)
    return np.cumsum(edge)[:size] > 0


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """Each document's id with ``n_bytes``, ``spans`` (start and end byte of each stretch removed) and ``kept``, the other bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same document too. All copies go,
    the first as well. Strings never cross documents. Null and empty texts have no bytes. Ids may repeat or be null.
    """
    ship_code(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("row"), F.xxhash64(text_col).alias("sum"))

    @F.pandas_udf("n_bytes long, spans array<array<long>>, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, spans in batches:
            out = []
            for text, own in zip(texts, spans, strict=True):
                data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
                if own is None or not len(own):
                    out.append((len(data), [], data))
                    continue
                gone = _covered(len(data), np.array([(s["start"], s["end"]) for s in own]))
                out.append((len(data), factors(gone).tolist(), np.frombuffer(data, np.uint8)[~gone].tobytes()))
            yield pd.DataFrame(out, columns=["n_bytes", "spans", "kept"])

    return repeated_spans(rows, length).withColumn("__cut", cut("text", "spans")).select(F.col("id").alias(id_col), "__cut.*")


def document_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, removed bytes, removed stretches and a digest of the kept bytes of every document."""
    kept = remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
