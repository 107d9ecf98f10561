"""Finding every stretch of text that stands somewhere else too, without comparing documents.

Each window of ``length`` items (words or bytes) owns one anchor: the run of ``anchor`` items in it with the least hash. Equal
windows own equal anchors, so only windows with an anchor that recurs can recur. For each anchor the window around it is looked up
first. Where such windows recur and overlap, everything between them is settled; single windows are looked up only at the
edges of repeated stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Scratch
from .segments import stretches
from .windows import _BYTE, Runs, Texts, window_starts

LAST = np.uint64(2**64 - 1)
FRAME_CHARS = 2_000_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: np.uint64) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, as long as ``values``; filled up at the end."""
    n = len(values)
    padded = np.full(-(-(n + width) // width) * width, fill, values.dtype)
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    back = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(back[:n], ahead[width - 1:width - 1 + n])


@dataclass(frozen=True)
class Measure:
    """What windows are made of: ``unit`` is "words" or "bytes"."""

    unit: str
    length: int
    anchor: int

    @property
    def spread(self) -> int:
        """Places an anchor can have in a window."""
        return self.length - self.anchor + 1

    def items(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if self.unit == "words":
            hashes, _, _, bounds = texts.words()
            return hashes, bounds
        return _BYTE[texts.bytes], texts.bounds


class Windows:
    """All windows of some texts: where they start, their text, hash and anchor."""

    def __init__(self, texts: Texts, measure: Measure):
        self.measure = measure
        values, self.bounds = measure.items(texts)
        runs = Runs(values)
        places, _ = window_starts(self.bounds, measure.anchor)
        self.grams = np.full(len(values) + 1, LAST)
        self.grams[places] = runs.hashes(places, places + measure.anchor)
        self.starts, self.text = window_starts(self.bounds, measure.length)
        self.least = sliding(self.grams, measure.spread, np.minimum, LAST)
        self.runs = runs

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        return self.runs.hashes(starts, starts + self.measure.length).view(np.int64)

    def owners(self) -> np.ndarray:
        """The anchor of each window."""
        return self.least[self.starts].view(np.int64)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of all anchors, and the text and start of the window around each (moved inside its text)."""
        owned = np.zeros(len(self.grams), np.uint64)
        owned[self.starts] = self.least[self.starts]
        reach = self.measure.spread
        before = np.r_[np.zeros(reach - 1, np.uint64), owned]
        chosen = np.flatnonzero((sliding(before, reach, np.maximum, np.uint64(0))[:len(owned)] == self.grams) & (self.grams != LAST))
        text = np.searchsorted(self.bounds, chosen, side="right") - 1
        centre = np.clip(chosen - reach // 2, self.bounds[text], self.bounds[text + 1] - self.measure.length)
        return chosen, text, centre

    def covered(self, found: np.ndarray) -> np.ndarray:
        """Which items lie in the windows that start at ``found``."""
        edge = np.zeros(len(self.grams) + 1, np.int64)
        np.add.at(edge, found, 1)
        np.add.at(edge, found + self.measure.length, -1)
        return np.cumsum(edge)[:self.bounds[-1]] > 0


def _by_text(values: np.ndarray, text: np.ndarray, n: int) -> list[np.ndarray]:
    return np.split(values, np.searchsorted(text, np.arange(1, n)))


def _edges(measure: Measure) -> Callable:
    """Anchors whose windows are not all within settled stretches."""
    def edges(sure: pd.Series, places: pd.Series, anchors: pd.Series, sizes: pd.Series) -> pd.Series:
        out = []
        for at, centres, hashes, size in zip(places, sure, anchors, sizes, strict=True):
            at, hashes = np.asarray(at), np.asarray(hashes)
            centres = np.sort(np.asarray(centres, np.int64))
            low, high = np.maximum(at - measure.spread + 1, 0), np.minimum(at + measure.length, size)
            if not len(centres):
                out.append(np.unique(hashes))
                continue
            gap = np.r_[True, centres[1:] > centres[:-1] + measure.length]
            first, last = centres[gap], np.r_[centres[:-1][gap[1:]], centres[-1]] + measure.length
            span = np.maximum(np.searchsorted(first, low, side="right") - 1, 0)
            out.append(np.unique(hashes[~((first[span] <= low) & (high <= last[span]))]))
        return pd.Series(out)
    return edges


def mark_repeats(docs: DataFrame, measure: Measure, earlier_only: bool) -> DataFrame:
    """Rows of ``docs`` (id, text) with ``repeats``: hashes of windows that recur and together cover all that do.

    With ``earlier_only`` a window recurs if it also starts in a row with a smaller id, else if it starts anywhere else at all.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    docs = docs.withColumn("key", F.xxhash64("id"))

    def recurring(table: DataFrame, column: str) -> DataFrame:
        """Values of ``column`` that stand in several documents, with the smallest id; or that stand in several places."""
        seen = table.where(F.col(column).isNotNull()).groupBy(column)
        if earlier_only:
            return seen.agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select(column, "low")
        return seen.agg(F.count("*").alias("times")).where("times > 1").select(column)

    repeated = F.col("low") < F.col("id") if earlier_only else F.col("found")

    @F.pandas_udf("array<struct<place: long, anchor: long, start: long, centre: long, size: long>>")
    def anchors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for texts in stretches(batch, FRAME_CHARS):
                windows = Windows(Texts(texts), measure)
                place, text, start = windows.anchors()
                first = windows.bounds[text]
                rows = pd.DataFrame({"place": place - first, "anchor": windows.grams[place].view(np.int64), "start": start - first,
                                     "centre": windows.hashes(start), "size": windows.bounds[text + 1] - first}).to_dict("records")
                for i in np.flatnonzero(start[1:] == start[:-1]) + 1:  # moved onto the window before: one place, not two
                    rows[i]["centre"] = None
                ends = np.searchsorted(text, np.arange(len(texts) + 1))
                yield pd.Series([rows[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)])

    found = scratch.keep(docs.select("id", "key", F.explode(anchors("text")).alias("a")).select("id", "key", "a.*"), "anchors")
    shared = found.join(recurring(found, "anchor").select("anchor"), "anchor")
    centres = recurring(found, "centre").withColumn("found", F.lit(True))
    shared = scratch.keep(shared.join(centres, "centre", "left").withColumn("sure", F.coalesce(repeated, F.lit(False)))
                     .select("key", "place", "anchor", "start", "centre", "size", "sure"), "shared")
    scratch.drop("anchors")
    edges = F.pandas_udf(_edges(measure), "array<long>")
    lists = shared.groupBy("key", "size").agg(  # a document's own anchors
        F.collect_list(F.when(F.col("sure"), F.col("start"))).alias("sure"), F.collect_list(F.struct("place", "anchor")).alias("at"))
    needed = lists.select(F.explode(edges("sure", "at.place", "at.anchor", "size")).alias("anchor")).distinct().withColumn("needed", F.lit(True))
    marks = shared.join(needed, "anchor", "left").groupBy("key").agg(
        F.collect_set(F.when(F.col("sure"), F.col("centre"))).alias("sure"), F.collect_set(F.when(F.col("needed"), F.col("anchor"))).alias("open"))

    @F.pandas_udf("array<long>")
    def single(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, open_ in batches:
            at = 0
            for texts in stretches(text, FRAME_CHARS):
                wanted = [w if w is not None else [] for w in open_.iloc[at:at + len(texts)]]
                at += len(texts)
                windows = Windows(Texts([t if len(w) else None for t, w in zip(texts, wanted, strict=True)]), measure)
                owners, hashes = _by_text(windows.owners(), windows.text, len(texts)), _by_text(windows.hashes(windows.starts), windows.text, len(texts))
                yield pd.Series([h[np.isin(o, w)] if len(w) else h[:0] for o, h, w in zip(owners, hashes, wanted, strict=True)])

    candidates = scratch.keep(docs.join(marks, "key", "left").withColumn("single", single("text", "open")).drop("open"), "candidates")
    scratch.drop("shared")
    singles = candidates.select("id", "key", F.explode("single").alias("window"))
    again = recurring(singles, "window").withColumn("found", F.lit(True))
    more = scratch.keep(singles.join(again, "window").where(repeated).groupBy("key").agg(F.collect_set("window").alias("more")), "more")
    # Most documents share nothing, so their texts need not move again.
    marked = F.size("single") > 0
    joined = candidates.where(marked).join(more, "key", "left").withColumn("sure", F.concat("sure", F.coalesce("more", F.array().cast("array<long>"))))
    return joined.select("id", "text", F.col("sure").alias("repeats")).union(
        candidates.where(~marked).select("id", "text", F.coalesce("sure", F.array().cast("array<long>"))))


def repeated_items(texts: Texts, repeats: list, measure: Measure) -> tuple[np.ndarray, np.ndarray]:
    """Which items of the texts are covered by the windows in ``repeats``; and the texts' bounds in items."""
    windows = Windows(texts, measure)
    hashes = windows.hashes(windows.starts)
    ends = np.searchsorted(windows.text, np.arange(len(repeats) + 1))
    hit = np.concatenate([np.isin(hashes[a:b], r) for a, b, r in zip(ends[:-1], ends[1:], repeats, strict=True)] or [np.zeros(0, bool)])
    return windows.covered(windows.starts[hit]), windows.bounds
