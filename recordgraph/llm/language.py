"""Language identification by unigram pieces, with the segmentation summed out.

Each language has a probability for every piece of a fixed public vocabulary. A word's
likelihood is the sum over all ways to cut it into pieces of the product of their
probabilities, which a forward pass over its letters gives. A text's likelihood is the
product over its words. The probabilities are learned from labelled text by expectation
maximisation over the same lattice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .hashing import ABSENT, HashTable
from .segments import stretches

LETTERS = re.compile(r"[^\W\d_]{1,24}")  # longer runs of letters are scored in stretches
START = "▁"
LONGEST_PIECE = 12
UNKNOWN = 1e-6
SMOOTHING = 0.1
WORDS_HELD = 400_000
FRAME_CHARS = 1_000_000
_BASE = np.uint64(1_000_003)


def vocabulary(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """Lower-case letter pieces of a public vocabulary, with or without the word-start mark."""
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if 0 < len(p) <= LONGEST_PIECE and p.removeprefix(START).isalpha() or p == START)


class Lattice:
    """All pieces that occur anywhere in a set of words."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        codes, lengths = self._codes(pieces)
        self.table = HashTable(self._hash(codes, lengths), np.arange(len(pieces)))

    @staticmethod
    def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        text = "".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass")
        return np.frombuffer(text, "<u4").reshape(len(words), width).astype(np.uint64), lengths

    @staticmethod
    def _hash(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        h = np.zeros(len(codes), np.uint64)
        for i in range(codes.shape[1]):
            h = np.where(i < lengths, h * _BASE + codes[:, i] + np.uint64(1), h)
        return (h >> np.uint64(2)).astype(np.int64)

    def arcs(self, words: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """For each piece length, which piece starts at each letter of each word; and the words' lengths."""
        codes, lengths = self._codes(words)
        found, h = [], np.zeros(codes.shape, np.uint64)
        for size in range(1, min(LONGEST_PIECE, codes.shape[1]) + 1):
            n = codes.shape[1] - size + 1
            h = h[:, :n] * _BASE + codes[:, size - 1:] + np.uint64(1)
            piece = self.table.get((h >> np.uint64(2)).astype(np.int64))
            found.append(np.where(piece == ABSENT, self.unknown if size == 1 else -1, piece))
        return found, lengths


def _forward(arcs: list[np.ndarray], chance: np.ndarray) -> np.ndarray:
    """Summed probability of every prefix: (words, letters + 1, ...); chance has a last row for absent pieces, 0."""
    n, width = arcs[0].shape
    total = np.zeros((n, width + 1) + chance.shape[1:])
    total[:, 0] = 1
    for end in range(1, width + 1):
        for size in range(1, min(len(arcs), end) + 1):
            total[:, end] += total[:, end - size] * chance[arcs[size - 1][:, end - size]]
    return total


def _by_width(words: list[str]) -> Iterator[list[int]]:
    widths: dict[int, list[int]] = {}
    for i, w in enumerate(words):
        widths.setdefault(len(w), []).append(i)
    for members in widths.values():
        for at in range(0, len(members), 20_000):
            yield members[at:at + 20_000]


@dataclass
class Model:
    """Languages and, for each, the probability of every piece, of an unknown letter, and 0 for absent pieces."""

    languages: list[str]
    pieces: list[str]
    chance: np.ndarray


class Scorer:
    """Log-likelihood of words under every language, remembered within a task."""

    def __init__(self, model: Model):
        self.model, self.lattice = model, Lattice(model.pieces)
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((0, len(model.languages)))

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        found = [LETTERS.findall(t.lower()) if t else [] for t in texts]
        self._learn(set().union(*found))
        languages, scores = [], []
        for words in found:
            rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
            rows = rows[rows >= 0]
            if not len(rows):
                languages.append("und")
                scores.append(0.0)
                continue
            total = self.scores[rows].sum(axis=0)
            best = int(total.argmax())
            languages.append(self.model.languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        return languages, scores

    def _learn(self, words: set[str]) -> None:
        if len(self.rows) + len(words) > WORDS_HELD:
            self.rows, self.scores = {}, self.scores[:0]
        new = [w for w in words if w not in self.rows]
        letters = ["".join(filter(str.isalpha, w)) for w in new]  # the pattern also admits fractions and the like
        self.rows.update((w, -1) for w, x in zip(new, letters, strict=True) if not x)
        new = [(w, START + x) for w, x in zip(new, letters, strict=True) if x]
        fresh = np.zeros((len(new), len(self.model.languages)))
        for members in _by_width([x for _, x in new]):
            arcs, _ = self.lattice.arcs([new[i][1] for i in members])
            fresh[members] = np.log(_forward(arcs, self.model.chance)[:, -1])
        self.rows.update((w, len(self.scores) + i) for i, (w, _) in enumerate(new))
        self.scores = np.concatenate([self.scores, fresh])


def _expected(counts: pd.DataFrame, lattice: Lattice, chance: np.ndarray) -> pd.DataFrame:
    """Expected uses of each piece in counted words of each language, over all segmentations."""
    words, out = [START + w for w in counts["word"]], []
    language, weight = counts["language"].to_numpy(), counts["n"].to_numpy(float)
    for members in _by_width(words):
        arcs, _ = lattice.arcs([words[i] for i in members])
        own = language[members]
        p = [chance[a, own[:, None]] for a in arcs]
        width = arcs[0].shape[1]
        left, right = np.zeros((len(members), width + 1)), np.zeros((len(members), width + 1))
        left[:, 0] = right[:, width] = 1
        for end in range(1, width + 1):
            for size in range(1, min(len(arcs), end) + 1):
                left[:, end] += left[:, end - size] * p[size - 1][:, end - size]
                right[:, width - end] += right[:, width - end + size] * p[size - 1][:, width - end]
        scale = weight[members] / left[:, width]
        for size, (piece, chances) in enumerate(zip(arcs, p, strict=True), 1):
            uses = left[:, :width - size + 1] * chances * right[:, size:] * scale[:, None]
            at = np.nonzero((piece >= 0) & (piece < lattice.unknown))
            out.append(pd.DataFrame({"language": own[at[0]], "piece": piece[at], "uses": uses[at]}))
    return pd.concat(out).groupby(["language", "piece"], as_index=False).sum()


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", pieces: list[str] | None = None,
        documents_per_language: int = 1_500, rounds: int = 3) -> Model:
    """Learn the piece probabilities of every language in ``label_col``.

    They are fitted on about ``documents_per_language`` whole texts of each language, chosen by a hash of the
    text. Rows without a text or a label teach nothing. Without any label the model knows one language, ``und``.
    """
    spark = labelled.sparkSession
    ship_code(spark)
    pieces = pieces or vocabulary()
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).where("text rlike '\\\\p{L}' and label is not null")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not sizes:
        return Model(["und"], pieces, np.vstack([np.full((len(pieces), 1), 1 / len(pieces)), [[UNKNOWN], [0]]]))
    languages = sorted(sizes)
    position = F.create_map(*[F.lit(x) for i, k in enumerate(languages) for x in (k, i)])
    part = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, documents_per_language / sizes[k]))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < part[F.col("label")] * 1_000_000)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{1,24}"), F.lit(0))
    counts = (sample.select(position[F.col("label")].alias("language"), F.explode(words).alias("word"))
              .groupBy("language", "word").agg(F.count("*").alias("n")).persist(StorageLevel.MEMORY_AND_DISK))
    chance = np.full((len(pieces) + 2, len(languages)), 1 / len(pieces))
    chance[-2:] = [[UNKNOWN], [0]]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((pieces, chance))

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, current = shared.value
            lattice = Lattice(known)
            for batch in batches:
                yield _expected(batch, lattice, current)

        uses = (counts.mapInPandas(expect, "language int, piece long, uses double")
                .groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toPandas())  # at most languages x pieces
        learned = np.full((len(pieces), len(languages)), SMOOTHING)
        learned[uses["piece"], uses["language"]] += uses["uses"]
        chance[:-2] = learned / learned.sum(axis=0)
    counts.unpersist()
    return Model(languages, pieces, chance)


def identify(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language of each whole text, and ``score``, its posterior probability.

    A text that is null or has no letter gets ``und`` and 0. Input columns of those names are replaced.
    """
    ship_code(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)  # goes with the task, as workers live on for other stages
        for batch in batches:
            for texts in stretches(batch, FRAME_CHARS):
                yield pd.DataFrame(dict(zip(("lang_pred", "score"), scorer.predict(texts), strict=True)))

    found = "__found_language"
    return docs.withColumn(found, predict(F.col(text_col))).withColumns(
        {"lang_pred": F.col(found)["lang_pred"], "score": F.col(found)["score"]}).drop(found)


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text", held_out().alias("held_out")), model).drop("text")
