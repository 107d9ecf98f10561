"""Benchmark passages in documents, also with changed numbers, names and units.

Texts are reduced to templates: capitalised words, numbers and units become typed
placeholders. Windows of a document's template are joined by hash with those of the
benchmark. A passage only counts if its slots are filled consistently, that is if every value of
the benchmark item stands for one value in the document throughout. Only hashes of words travel,
and a window brings those of its first and last word, which over a run of windows are all of them.

Every text is read in two ways: word by word, and with whole values, where a number with its
separators ("1,000", "2.5") or a full name ("Anna Lee") is one slot, so that it can stand for a value of
another length. The first finds copies whatever stands around them, the second changed values.
DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 5
CONTAINED = 0.8
BROADCAST_WINDOWS = 500_000  # about 30 MB; larger benchmarks are joined by a shuffle
NAME, NUMBER, UNIT = "N", "0", "U"
# Units of measure and currency that follow a number.
UNITS = ("mm cm dm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz gram grams kilogram kilograms ton tons "
         "ml cl l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months "
         "year years c f k degree degrees percent dollar dollars cent cents euro euros pound pounds usd eur gbp w kw v a hz khz mhz ghz kb mb gb tb")

# A capitalised word and those that follow it in the same phrase, also after a title or an initial; a number with its separators; any other word.
_CAPITALISED = r"[\p{L}\p{N}&&[^\p{Lu}\p{Lt}]]*+[\p{Lu}\p{Lt}][\p{L}\p{N}]*+"
_WITHIN_NAME = r"(?:(?:(?<=(?<![\p{L}\p{N}])(?:[\p{Lu}&&[^I]]|Mr|Mrs|Ms|Dr|Prof|St))\.)?[\p{Zs}\t]*+|['\u2019-])"
VALUES = (rf"{_CAPITALISED}(?:{_WITHIN_NAME}{_CAPITALISED})*+"
          r"|\p{N}++(?:[.,:/'\u2019\u00a0\u2009\u202f]\p{N}++)*+[\p{L}\p{N}]*+|[\p{L}\p{N}]++")
# Without a plain word, whole values would be all there is to compare.
PLAIN_WORD = r"(?<![\p{L}\p{N}])[\p{L}&&[^\p{Lu}\p{Lt}]]++(?!\p{N}|\p{L})"


def _placeholder(words: Column, word: Column, at: Column) -> Column:
    number = r"\p{N}"
    after_number = F.get(words, at - 1).rlike(number)
    return (F.when(word != F.lower(word), F.lit(NAME)).when(word.rlike(number), F.lit(NUMBER))
            .when(word.isin(UNITS.split()) & after_number, F.lit(UNIT)).otherwise(word))


def _joined(hashes: Column, others: Column, ahead: int, length: Column) -> Column:
    """The first ``length`` hashes, each combined with the one ``ahead`` places on in ``others``."""
    return F.zip_with(F.slice(hashes, 1, length), F.slice(others, ahead + 1, length), lambda a, b: F.xxhash64(a, b))


def _windows(table: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row for each window of each reading: id, reading, position, hash of its template, hashes of its first and last word as written."""
    words, template, windows = F.col("words"), F.col("template"), F.col("windows")
    by_word = F.array_remove(F.split(text_col, r"[^\p{L}\p{N}]+"), "")
    by_value = F.when(F.col(text_col).rlike(PLAIN_WORD), F.regexp_extract_all(text_col, F.lit(VALUES), F.lit(0)))
    table = table.select(F.col(id_col).alias("id"), F.posexplode(F.array(by_word, by_value)).alias("reading", "plain"))
    table = table.select("id", "reading", F.transform("plain", lambda w: F.xxhash64(w)).alias("words"),
                         F.transform("plain", lambda w, i: F.xxhash64(_placeholder(F.col("plain"), w, i))).alias("template"))
    short = lambda by: F.greatest(F.size(template) - by, F.lit(0))
    table = table.withColumn("pairs", _joined(template, template, 1, short(1)))
    five = _joined(_joined(F.col("pairs"), F.col("pairs"), 2, short(3)), template, 4, short(4))
    table = table.withColumn("windows", F.when(F.size(template) >= WINDOW, five).when(F.size(template) > 0, F.array(F.xxhash64(template))))
    last = F.when(F.size(words) >= WINDOW, F.slice(words, WINDOW, F.size(words))).otherwise(F.slice(words, -1, 1))
    # The outer form, as the plain one adds a filter for empty arrays that computes them twice.
    return table.select("id", "reading", F.posexplode_outer(F.arrays_zip(windows.alias("hash"), F.slice(words, 1, F.size(windows)).alias("first"), last.alias("last"))
                                           ).alias("at", "window")).select("id", "reading", "at", "window.*")


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", contained: float = CONTAINED) -> DataFrame:
    """Documents that hold at least ``contained`` of a benchmark item's windows: ids, ``containment`` and ``verbatim``.

    Texts of fewer than five words are one window. Null and wordless texts match nothing.
    Rows that share an id count as one document. ``verbatim`` says that no slot was changed.
    """
    items = _windows(benchmark, item_id_col, item_text_col).select(
        F.col("id").alias("item_id"), "reading", "hash", *[F.col(c).alias(f"item_{c}") for c in ("at", "first", "last")]).distinct()
    sizes = items.groupBy("item_id", "reading").agg(F.count_distinct("item_at").alias("n_windows"))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    slots = F.array(*[F.struct(F.col(f"item_{end}").alias("item"), F.col(end).alias("doc")) for end in ("first", "last")])
    passages = (_windows(docs, id_col, text_col).join(items, ["hash", "reading"])
                .groupBy("id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift"))  # at most an item's windows each
                .agg(F.collect_set("item_at").alias("item_at"), F.array_distinct(F.flatten(F.collect_list(slots))).alias("slots")))
    values = F.array_distinct(F.transform("slots", lambda p: p["item"]))
    consistent = passages.where(F.size(values) == F.size("slots"))
    same = ~F.exists("slots", lambda p: p["item"] != p["doc"])
    found = (consistent.select("id", "item_id", "reading", same.alias("same"), F.explode("item_at").alias("item_at"))
             .groupBy("id", "item_id", "reading", "item_at").agg(F.max("same").alias("same"))
             .groupBy("id", "item_id", "reading").agg(F.count("*").alias("found"), F.min("same").alias("verbatim"))
             .join(sizes, ["item_id", "reading"]).where(F.col("found") >= contained * F.col("n_windows")))
    # The reading that finds more of the item tells more about it.
    best = F.max(F.struct((F.col("found") / F.col("n_windows")).alias("containment"), "verbatim")).alias("best")
    return found.groupBy(F.col("id").alias(id_col), F.col("item_id").alias(item_id_col)).agg(best).select(id_col, item_id_col, "best.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
