"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_code
from ..sources.tables import read_table
from .dom import block_keys, main_text, parse


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page without markup and page furniture; empty if there is none.

    Blocks of all pages of a host are aligned by path and text; those that most of its different pages have are
    template, also inside an article element if there are three such pages. Pages without a host or without fellows are read by their markup alone. An input column named ``text``
    is replaced.
    """
    ship_code(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.withColumn("__host", host)
    templates = _templates(pages.where((F.col("__host") != "") & F.col(html_col).isNotNull()), html_col)

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([_extract(*row) for row in zip(*columns, strict=True)], dtype=object)

    # The second key has the templates dealt out anew; only then does Spark split the pages of a large host over tasks.
    pages, templates = (table.withColumn("__dealt", F.xxhash64("__host")) for table in (pages, templates))
    return pages.join(templates, ["__host", "__dealt"], "left").withColumn("text", text(html_col, "__template", "__certain")).drop(
        "__host", "__dealt", "__template", "__certain")


def _templates(pages: DataFrame, html_col: str) -> DataFrame:
    """For each host the keys of the blocks that more than half of its different pages have, and at least two.

    Those that three pages have are certain; two pages may be versions of one article.
    """
    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([list(set(block_keys(parse(h)).values())) for h in html], dtype=object)

    page = F.xxhash64(html_col).alias("__page")
    sizes = pages.select("__host", page).groupBy("__host").agg(F.count_distinct("__page").alias("__pages"))
    blocks = (pages.select("__host", page, F.explode(keys(html_col)).alias("__key"))
              .groupBy("__host", "__key").agg(F.count_distinct("__page").alias("__having")).where("__having > 1"))
    return blocks.join(sizes, "__host").where("2 * __having > __pages").groupBy("__host").agg(
        F.collect_list("__key").alias("__template"), F.collect_list(F.when(F.col("__having") > 2, F.col("__key"))).alias("__certain"))


def _extract(html: str | None, template: Iterable[int] | None, certain: Iterable[int] | None) -> str:
    if not isinstance(html, str):
        return ""
    return main_text(parse(html), *(frozenset(keys if keys is not None else ()) for keys in (template, certain)))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
