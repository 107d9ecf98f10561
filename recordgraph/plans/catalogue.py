"""Products of the current catalogue: the latest version of every record that maps, as triples, items and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import terms as T
from ..functions.sql import q
from ..operators import graph as G
from ..operators import records as R
from ..operators import statements as S
from ..operators.turtle import ntriples_line, turtle_document
from ..operators.versions import VERSION_ORDER, latest_versions
from ..session import new_scratch_path, ship_code
from ..sources.tables import mapped_feed, prepared_feed, read_table
from .history import HARVEST_COLUMNS

# Columns of the item table, and the list keys that fill them.
ITEM_LISTS = {"titles": "title_ss", "dates": "date_ss", "creators": "creator_ss", "contributors": "contributor_ss", "types": "type",
              "collections": "collection_name"}


def current_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each record key, decoded."""
    return R.decode_records(latest_versions(read_table(spark, tables_dir, "harvest_records").select(*HARVEST_COLUMNS)))


def write_ntriples(graphs: DataFrame, path: str) -> None:
    """One dump of all graphs (column ``graph``), a triple a line, in UTF-8.

    Blank nodes belong to one record, so only triples without any can repeat between records; those are written once. Each
    task drops its own repeats first, so a triple that every record has costs one row a task.
    """
    triples = G.to_triples(graphs, keep=())
    shared = ~F.col("subject").startswith("_:") & (F.col("object_kind") != "bnode")
    lines = triples.where(~shared).union(triples.where(shared).distinct())
    lines.select(ntriples_line(F.struct(*T.TRIPLE_FIELDS)).alias("value")).write.option("lineSep", "\n").text(path)


def read_ntriples(spark: SparkSession, path: str) -> DataFrame:
    """The triples of N-Triples files; a line that is none ends the read with an error that shows it."""
    lines = spark.read.option("lineSep", "\n").text(path).where(f"NOT value RLIKE {q(S.BLANK_LINE)}")
    fault = "raise_error(concat('not an N-Triples line: ', left(value, 200)))"
    triple = f"CASE WHEN value RLIKE {q(S.STATEMENT)} THEN {S.statement_triple('value')} ELSE {fault} END"
    return lines.select(F.expr(f"inline(array({triple}))"))


def ntriples_dump_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue as one N-Triples dump, read back: the graphs of all latest versions, shared triples once."""
    path = new_scratch_path(spark, "ntriples")
    write_ntriples(G.map_records(current_records(spark, tables_dir), id_col="record_key"), path)
    return read_ntriples(spark, path)


def item_table(prepared: DataFrame) -> DataFrame:
    """One row per item URL of validated records: how many records describe it, and the distinct values they give, sorted.

    Values are made distinct over all tasks before the lists of an item are put together, so a popular item sends each of its
    values once, not once a record.
    """
    def entries(name: str, values: Column) -> Column:
        return F.transform(values, lambda v: F.struct(F.lit(name).alias("list"), v.alias("value")))

    texts = F.array().cast("array<string>")
    lists = [entries(name, F.coalesce(F.transform(R.values_col(key), lambda v: v["text"]), texts)) for name, key in ITEM_LISTS.items()]
    thumb = F.when(R.kind_col("reference_image_md5") == "string", R.thumbnail_iri_col())
    lists += [entries("providers", F.array(R.provider_label_col())), entries("previews", F.array(thumb)), entries("records", F.array(F.lit("")))]
    rows = prepared.where(F.col("error_code").isNull()).select(F.col("_string_url_item").alias("url_item"), F.inline(F.concat(*lists)))
    counted = rows.where(F.col("value").isNotNull()).groupBy("url_item", "list", "value").agg(F.count(F.lit(1)).alias("n"))
    names = [*ITEM_LISTS, "providers", "previews"]
    return counted.groupBy("url_item").agg(
        F.sum(F.when(F.col("list") == "records", F.col("n"))).cast("bigint").alias("n_keys"),
        *[F.sort_array(F.collect_list(F.when(F.col("list") == name, F.col("value")))).alias(name) for name in names])


def item_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of items of the current catalogue, written and read back, for a search index."""
    path = new_scratch_path(spark, "items")
    item_table(R.prepare_records(current_records(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path)


def reharvest_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record keys whose latest version fails although an older one mapped, with both versions' batch and time.

    One aggregation finds the latest version and the latest good one together.
    """
    rows = prepared_feed(spark, tables_dir)
    order = F.struct(*VERSION_ORDER)
    version = F.struct("batch_id", "harvested_at", "error_code")
    good = F.col("error_code").isNull()
    found = rows.select(*HARVEST_COLUMNS, "error_code").groupBy("record_key").agg(
        F.max_by(version, order).alias("last"), F.max_by(F.when(good, version), F.when(good, order)).alias("good"))
    return found.where("last.error_code IS NOT NULL AND good IS NOT NULL").select(
        "record_key", "last.batch_id", "last.harvested_at", "last.error_code",
        F.col("good.batch_id").alias("good_batch_id"), F.col("good.harvested_at").alias("good_harvested_at"))


def write_turtle_documents(mapped: DataFrame, path: str, key_col: str = "record_key") -> None:
    """The graph and the Turtle document of each mapped record, in two tables under ``path`` that share a number."""
    spark = mapped.sparkSession
    graphs = mapped.where(F.col("error_code").isNull()).select(F.monotonically_increasing_id().alias("document"), key_col, "graph")
    graphs.write.parquet(f"{path}/graphs")
    stored = spark.read.parquet(f"{path}/graphs")
    stored.select("document", turtle_document(F.col("graph")).alias("turtle")).write.parquet(f"{path}/documents")


def check_turtle_documents(spark: SparkSession, path: str, key_col: str = "record_key") -> DataFrame:
    """What the stored documents say against the graphs they were written from; unequal ones also go to ``<path>/unequal``.

    Documents are parsed from their text alone. Blank nodes may have other names. A missing or invalid document is unequal,
    with null counts.
    """
    ship_code(spark)
    parsed = S.read_turtle(spark.read.parquet(f"{path}/documents"), "turtle", "parsed").select("document", "parsed")
    both = spark.read.parquet(f"{path}/graphs").join(parsed, "document", "left")
    both = both.select(key_col, "graph", "parsed", F.size(F.array_except("graph", "parsed")).alias("missing"),
                       F.size(F.array_except("parsed", "graph")).alias("extra"))
    # Documents keep their blank names, so only those that differ need a comparison without names.
    differs = (F.col("missing") > 0) | (F.col("extra") > 0)
    renamed = F.coalesce(S.same_but_labels(F.when(differs, F.col("graph")), F.when(differs, F.col("parsed"))), F.lit(False))
    counts = [F.when(F.col("parsed").isNotNull(), F.when(F.col("renamed"), 0).otherwise(F.col(name))).cast("bigint").alias(f"n_{name}")
              for name in ("missing", "extra")]
    result = both.withColumn("renamed", renamed).select(
        key_col, F.size("graph").cast("bigint").alias("n_graph"), F.when(F.col("parsed").isNotNull(), F.size("parsed")).cast("bigint").alias("n_parsed"), *counts)
    result = result.withColumn("is_equal", F.coalesce((F.col("n_missing") == 0) & (F.col("n_extra") == 0), F.lit(False)))
    result.write.mode("overwrite").parquet(f"{path}/checked")
    checked = spark.read.parquet(f"{path}/checked")
    checked.where(~F.col("is_equal")).write.mode("overwrite").parquet(f"{path}/unequal")
    return checked


def turtle_documents_parse_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mapped record's Turtle document written, parsed back and compared with the record's graph."""
    path = new_scratch_path(spark, "turtle-documents")
    write_turtle_documents(mapped_feed(spark, tables_dir), path)
    return check_turtle_documents(spark, path)
