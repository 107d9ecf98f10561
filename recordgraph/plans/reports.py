"""Reports over the mapped harvest feed: counts, profiles, audits and estimates.

All are grouped aggregations. Spark aggregates partially inside each task
before it shuffles, so the heavy collection (about a tenth of the feed)
never lands whole on one task. The registry is joined after the feed has
been aggregated down to one row per collection, so the join is small.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import vocab
from ..operators import graph as G
from ..operators import records as R
from ..operators.rules import PROVIDED_LABEL
from ..operators.tally import tally
from ..session import ship_code
from ..sources.tables import harvest_feed, mapped_feed, prepared_feed, read_table, spread

ROLE = r"^_:b[0-9a-f]{32}_([a-z]+?)[0-9]*$"
AGENT_ROLES = {"creator": "creator", "contributor": "contributor", "provider": "data_provider"}


def _mapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mapped_feed(spark, tables_dir).where(F.col("error_code").isNull())


def _role(label_col):
    return F.regexp_extract(label_col, ROLE, 1)


def predicate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triples and rows per (predicate, object kind) over all mapped graphs."""
    keys = F.transform("graph", lambda t: F.struct(t["predicate"].alias("predicate"),
                                                  t["object_kind"].alias("object_kind")))
    return tally(_mapped(spark, tables_dir), keys, ["predicate", "object_kind"], "n_triples", "n_rows")


def provider_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped rows and distinct keys per data-provider label; rows without one form the null group."""
    return (_mapped(spark, tables_dir).groupBy("provider_label")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_key").alias("n_keys")))


def _agent_keys():
    labelled = F.filter("graph", lambda t: (t["predicate"] == PROVIDED_LABEL)
                        & _role(t["subject"]).isin(*AGENT_ROLES))
    role = lambda t: (F.when(_role(t["subject"]) == "provider", F.lit("data_provider"))
                      .otherwise(_role(t["subject"])))
    return F.transform(labelled, lambda t: F.struct(role(t).alias("role"), t["object"].alias("label")))


def agent_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agent nodes and rows per (role, label): creators, contributors and data providers."""
    return tally(_mapped(spark, tables_dir), _agent_keys(), ["role", "label"], "n_nodes", "n_rows")


def top_creator_labels(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` creator labels with the most agent nodes, ties to the smaller label."""
    creators = F.filter(_agent_keys(), lambda a: a["role"] == "creator")
    counts = (_mapped(spark, tables_dir).select(F.explode(creators).alias("a"))
              .groupBy(F.col("a.label").alias("label")).agg(F.count(F.lit(1)).alias("n_nodes")))
    top = counts.orderBy(F.desc("n_nodes"), F.asc("label")).limit(k)
    # The ranking window runs over at most k rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n_nodes"), F.asc("label")))
    return top.select(rank.cast("int").alias("rank"), "label", "n_nodes")


def date_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-span nodes and rows per (label, datatype), labels as given."""
    dates = F.filter("graph", lambda t: (t["predicate"] == PROVIDED_LABEL) & (_role(t["subject"]) == "date"))
    keys = F.transform(dates, lambda t: F.struct(t["object"].alias("label"), t["datatype"].alias("datatype")))
    return tally(_mapped(spark, tables_dir), keys, ["label", "datatype"], "n_nodes", "n_rows")


def thumbnail_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: mapped rows, those with a preview image, and the share."""
    out = (_mapped(spark, tables_dir).groupBy("collection_id")
           .agg(F.count(F.lit(1)).alias("n_mapped"), F.count("thumb_iri").alias("n_preview")))
    return out.withColumn("share", F.col("n_preview") / F.col("n_mapped"))


def error_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct keys per (collection, outcome code)."""
    return (mapped_feed(spark, tables_dir).groupBy("collection_id", "error_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_key").alias("n_keys")))


def field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection and read key: parsed rows, rows with the key, rows where it is null.

    Aggregates once per collection with two sums per key, then unpivots, so
    the shuffle carries one row per collection and task.
    """
    df = R.field_views(R.parse_records(harvest_feed(spark, tables_dir))).where(F.col("_malformed") == F.lit(False))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(vocab.READ_FIELDS):
        aggs.append(F.count_if(R.kind_col(f) != "absent").alias(f"p{i}"))
        aggs.append(F.count_if(R.kind_col(f) == "null").alias(f"n{i}"))
    wide = df.groupBy("collection_id").agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"p{i}").alias("n_present"),
                                 F.col(f"n{i}").alias("n_null")) for i, f in enumerate(vocab.READ_FIELDS)])
    return wide.select("collection_id", F.inline(entries), "n_rows").select(
        "collection_id", "field", "n_rows", "n_present", "n_null")


@F.pandas_udf(T.ArrayType(T.BooleanType()))
def _nfc_flags(texts: pd.Series) -> pd.Series:
    """Per element: True when the text is in Unicode NFC form (null elements count as NFC)."""
    return texts.map(lambda arr: None if arr is None else
                     [x is None or unicodedata.is_normalized("NFC", x) for x in arr])


def literal_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain literals with padding, control characters, non-NFC text or empty text, per predicate.

    Only non-ASCII texts reach the Python NFC check (ASCII is always NFC);
    the other checks are JVM regular expressions.
    """
    lits = F.filter("graph", lambda t: (t["object_kind"] == "literal") & t["datatype"].isNull()
                    & (t["subject"] != vocab.HUB_AGENT_IRI))
    ship_code(spark)
    df = _mapped(spark, tables_dir).select(lits.alias("lits"))
    df = df.select("lits", _nfc_flags(F.transform("lits", lambda t: F.when(t["object"].rlike(r"[^\x00-\x7F]"),
                                                                          t["object"]))).alias("nfc"))

    def issues(t, nfc):
        text = t["object"]
        found = [(text.rlike(r"^\p{IsWhite_Space}|\p{IsWhite_Space}\z"), "padded"),
                 (text.rlike(r"\p{Cc}"), "control"), (~nfc, "not_nfc"), (F.length(text) == 0, "empty")]
        arr = F.array(*[F.when(cond, F.struct(t["predicate"].alias("predicate"), F.lit(name).alias("issue")))
                        for cond, name in found])
        return F.filter(arr, lambda x: x.isNotNull())

    keys = F.flatten(F.transform(F.arrays_zip(F.col("lits").alias("t"), F.col("nfc").alias("n")),
                                 lambda z: issues(z["t"], z["n"])))
    return tally(df, keys, ["predicate", "issue"], "n_literals", "n_rows")


def approx_distinct_objects(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct literal objects (text and datatype) per predicate."""
    lits = F.filter("graph", lambda t: t["object_kind"] == "literal")
    df = _mapped(spark, tables_dir).select(F.explode(lits).alias("t"))
    return (df.groupBy(F.col("t.predicate").alias("predicate"))
            .agg(F.approx_count_distinct(F.struct(F.col("t.object"), F.col("t.datatype")), rsd)
                 .cast("double").alias("estimate")))


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct record keys per collection.

    HyperLogLog++ at 1% relative standard deviation uses 2^14 registers (about
    0.8% error), so an estimate lands within 2% of the exact count about 98%
    of the time; small groups are counted almost exactly.
    """
    df = read_table(spark, tables_dir, "harvest_records")
    return (df.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("record_key", rsd).cast("double").alias("estimate")))


def approx_body_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Rows and approximate median, 90th and 99th percentile of value size (bytes) per collection."""
    df = read_table(spark, tables_dir, "harvest_records")
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy("collection_id").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("q"))
    return out.select("collection_id", "n_rows", *[F.col("q")[i].cast("bigint").alias(n)
                                                   for i, n in enumerate(("p50", "p90", "p99"))])


def duplicate_item_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item URLs of mapped rows held by two or more record keys."""
    out = (_mapped(spark, tables_dir).groupBy("url_item")
           .agg(F.count_distinct("record_key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows"),
                F.array_sort(F.collect_set("collection_id")).alias("collections")))
    return out.where(F.col("n_keys") >= 2)


def _per_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, mapped rows and triples per collection_id of the feed (null included)."""
    df = mapped_feed(spark, tables_dir)
    ok = F.col("error_code").isNull()
    return (df.groupBy("collection_id")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(ok).alias("n_mapped"),
                 F.count_if(~ok).alias("n_failed"), F.sum(G.triple_count()).cast("bigint").alias("n_triples")))


# The same report straight from the base tables, for cross-checking in DuckDB.
UNREGISTERED_COLLECTIONS_SQL = """
SELECT h.collection_id, count(*) AS n_rows, count(DISTINCT h.record_key) AS n_keys,
       min(h.batch_id) AS first_batch, max(h.batch_id) AS last_batch
FROM harvest_records h
WHERE h.collection_id IS NOT NULL
  AND h.collection_id NOT IN (SELECT collection_id FROM collections)
GROUP BY h.collection_id
"""


def unregistered_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection ids of the feed that the registry does not know, with their rows, keys and batches."""
    feed = read_table(spark, tables_dir, "harvest_records").where(F.col("collection_id").isNotNull())
    per = (feed.groupBy("collection_id")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_key").alias("n_keys"),
                F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")))
    registry = read_table(spark, tables_dir, "collections").select("collection_id")
    return per.join(registry, "collection_id", "left_anti")


def expected_provider_label(campus, repository):
    """The label the registry implies: ``campus, repository``, or the repository alone."""
    return F.when(campus.isNull(), repository).otherwise(F.concat(campus, F.lit(", "), repository))


def registry_provider_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped rows whose provider label differs from their registered collection's."""
    registry = read_table(spark, tables_dir, "collections").select(
        "collection_id", expected_provider_label(F.col("campus_name"), F.col("repository_name"))
        .alias("expected_label"))
    df = _mapped(spark, tables_dir).join(registry, "collection_id")
    return df.where(~F.col("provider_label").eqNullSafe(F.col("expected_label"))).select(
        "record_key", "batch_id", "collection_id", "provider_label", "expected_label")


def collection_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, outcomes and triples at collection, repository, campus and overall level.

    The feed is first reduced to one row per collection; the registry join
    and one grouping-sets aggregation then work on that small table. Lower
    levels count registered collections only; the overall row also counts
    rows of unknown or missing collections.
    """
    per = _per_collection(spark, tables_dir)
    registry = read_table(spark, tables_dir, "collections").select("collection_id", "repository_id", "campus_name")
    joined = per.join(registry, "collection_id", "left").withColumn("_reg", F.col("repository_id").isNotNull())
    keys = ["_reg", "campus_name", "repository_id", "collection_id"]
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "n_mapped", "n_failed", "n_triples")]
    out = joined.groupingSets([keys, keys[:3], keys[:2], []], *keys).agg(F.grouping_id().alias("gid"), *sums)
    out = out.where((F.col("gid") == 15) | F.col("_reg"))
    level = (F.when(F.col("gid") == 0, "collection").when(F.col("gid") == 1, "repository")
             .when(F.col("gid") == 3, "campus").otherwise("all"))
    return out.select(level.alias("level"), "campus_name", "repository_id", "collection_id",
                      "n_rows", "n_mapped", "n_failed", "n_triples")


# The same report straight from the base table, for cross-checking in DuckDB.
EXACT_DUPLICATE_BODIES_SQL = """
SELECT lower(sha256(value)) AS body_sha256, count(*) AS n_rows,
       count(DISTINCT record_key) AS n_keys, min(record_key) AS first_key
FROM harvest_records
GROUP BY value
HAVING count(*) >= 2
"""


def exact_duplicate_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values delivered two or more times, byte for byte, keyed by their SHA-256.

    Rows are grouped by the hash, so the shuffle moves 64 hex digits per row
    rather than the body.
    """
    df = read_table(spark, tables_dir, "harvest_records").select(F.sha2("value", 256).alias("body_sha256"),
                                                                 "record_key")
    out = (df.groupBy("body_sha256")
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("record_key").alias("n_keys"),
                F.min("record_key").alias("first_key")))
    return out.where(F.col("n_rows") >= 2)


def directory_entry_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry of every export folder accounted for: subfolder, hidden, empty, or read and its outcome.

    Only entries a directory job would read are mapped; the rest are
    classified by their metadata. One grouped aggregation per folder.
    """
    entries = read_table(spark, tables_dir, "record_files")
    name = F.col("file_name")
    subfolder = ~F.col("is_file")
    hidden = F.col("is_file") & (name.startswith(".") | name.startswith("_"))
    empty = F.col("is_file") & ~hidden & (F.coalesce(F.length("content"), F.lit(0)) == 0)
    read = F.col("is_file") & ~hidden & ~empty
    classified = entries.select("folder", "content", subfolder.alias("_sub"), hidden.alias("_hidden"),
                                empty.alias("_empty"), read.alias("_read"))
    mapped = G.map_records(R.decode_records(classified.where(F.col("_read")), value_col="content"))
    outcome = mapped.select("folder", F.col("error_code").isNull().alias("_ok"))
    per_read = outcome.groupBy("folder").agg(F.count_if("_ok").alias("n_mapped"), F.count_if(~F.col("_ok"))
                                             .alias("n_failed"))
    per_entry = classified.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_entries"), F.count_if("_sub").alias("n_subfolders"),
        F.count_if("_hidden").alias("n_hidden"), F.count_if("_empty").alias("n_empty"),
        F.count_if("_read").alias("n_read"))
    out = per_entry.join(per_read, "folder", "left")
    return out.select("folder", "n_entries", "n_subfolders", "n_hidden", "n_empty", "n_read",
                      F.coalesce("n_mapped", F.lit(0)).cast("bigint").alias("n_mapped"),
                      F.coalesce("n_failed", F.lit(0)).cast("bigint").alias("n_failed"))


def identifier_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier literals carried by mapped records of two or more collections.

    A shared identifier across collections usually means a copied record or
    a reused local id. Grouped by identifier with partial aggregation, so a
    very common identifier costs one row per task before the shuffle.
    """
    ident = vocab.iri("dc", "identifier")
    df = _mapped(spark, tables_dir).select(
        "record_key", "collection_id",
        F.explode(F.array_distinct(F.transform(F.filter("graph", lambda t: t["predicate"] == ident),
                                               lambda t: t["object"]))).alias("identifier"))
    out = (df.groupBy("identifier")
           .agg(F.count_distinct("collection_id").alias("n_collections"),
                F.count_distinct("record_key").alias("n_keys"), F.count(F.lit(1)).alias("n_rows")))
    return out.where(F.col("n_collections") >= 2)


def collection_title_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped records of a registered collection whose collection titles omit the registry's name.

    Compares exact text, so padding and Unicode form count as differences.
    """
    title = vocab.iri("dcterms", "title")
    titles = F.transform(F.filter("graph", lambda t: (t["predicate"] == title)
                                  & F.regexp_extract(t["subject"], ROLE, 1).eqNullSafe(F.lit("collection"))),
                         lambda t: t["object"])
    registry = read_table(spark, tables_dir, "collections").select(
        "collection_id", F.col("collection_name").alias("registry_name"))
    df = _mapped(spark, tables_dir).select("record_key", "batch_id", "collection_id", titles.alias("titles"))
    df = df.join(registry, "collection_id")
    return df.where(~F.array_contains("titles", F.col("registry_name"))).select(
        "record_key", "batch_id", "collection_id", "registry_name", F.array_sort("titles").alias("titles"))


@F.pandas_udf(T.StringType())
def _folded(texts: pd.Series) -> pd.Series:
    """Texts in Unicode NFKC form and lower case."""
    return texts.str.normalize("NFKC").str.lower()


def rights_statement_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rights literals per statement, read without case, punctuation, spacing and compatibility forms, over both feeds.

    Equal texts are counted together before they are normalised, so Python sees each text once for each collection.
    """
    ship_code(spark)
    partners = R.prepare_records(spread(read_table(spark, tables_dir, "partner_records")))
    plain = F.filter(R.values_col("rights_ss"), lambda v: v["datatype"].isNull())
    texts = F.explode(F.array_distinct(F.transform(plain, lambda v: v["text"]))).alias("text")
    rows = [feed.where(F.col("error_code").isNull()).select("collection_id", texts) for feed in (prepared_feed(spark, tables_dir), partners)]
    counted = rows[0].union(rows[1]).groupBy("text", "collection_id").agg(F.count(F.lit(1)).alias("n"))
    statement = F.trim(F.regexp_replace(_folded("text"), r"[^\p{L}\p{M}\p{N}]+", " "))
    return counted.withColumn("statement", statement).groupBy("statement").agg(
        F.count_distinct("text").alias("n_writings"), F.sum("n").alias("n_literals"), F.count_distinct("collection_id").alias("n_collections"))


# A year from 1000 to 2099 that stands alone among digits, with the s of a decade.
YEAR = r"(?<![0-9])(?:1[0-9]{3}|20[0-9]{2})(?![0-9])s?"


def date_span_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last year that each date of the mapped records names; a decade such as 1930s ends in 1939."""
    dates = prepared_feed(spark, tables_dir).where(F.col("error_code").isNull()).select(
        "record_key", "batch_id", F.posexplode(R.values_col("date_ss")).alias("position", "date"))
    years = F.regexp_extract_all(F.col("date.text"), F.lit(YEAR), F.lit(0))
    first = F.array_min(F.transform(years, lambda y: F.left(y, F.lit(4)).cast("int")))
    last = F.array_max(F.transform(years, lambda y: F.left(y, F.lit(4)).cast("int") + F.when(y.endswith("s"), 9).otherwise(0)))
    return dates.select("record_key", "batch_id", "position", F.col("date.text").alias("label"), first.alias("begin_year"), last.alias("end_year"))
