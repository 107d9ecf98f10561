"""Record-level views of the harvest feed: parsing, validation, terms and graphs.

Every query here keeps one output row per input row (or per element of a
row) and needs no shuffle: it is a scan followed by projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import vocab
from ..functions import terms as T
from ..functions.text import is_valid_iri
from ..operators import errors as E
from ..operators import graph as G
from ..operators import records as R
from ..operators import rules
from ..operators.turtle import compact_iri, turtle_document
from ..session import new_scratch_path
from ..sources.tables import harvest_feed, mapped_feed, prepared_feed, read_table, spread

TRIPLE_COLUMNS = ("record_key",) + T.TRIPLE_FIELDS


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvest rows with their parse and per-key views; malformed rows included."""
    return R.field_views(R.parse_records(harvest_feed(spark, tables_dir)))


def decode_utf8(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value decoded as strict UTF-8: the text, or a null body and ``INVALID_UTF8``."""
    return harvest_feed(spark, tables_dir).select("record_key", "batch_id", "body", "error_code")


def parse_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each body is one strict JSON object, and the kind and text of its ``url_item``."""
    df = _parsed(spark, tables_dir)
    ok = F.col("_malformed") == F.lit(False)
    kind = R.kind_col("url_item")
    return df.select("record_key", "batch_id", F.col("_malformed").alias("malformed"),
                     F.when(ok, kind).alias("url_item_kind"),
                     F.when(ok, F.col("_string_url_item")).alias("url_item"))


def field_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each parsed record and each of the 13 read keys: present, and whether it holds null."""
    df = _parsed(spark, tables_dir).where(F.col("_malformed") == F.lit(False))
    entries = F.array(*[F.struct(F.lit(f).alias("field"), (R.kind_col(f) != "absent").alias("present"),
                                 F.when(R.kind_col(f) != "absent", R.kind_col(f) == "null").alias("is_null"))
                        for f in vocab.READ_FIELDS])
    return df.select("record_key", "batch_id", F.inline(entries))


def validate_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's first failing check as (error_code, error_field), or nulls."""
    return prepared_feed(spark, tables_dir).select("record_key", "batch_id", "error_code", "error_field")


def make_iri(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item and thumbnail IRIs of each parsed record with a string ``url_item``, and their validity."""
    df = _parsed(spark, tables_dir).where((F.col("_malformed") == F.lit(False))
                                         & (R.kind_col("url_item") == "string"))
    thumb = F.when(R.kind_col("reference_image_md5") == "string", R.thumbnail_iri_col())
    return df.select("record_key", "batch_id", F.col("_string_url_item").alias("item_iri"),
                     thumb.alias("thumb_iri"),
                     is_valid_iri(F.col("_string_url_item")).alias("item_valid"),
                     F.when(thumb.isNotNull(), is_valid_iri(thumb)).alias("thumb_valid"))


def make_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each element of the literal fields of mapped records as an RDF literal: text and datatype."""
    df = prepared_feed(spark, tables_dir).where(F.col("error_code").isNull())
    def entries(f):
        return F.transform(F.coalesce(R.values_col(f), F.array().cast(R.VALUES_TYPE)),
                           lambda v, i: F.struct(F.lit(f).alias("field"), i.alias("position"),
                                                 v["text"].alias("lexical"), v["datatype"].alias("datatype")))
    per_field = [entries(f) for f in vocab.LITERAL_FIELDS]
    return df.select("record_key", F.inline(F.concat(*per_field)))


def provider_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed record's data-provider label, or the provider error that prevents it."""
    df = _parsed(spark, tables_dir).where(F.col("_malformed") == F.lit(False))
    code = F.expr(R.provider_error_sql())
    return df.select("record_key", "batch_id",
                     F.when(code.isNull(), R.provider_label_col()).alias("provider_label"),
                     code.alias("error_code"))


def unnest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of every list key of each parsed record, with its position and text."""
    df = _parsed(spark, tables_dir).where(F.col("_malformed") == F.lit(False))
    empty = F.array().cast("array<struct<field:string,position:int,value:string>>")
    def entries(f):
        return F.coalesce(F.transform(R.values_col(f), lambda v, i: F.struct(
            F.lit(f).alias("field"), i.alias("position"), v["text"].alias("value"))), empty)
    per_field = [entries(f) for f in vocab.LIST_FIELDS]
    return df.select("record_key", "batch_id", F.inline(F.concat(*per_field)))


def map_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every harvest row with its graph, or its error code and message."""
    return mapped_feed(spark, tables_dir).select("record_key", "error_code", "error_message", "graph")


def graph_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct triple of each mapped row's graph."""
    return G.to_triples(mapped_feed(spark, tables_dir))


def blank_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blank node of every mapped graph with its role, list position and label."""
    return G.blank_nodes(mapped_feed(spark, tables_dir))


def record_triple_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's outcome and graph size (0 when it fails)."""
    return mapped_feed(spark, tables_dir).select("record_key", "batch_id", "error_code",
                                                 G.triple_count().alias("n_triples"))


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, mapped and failed, in one row."""
    df = mapped_feed(spark, tables_dir)
    ok = F.col("error_code").isNull()
    return df.agg(F.count(F.lit(1)).alias("n_records"),
                  F.count_if(ok).alias("n_mapped"), F.count_if(~ok).alias("n_failed"))


def errors_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped and rejected rows, written apart in one pass, each with its outcome and error code."""
    rows = mapped_feed(spark, tables_dir).select("record_key", "batch_id", "error_code", "graph")
    mapped, rejected = E.write_outcomes(rows, new_scratch_path(spark, "outcomes"))
    return mapped.union(rejected).select("record_key", "batch_id", "outcome", "error_code")


def errors_inline_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows with the Turtle of mapped records or the bare error code of failed ones."""
    return E.inline_errors(mapped_feed(spark, tables_dir), mode="code", key_col="record_key", out_col="value")


def errors_inline_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unkeyed original records with their Turtle, or an error message naming the failing field."""
    df = spread(read_table(spark, tables_dir, "original_records"))
    mapped = G.map_records(df, body_col="body")
    return E.inline_errors(mapped.drop("body"), mode="message", key_col=None, out_col="body")


def to_turtle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Turtle document per mapped row."""
    df = mapped_feed(spark, tables_dir).where(F.col("error_code").isNull())
    return df.select("record_key", turtle_document(F.col("graph")).alias("turtle"))


def prefix_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct IRI of the mapped graphs with its compact Turtle form."""
    triples = G.to_triples(mapped_feed(spark, tables_dir), keep=())
    iris = triples.select(F.explode(F.array(
        F.when(~F.col("subject").startswith("_:"), F.col("subject")),
        F.col("predicate"),
        F.when(F.col("object_kind") == "iri", F.col("object")))).alias("iri"))
    iris = iris.where(F.col("iri").isNotNull()).distinct()
    return iris.select("iri", compact_iri(F.col("iri")).alias("compact"))


def rule_triples(spark: SparkSession, tables_dir: str, rule_name: str) -> DataFrame:
    """The triples one rule of the built-in mapping emits for each mapped row."""
    rule = rules.RULES_BY_NAME[rule_name]
    mapped = G.map_rule(harvest_feed(spark, tables_dir), rule, id_col="record_key")
    return G.to_triples(mapped)


def map_item(spark, tables_dir):
    """``item a edm:WebResource`` for each mapped row."""
    return rule_triples(spark, tables_dir, "map_item")


def map_hub_agent(spark, tables_dir):
    """The two fixed hub-agent triples, in every mapped row."""
    return rule_triples(spark, tables_dir, "map_hub_agent")


def map_thumbnail(spark, tables_dir):
    """``thumb a edm:WebResource`` for each mapped row that names an image."""
    return rule_triples(spark, tables_dir, "map_thumbnail")


def map_aggregation(spark, tables_dir):
    """The aggregation root node of each mapped row."""
    return rule_triples(spark, tables_dir, "map_aggregation")


def map_original_record(spark, tables_dir):
    """The original-record node linked from each aggregation."""
    return rule_triples(spark, tables_dir, "map_original_record")


def map_source_resource(spark, tables_dir):
    """The source-resource node linked from each aggregation."""
    return rule_triples(spark, tables_dir, "map_source_resource")


def map_title(spark, tables_dir):
    """One title literal per distinct title."""
    return rule_triples(spark, tables_dir, "map_title")


def map_date(spark, tables_dir):
    """A time-span node per date, labelled with its text."""
    return rule_triples(spark, tables_dir, "map_date")


def map_identifier(spark, tables_dir):
    """One identifier literal per distinct identifier, plus the item URL."""
    return rule_triples(spark, tables_dir, "map_identifier")


def map_rights(spark, tables_dir):
    """One rights literal per distinct statement."""
    return rule_triples(spark, tables_dir, "map_rights")


def map_contributor(spark, tables_dir):
    """An agent node per contributor."""
    return rule_triples(spark, tables_dir, "map_contributor")


def map_creator(spark, tables_dir):
    """An agent node per creator."""
    return rule_triples(spark, tables_dir, "map_creator")


def map_collection(spark, tables_dir):
    """A collection node per collection name."""
    return rule_triples(spark, tables_dir, "map_collection")


def map_publisher(spark, tables_dir):
    """One publisher literal per distinct publisher."""
    return rule_triples(spark, tables_dir, "map_publisher")


def map_type(spark, tables_dir):
    """One type literal per distinct value of the plain ``type`` key."""
    return rule_triples(spark, tables_dir, "map_type")


def map_data_provider(spark, tables_dir):
    """A data-provider agent for each row with a provider label."""
    return rule_triples(spark, tables_dir, "map_data_provider")


def map_is_shown_at(spark, tables_dir):
    """``root edm:isShownAt item`` for each mapped row."""
    return rule_triples(spark, tables_dir, "map_is_shown_at")


def map_preview(spark, tables_dir):
    """``root edm:preview thumb`` for each mapped row that names an image."""
    return rule_triples(spark, tables_dir, "map_preview")
