"""Mapping records to graphs, and graphs to tables.

:func:`map_records` is the mapping operator: one output row per input row,
with the record's graph as an array of distinct triples, or its error. It
is a chain of projections with no shuffle and no Python, so Spark runs it
as one narrow stage next to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import terms as T
from . import records as R
from ..functions.sql import col
from .rules import CATALOGUE_MAPPING, RecordTerms, Rule

MAPPED_COLUMNS = ("record_hash", "error_code", "error_field", "error_message",
                  "url_item", "thumb_iri", "provider_label", "graph")


def map_records(df: DataFrame, mapping: Sequence[Rule] = CATALOGUE_MAPPING, body_col: str = "body",
                id_col: str | None = None) -> DataFrame:
    """Apply a mapping to every record independently.

    Adds ``record_hash`` (identity of the record for blank-node labels),
    ``error_code``, ``error_field``, ``error_message``, ``url_item``,
    ``thumb_iri``, ``provider_label`` and ``graph``. A failed record keeps its
    row, with a null graph and its first failing check as the error. An
    ``error_code`` column already on the input (from decoding) is kept.
    """
    rid = T.record_hash(F.col(id_col).cast("string") if id_col else F.lit(None).cast("string"), F.col(body_col))
    return map_prepared(R.prepare_records(df, body_col), rid, mapping)


def map_prepared(prepared: DataFrame, record_hash: Column, mapping: Sequence[Rule] = CATALOGUE_MAPPING) -> DataFrame:
    """:func:`map_records` for records that are already parsed, viewed and validated."""
    ok = "error_code IS NULL"
    prepared = prepared.select(
        "*", record_hash.alias("record_hash"),
        col("CASE WHEN error_code IS NOT NULL THEN concat(error_code, ': ', error_field) END", "error_message"),
        col(f"CASE WHEN {ok} THEN _string_url_item END", "url_item"),
        col(f"CASE WHEN {ok} AND _kind_reference_image_md5 = 'string' THEN {R.THUMBNAIL_SQL} END", "thumb_iri"),
        col(f"CASE WHEN {ok} THEN {R.provider_label_sql()} END", "provider_label"))
    terms = RecordTerms("record_hash")
    union = f"array_distinct(concat({', '.join(rule.build(terms) for rule in mapping)}))"
    # Behind a generator, so filters on the graph never build it twice.
    graph = F.expr(f"inline(array(named_struct('graph', CASE WHEN {ok} THEN {union} END)))")
    return R.drop_internal(prepared.select("*", graph))


def map_rule(df: DataFrame, rule: Rule, body_col: str = "body", id_col: str | None = None) -> DataFrame:
    """:func:`map_records` with a single rule, for inspecting what one rule emits."""
    return map_records(df, (rule,), body_col, id_col)


def to_triples(mapped: DataFrame, keep: Sequence[str] = ("record_key",)) -> DataFrame:
    """One row per triple of each mapped record: ``keep`` columns plus the triple fields.

    Failed records give no rows; repeated input rows repeat their triples.
    """
    exploded = mapped.select(*keep, F.explode_outer("graph").alias("t"))
    return exploded.where(F.col("t").isNotNull()).select(*keep, *[F.col("t")[f].alias(f) for f in T.TRIPLE_FIELDS])


def triple_count() -> Column:
    """Size of the record's graph, 0 for a failed record."""
    return F.coalesce(F.size("graph"), F.lit(0)).cast("bigint")


BNODE_LABEL = r"^_:b[0-9a-f]{32}_([a-z_]+?)([0-9]*)$"


def blank_nodes(mapped: DataFrame, keep: Sequence[str] = ("record_key",)) -> DataFrame:
    """One row per blank node of each mapped record: role, position and label.

    Every node of a graph is the subject or a ``bnode`` object of one of its
    triples, and its label carries its role and list position, so the table
    is read off the graph itself.
    """
    labels = F.array_distinct(F.concat(
        F.transform(F.col("graph"), lambda t: t["subject"]),
        F.transform(F.filter(F.col("graph"), lambda t: t["object_kind"] == "bnode"), lambda t: t["object"])))
    nodes = F.filter(labels, lambda x: x.startswith("_:"))
    out = mapped.where(F.col("graph").isNotNull()).select(*keep, F.explode(nodes).alias("label"))
    position = F.regexp_extract("label", BNODE_LABEL, 2)
    return out.select(*keep, F.regexp_extract("label", BNODE_LABEL, 1).alias("role"),
                      F.when(position != "", position.cast("int")).alias("position"), "label")


def structural_label(col: Column) -> Column:
    """A blank label with its record hash removed (``_:cho``, ``_:date2``), for comparing graphs."""
    return F.regexp_replace(col, r"^_:b[0-9a-f]{32}_", "_:")
