"""RDF terms and triples as SQL expression text.

A triple is ``struct<subject, predicate, object, object_kind, datatype>``:
IRIs are written in full, blank nodes as ``_:label`` and literals as their
lexical text; ``object_kind`` is ``iri``, ``bnode`` or ``literal`` and
``datatype`` is null except for typed literals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sql import q

TRIPLE = T.StructType([
    T.StructField("subject", T.StringType()),
    T.StructField("predicate", T.StringType()),
    T.StructField("object", T.StringType()),
    T.StructField("object_kind", T.StringType()),
    T.StructField("datatype", T.StringType()),
])
TRIPLES = T.ArrayType(TRIPLE)
TRIPLE_FIELDS = tuple(f.name for f in TRIPLE.fields)
TRIPLES_SQL = "array<struct<subject:string,predicate:string,object:string,object_kind:string,datatype:string>>"
NULL_STRING = "CAST(NULL AS STRING)"


def triple(subject: str, predicate: str, obj: str, object_kind: str, datatype: str = NULL_STRING) -> str:
    """SQL for one triple; terms are SQL expressions (quote constants with :func:`sql.q`)."""
    return (f"named_struct('subject', {subject}, 'predicate', {predicate}, 'object', {obj}, "
            f"'object_kind', {q(object_kind)}, 'datatype', {datatype})")


def iri_triple(subject: str, predicate: str, obj: str) -> str:
    return triple(subject, predicate, obj, "iri")


def bnode_triple(subject: str, predicate: str, obj: str) -> str:
    return triple(subject, predicate, obj, "bnode")


def literal_triple(subject: str, predicate: str, text: str, datatype: str = NULL_STRING) -> str:
    return triple(subject, predicate, text, "literal", datatype)


def triples(*items: str) -> str:
    return f"CAST(array({', '.join(items)}) AS {TRIPLES_SQL})"


NO_TRIPLES = f"CAST(array() AS {TRIPLES_SQL})"


def record_hash(record_id: Column, body: Column) -> Column:
    """128-bit hex digest identifying a record by its id and its exact text.

    The id length is part of the hashed text, so no two (id, body) pairs
    hash the same text. With a null id the body alone identifies the record.
    """
    key = F.coalesce(F.concat(F.length(record_id).cast("string"), F.lit(":"), record_id), F.lit(""))
    return F.md5(F.concat(key, F.lit("\n"), F.coalesce(body, F.lit(""))))


def bnode(record_hash: str, role: str, position: str | None = None) -> str:
    """SQL for the blank-node label ``_:b<hash>_<role>[<position>]``.

    Unique across records because the hash identifies the record, unique
    within it because role and position identify the node, and the same on
    every run because nothing random enters it.
    """
    pos = f", CAST({position} AS STRING)" if position is not None else ""
    return f"concat('_:b', {record_hash}, {q('_' + role)}{pos})"
