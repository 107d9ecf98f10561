"""Turtle serialisation of record graphs, as column expressions.

Each document declares the seven prefixes, then lists one ``S P O .``
statement per triple, sorted as binary strings, so the text is the same on
every run. IRIs are shortened to ``prefix:local`` where the local name is
a plain name, ``rdf:type`` is written ``a``, and literals are escaped so
that every character comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import vocab
from ..functions.text import turtle_string

LOCAL_NAME = r"^[A-Za-z][A-Za-z0-9_]*\z"

PREFIX_HEADER = "".join(f"@prefix {p}: <{ns}> .\n" for p, ns in vocab.PREFIXES) + "\n"


def compact_iri(col: Column) -> Column:
    """``prefix:local`` when the IRI starts with a bound namespace and the rest is a plain name.

    The longest matching namespace wins; any other IRI is written ``<iri>``.
    """
    out = None
    for prefix, ns in sorted(vocab.PREFIXES, key=lambda p: -len(p[1])):
        local = F.substring(col, len(ns) + 1, 1 << 30)
        cond = col.startswith(ns) & local.rlike(LOCAL_NAME)
        value = F.concat(F.lit(prefix + ":"), local)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(F.concat(F.lit("<"), col, F.lit(">")))


def object_text(value: Column, kind: Column, datatype: Column) -> Column:
    literal = F.concat(turtle_string(value),
                       F.coalesce(F.concat(F.lit("^^<"), datatype, F.lit(">")), F.lit("")))
    return (F.when(kind == "iri", compact_iri(value))
            .when(kind == "bnode", value)
            .otherwise(literal))


def statement(t: Column) -> Column:
    subject = F.when(t["subject"].startswith("_:"), t["subject"]).otherwise(compact_iri(t["subject"]))
    predicate = F.when(t["predicate"] == vocab.RDF_TYPE, F.lit("a")).otherwise(compact_iri(t["predicate"]))
    return F.concat(subject, F.lit(" "), predicate, F.lit(" "),
                    object_text(t["object"], t["object_kind"], t["datatype"]), F.lit(" ."))


def turtle_document(graph: Column) -> Column:
    """One self-contained Turtle document for a graph column; null for a null graph."""
    lines = F.array_sort(F.transform(graph, statement))
    return F.when(graph.isNotNull(),
                  F.concat(F.lit(PREFIX_HEADER), F.array_join(lines, "\n"),
                           F.when(F.size(graph) > 0, F.lit("\n")).otherwise(F.lit(""))))


def ntriples_line(t: Column) -> Column:
    """A triple as a line of N-Triples: IRIs in full, literals escaped so that every line break is part of an escape."""
    def term(value: Column) -> Column:
        return F.when(value.startswith("_:"), value).otherwise(F.concat(F.lit("<"), value, F.lit(">")))

    literal = F.concat(turtle_string(t["object"]), F.coalesce(F.concat(F.lit("^^<"), t["datatype"], F.lit(">")), F.lit("")))
    return F.concat(term(t["subject"]), F.lit(" "), term(t["predicate"]), F.lit(" "),
                    F.when(t["object_kind"] == "literal", literal).otherwise(term(t["object"])), F.lit(" ."))
