"""Reading triples back from text: N-Triples lines, and Turtle documents with one statement a line.

Everything is read from the text alone. A document may declare any prefixes; a line that is no statement, or that uses a
prefix without a declaration, makes the whole document invalid. Turtle that spreads a statement over lines, or joins several
by semicolons or commas, is not read.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..functions.sql import col, ident, q
from ..functions.terms import TRIPLES_SQL

IRI = r'<[^\x00-\x20<>"{}|^`\\]*>'
BLANK = r"_:[A-Za-z0-9_-]+"
NAME = r"[A-Za-z][A-Za-z0-9_-]*:[A-Za-z0-9_-]*"
LITERAL = rf'"(?:[^"\\\r]++|\\[tbnrf"' + "'" + rf'\\]|\\u[0-9A-Fa-f]{{4}})*+"(?:@[A-Za-z0-9-]+|\^\^(?:{IRI}|{NAME}))?'
STATEMENT = rf"^\s*(?:{IRI}|{BLANK}|{NAME})\s+(?:{IRI}|{NAME}|a)\s+(?:{IRI}|{BLANK}|{NAME}|{LITERAL})\s*\.\s*$"
PREFIX = rf"^\s*@prefix\s+([A-Za-z][A-Za-z0-9_-]*):\s+<([^\x00-\x20<>]*)>\s*\.\s*$"
BLANK_LINE = r"^\s*(?:#.*)?$"
NO_PREFIXES = "CAST(array() AS array<struct<name:string,iri:string>>)"


def _full_iri(term: str, prefixes: str) -> str:
    """SQL for an IRI that is written in full or with a prefix; null for an undeclared prefix."""
    declared = f"get(filter({prefixes}, p -> p.name = substring_index({term}, ':', 1)), 0).iri"
    return (f"CASE WHEN startswith({term}, '<') THEN substring({term}, 2, length({term}) - 2) "
            f"ELSE concat({declared}, substring({term}, instr({term}, ':') + 1)) END")


def _unescaped(text: str) -> str:
    """SQL for the text that a quoted string stands for. JSON has the same escapes, except for a single quote's."""
    options = "map('allowUnquotedControlChars', 'true', 'allowBackslashEscapingAnyCharacter', 'true')"
    return f"""CASE WHEN contains({text}, '\\\\') THEN get(from_json(concat('["', {text}, '"]'), 'array<string>', {options}), 0) ELSE {text} END"""


def statement_triple(line: str, prefixes: str = NO_PREFIXES) -> str:
    """SQL for the triple of a line that matches ``STATEMENT``."""
    parts = f"split(regexp_replace({line}, {q(r'^\s*(\S+)\s+(\S+)\s+(.*\S|\S)\s*\.\s*$')}, '$1 $2 $3'), ' ', 3)"
    s, p, o = (f"get(w, {i})" for i in range(3))
    subject = f"CASE WHEN startswith({s}, '_:') THEN {s} ELSE {_full_iri(s, prefixes)} END"
    predicate = f"CASE {p} WHEN 'a' THEN {q(vocab.RDF_TYPE)} ELSE {_full_iri(p, prefixes)} END"
    kind = f"CASE WHEN startswith({o}, '_:') THEN 'bnode' WHEN startswith({o}, '\"') THEN 'literal' ELSE 'iri' END"
    # What follows the closing quote; no quote can stand in a datatype or a language.
    after = f"substring_index({o}, '\"', -1)"
    text = _unescaped(f"substring({o}, 2, length({o}) - length({after}) - 2)")
    value = f"CASE {kind} WHEN 'bnode' THEN {o} WHEN 'literal' THEN {text} ELSE {_full_iri(o, prefixes)} END"
    datatype = (f"CASE WHEN {kind} <> 'literal' OR {after} = '' THEN NULL WHEN startswith({after}, '@') THEN {after} "
                f"ELSE {_full_iri(f'substring({after}, 3)', prefixes)} END")
    triple = (f"named_struct('subject', {subject}, 'predicate', {predicate}, 'object', {value}, "
              f"'object_kind', {kind}, 'datatype', {datatype})")
    return f"get(transform(array({parts}), w -> {triple}), 0)"


def read_turtle(documents: DataFrame, text_col: str, graph_col: str) -> DataFrame:
    """Add the distinct triples of each document; null where it is null or invalid."""
    text = ident(text_col)
    df = documents.select("*", col(f"filter(split({text}, '\\n'), l -> NOT l RLIKE {q(BLANK_LINE)})", "_lines"))
    df = df.select("*", col(f"transform(filter(_lines, l -> l RLIKE {q(PREFIX)}), l -> named_struct("
                            f"'name', regexp_extract(l, {q(PREFIX)}, 1), 'iri', regexp_extract(l, {q(PREFIX)}, 2)))", "_prefixes"),
                   col(f"filter(_lines, l -> NOT l RLIKE {q(PREFIX)})", "_statements"))
    triples = f"transform(_statements, l -> {statement_triple('l', '_prefixes')})"
    sound = f"forall(_statements, l -> l RLIKE {q(STATEMENT)})"
    df = df.select("*", col(f"CASE WHEN {sound} THEN array_distinct(CAST({triples} AS {TRIPLES_SQL})) END", "_triples"))
    complete = "forall(_triples, t -> t.subject IS NOT NULL AND t.predicate IS NOT NULL AND t.object IS NOT NULL)"
    return df.select(*documents.columns, col(f"CASE WHEN {complete} THEN _triples END", graph_col))


def _coloured(triples) -> Counter:
    """The triples with each blank node named by what surrounds it, as far as that tells nodes apart."""
    rows = [(t["subject"], t["predicate"], t["object"], t["object_kind"], t["datatype"] or "") for t in triples]
    colours = {x: 0 for s, _, o, kind, _ in rows for x, blank in ((s, s.startswith("_:")), (o, kind == "bnode")) if blank}
    count = 0
    while len(set(colours.values())) > count:
        count, near = len(set(colours.values())), {x: [] for x in colours}
        for s, p, o, kind, datatype in rows:
            if s in near:
                near[s].append(("", p, str(colours[o]) if kind == "bnode" else o, kind, datatype))
            if kind == "bnode":
                near[o].append((str(colours.get(s, s)), p, "", "", ""))
        colours = {x: hash((colours[x], *sorted(around))) for x, around in near.items()}
    return Counter((colours.get(s, s), p, colours[o] if kind == "bnode" else o, kind, datatype) for s, p, o, kind, datatype in rows)


def same_but_labels(left: Column, right: Column) -> Column:
    """True for two graphs that differ at most in the names of their blank nodes; null when either is null.

    Nodes are told apart by everything around them, which is exact for trees, such as the graphs of records.
    """
    @F.pandas_udf("boolean")
    def same(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else len(x) == len(y) and _coloured(x) == _coloured(y) for x, y in zip(a, b)], dtype=object)

    return same(left, right)
