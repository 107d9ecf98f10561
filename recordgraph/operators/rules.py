"""Declarative mapping rules: each turns one prepared record into triples.

A rule is a name and a function from :class:`RecordTerms` to SQL for an
``array<triple>``. Builders cover every rule: a fixed set of triples, a
set emitted only when a term exists, one literal per list element, and a
typed blank node per list element. A mapping is an ordered tuple of
rules; its graph is the set union of their outputs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from .. import vocab
from ..functions import terms as T
from ..functions.sql import q
from ..vocab import RDF_TYPE, iri
from .records import EMPTY_VALUES


class RecordTerms:
    """The terms of one record that rules refer to, as SQL expressions."""

    def __init__(self, record_hash: str = "record_hash"):
        self.record_hash = record_hash
        self.item = "_string_url_item"
        self.thumb = "thumb_iri"
        self.provider = "provider_label"
        self.root = T.bnode(record_hash, "root")
        self.orig = T.bnode(record_hash, "orig")
        self.cho = T.bnode(record_hash, "cho")
        self.provider_node = T.bnode(record_hash, "provider")

    def values(self, field: str) -> str:
        """Elements of a list field, empty when the key is absent."""
        return f"coalesce(_values_{field}, {EMPTY_VALUES})"

    def node(self, role: str, position: str) -> str:
        return T.bnode(self.record_hash, role, position)


@dataclass(frozen=True)
class Rule:
    name: str
    build: Callable[[RecordTerms], str]


def fixed(*make: Callable[[RecordTerms], str]) -> Callable[[RecordTerms], str]:
    """A rule that always emits the given triples."""
    return lambda t: T.triples(*[m(t) for m in make])


def when_present(term: Callable[[RecordTerms], str], *make) -> Callable[[RecordTerms], str]:
    """A rule that emits the given triples only when ``term`` is not null."""
    return lambda t: f"CASE WHEN {term(t)} IS NOT NULL THEN {T.triples(*[m(t) for m in make])} ELSE {T.NO_TRIPLES} END"


def literals(field: str, predicate: str) -> Callable[[RecordTerms], str]:
    """``cho predicate v`` for each element ``v`` of a list field."""
    return lambda t: f"transform({t.values(field)}, v -> {T.literal_triple(t.cho, q(predicate), 'v.text', 'v.datatype')})"


def nodes(field: str, role: str, predicate: str, cls: str, label_predicate: str) -> Callable[[RecordTerms], str]:
    """A fresh blank node ``n`` per element ``v``: ``cho predicate n; n a cls; n label_predicate v``."""
    def build(t: RecordTerms) -> str:
        n = t.node(role, "i")
        per_element = T.triples(T.bnode_triple(t.cho, q(predicate), n),
                                T.iri_triple(n, q(RDF_TYPE), q(cls)),
                                T.literal_triple(n, q(label_predicate), "v.text", "v.datatype"))
        return f"flatten(transform({t.values(field)}, (v, i) -> {per_element}))"
    return build


def _identifiers(t: RecordTerms) -> str:
    item_literal = T.triples(T.literal_triple(t.cho, q(iri("dc", "identifier")), t.item))
    return f"concat({literals('identifier_ss', iri('dc', 'identifier'))(t)}, {item_literal})"


WEB_RESOURCE = q(iri("edm", "WebResource"))
AGENT = q(iri("edm", "Agent"))
TYPE = q(RDF_TYPE)
PROVIDED_LABEL = iri("map", "providedLabel")

# The built-in catalogue mapping, rule by rule, in the order it adds triples.
CATALOGUE_MAPPING: tuple[Rule, ...] = (
    Rule("map_item", fixed(lambda t: T.iri_triple(t.item, TYPE, WEB_RESOURCE))),
    Rule("map_hub_agent", fixed(
        lambda t: T.iri_triple(q(vocab.HUB_AGENT_IRI), TYPE, AGENT),
        lambda t: T.literal_triple(q(vocab.HUB_AGENT_IRI), q(iri("skos", "prefLabel")), q(vocab.HUB_AGENT_LABEL)))),
    Rule("map_thumbnail", when_present(lambda t: t.thumb, lambda t: T.iri_triple(t.thumb, TYPE, WEB_RESOURCE))),
    Rule("map_aggregation", fixed(lambda t: T.iri_triple(t.root, TYPE, q(iri("ore", "Aggregation"))))),
    Rule("map_original_record", fixed(
        lambda t: T.bnode_triple(t.root, q(iri("map", "originalRecord")), t.orig),
        lambda t: T.iri_triple(t.orig, TYPE, WEB_RESOURCE))),
    Rule("map_source_resource", fixed(
        lambda t: T.bnode_triple(t.root, q(iri("edm", "aggregatedCHO")), t.cho),
        lambda t: T.iri_triple(t.cho, TYPE, q(iri("map", "SourceResource"))))),
    Rule("map_title", literals("title_ss", iri("dcterms", "title"))),
    Rule("map_date", nodes("date_ss", "date", iri("dc", "date"), iri("edm", "TimeSpan"), PROVIDED_LABEL)),
    Rule("map_identifier", _identifiers),
    Rule("map_rights", literals("rights_ss", iri("dc", "rights"))),
    Rule("map_contributor", nodes("contributor_ss", "contributor", iri("dcterms", "contributor"),
                                  iri("edm", "Agent"), PROVIDED_LABEL)),
    Rule("map_creator", nodes("creator_ss", "creator", iri("dcterms", "creator"), iri("edm", "Agent"),
                              PROVIDED_LABEL)),
    Rule("map_collection", nodes("collection_name", "collection", iri("dcterms", "isPartOf"),
                                 iri("dcterms", "Collection"), iri("dcterms", "title"))),
    Rule("map_publisher", literals("publisher_ss", iri("dcterms", "publisher"))),
    Rule("map_type", literals("type", iri("dcterms", "type"))),
    Rule("map_data_provider", when_present(
        lambda t: t.provider,
        lambda t: T.bnode_triple(t.root, q(iri("edm", "dataProvider")), t.provider_node),
        lambda t: T.iri_triple(t.provider_node, TYPE, AGENT),
        lambda t: T.literal_triple(t.provider_node, q(PROVIDED_LABEL), t.provider))),
    Rule("map_is_shown_at", fixed(lambda t: T.iri_triple(t.root, q(iri("edm", "isShownAt")), t.item))),
    Rule("map_preview", when_present(lambda t: t.thumb,
                                     lambda t: T.iri_triple(t.root, q(iri("edm", "preview")), t.thumb))),
)

RULES_BY_NAME = {rule.name: rule for rule in CATALOGUE_MAPPING}
