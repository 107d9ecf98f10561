"""A plain-Python statement of the catalogue mapping, used as the test oracle.

It maps one record at a time with the standard ``json`` module, so it shares
no code with the Spark operators it checks. Blank nodes are named by role
and position (``_:cho``, ``_:date2``), which is how graphs are compared.
"""

from __future__ import annotations

import json
import math

DC = "http://purl.org/dc/elements/1.1/"
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
SKOS = "http://www.w3.org/2004/02/skos/core#"
MAP = "http://dp.la/about/map/"
EDM = "http://www.europeana.eu/schemas/edm/"
ORE = "http://www.openarchives.org/ore/terms/"
DCT = "http://purl.org/dc/terms/"
XSD = "http://www.w3.org/2001/XMLSchema#"
HUB = "http://dp.la/api/contributor/cdl"
THUMB = "https://thumbnails.calisphere.org/clip/150x150/"
LISTS = ["title_ss", "date_ss", "identifier_ss", "rights_ss", "contributor_ss", "creator_ss",
         "collection_name", "publisher_ss", "type"]
FORBIDDEN = set(' <>"{}|\\^`') | {chr(c) for c in range(0x00, 0x21)} | {chr(c) for c in range(0x7F, 0xA0)}


class Failure(Exception):
    def __init__(self, code, field):
        super().__init__(code, field)
        self.code, self.field = code, field


def _no_constants(name):
    raise ValueError(name)


def strict_object(text):
    value = json.loads(text, parse_constant=_no_constants)
    if not isinstance(value, dict):
        raise ValueError("not an object")
    return value


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "double"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def literal(v):
    """(text, datatype) of a list element; doubles are compared by value."""
    k = kind(v)
    if k == "string":
        return (v, None)
    if k == "integer":
        return (str(v), XSD + "integer")
    if k == "boolean":
        return ("true" if v else "false", XSD + "boolean")
    return (repr(float(v)), XSD + "double")


def elements(data, field):
    if field not in data:
        return []
    v = data[field]
    if isinstance(v, str):
        return [v]
    if not isinstance(v, list):
        raise Failure("TYPE_MISMATCH", field)
    for e in v:
        if e is None or isinstance(e, (list, dict)):
            raise Failure("TYPE_MISMATCH", field)
    return v


def _first_of(data, field, allow_null_alone=False):
    v = data[field]
    if isinstance(v, str):
        v = [v]
    if not isinstance(v, list):
        raise Failure("TYPE_MISMATCH", field)
    if not v:
        raise Failure("EMPTY_PROVIDER", field)
    if v[0] is None and allow_null_alone:
        return None
    if not isinstance(v[0], str):
        raise Failure("TYPE_MISMATCH", field)
    return v[0]


def provider(data):
    if "campus_name" in data and "repository_name" in data:
        campus = _first_of(data, "campus_name")
        repo = _first_of(data, "repository_name")
        return campus + ", " + repo
    if "repository_name" in data:
        return _first_of(data, "repository_name", allow_null_alone=True)
    return None


def valid_iri(s):
    return not (set(s) & FORBIDDEN) and not s.startswith("_:")


def map_text(text):
    """(error_code, error_field, set of triples) for one decoded body."""
    try:
        try:
            data = strict_object(text)
        except ValueError:
            raise Failure("MALFORMED_JSON", "body")
        return None, None, _graph(data)
    except Failure as f:
        return f.code, f.field, None


def map_bytes(raw):
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "INVALID_UTF8", "body", None
    return map_text(text)


def _graph(data):
    if "url_item" not in data:
        raise Failure("MISSING_REQUIRED", "url_item")
    item = data["url_item"]
    if not isinstance(item, str):
        raise Failure("TYPE_MISMATCH", "url_item")
    thumb = None
    if "reference_image_md5" in data:
        if not isinstance(data["reference_image_md5"], str):
            raise Failure("TYPE_MISMATCH", "reference_image_md5")
        thumb = THUMB + data["reference_image_md5"]
    values = {f: elements(data, f) for f in LISTS}
    label = provider(data)
    if not valid_iri(item):
        raise Failure("INVALID_IRI", "url_item")
    if thumb is not None and not valid_iri(thumb):
        raise Failure("INVALID_IRI", "reference_image_md5")
    g = set()
    lit = lambda s, p, v: g.add((s, p, *_lit_obj(v)))
    g.add((item, RDF_TYPE, EDM + "WebResource", "iri", None))
    g.add((HUB, RDF_TYPE, EDM + "Agent", "iri", None))
    g.add((HUB, SKOS + "prefLabel", "California Digital Library", "literal", None))
    if thumb is not None:
        g.add((thumb, RDF_TYPE, EDM + "WebResource", "iri", None))
    g.add(("_:root", RDF_TYPE, ORE + "Aggregation", "iri", None))
    g.add(("_:root", MAP + "originalRecord", "_:orig", "bnode", None))
    g.add(("_:orig", RDF_TYPE, EDM + "WebResource", "iri", None))
    g.add(("_:root", EDM + "aggregatedCHO", "_:cho", "bnode", None))
    g.add(("_:cho", RDF_TYPE, MAP + "SourceResource", "iri", None))
    for v in values["title_ss"]:
        lit("_:cho", DCT + "title", v)
    for role, field, pred, cls, lp in (("date", "date_ss", DC + "date", EDM + "TimeSpan", MAP + "providedLabel"),
                                       ("contributor", "contributor_ss", DCT + "contributor", EDM + "Agent",
                                        MAP + "providedLabel"),
                                       ("creator", "creator_ss", DCT + "creator", EDM + "Agent", MAP + "providedLabel"),
                                       ("collection", "collection_name", DCT + "isPartOf", DCT + "Collection",
                                        DCT + "title")):
        for i, v in enumerate(values[field]):
            n = f"_:{role}{i}"
            g.add(("_:cho", pred, n, "bnode", None))
            g.add((n, RDF_TYPE, cls, "iri", None))
            lit(n, lp, v)
    for v in values["identifier_ss"]:
        lit("_:cho", DC + "identifier", v)
    lit("_:cho", DC + "identifier", item)
    for v in values["rights_ss"]:
        lit("_:cho", DC + "rights", v)
    for v in values["publisher_ss"]:
        lit("_:cho", DCT + "publisher", v)
    for v in values["type"]:
        lit("_:cho", DCT + "type", v)
    if label is not None:
        g.add(("_:root", EDM + "dataProvider", "_:provider", "bnode", None))
        g.add(("_:provider", RDF_TYPE, EDM + "Agent", "iri", None))
        g.add(("_:provider", MAP + "providedLabel", label, "literal", None))
    g.add(("_:root", EDM + "isShownAt", item, "iri", None))
    if thumb is not None:
        g.add(("_:root", EDM + "preview", thumb, "iri", None))
    return g


def _lit_obj(v):
    text, dt = literal(v)
    return (text, "literal", dt)


def normalise_triple(t):
    """A triple with its blank labels reduced to role and position and doubles made comparable."""
    s, p, o, k, dt = t
    s = _structural(s)
    if k == "bnode":
        o = _structural(o)
    if dt == XSD + "double":
        f = float(o)
        o = repr(f) if not math.isnan(f) else o
    return (s, p, o, k, dt)


def _structural(label):
    if label.startswith("_:b") and len(label) > 36 and label[35] == "_":
        return "_:" + label[36:]
    return label
