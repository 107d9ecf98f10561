"""A small Turtle reader for the flat documents the library writes, used only by tests.

It reads ``@prefix`` lines and one ``subject predicate object .`` statement
per line, with IRIs, prefixed names, ``a``, blank labels and quoted
literals with escapes and an optional ``^^<datatype>``.
"""

RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", '"': '"', "\\": "\\", "b": "\b", "f": "\f", "'": "'"}


def _term(text, pos, prefixes):
    if text[pos] == "<":
        end = text.index(">", pos)
        return (text[pos + 1:end], "iri", None), end + 1
    if text.startswith("_:", pos):
        end = text.index(" ", pos)
        return (text[pos:end], "bnode", None), end
    if text[pos] == '"':
        out, i = [], pos + 1
        while text[i] != '"':
            if text[i] == "\\":
                nxt = text[i + 1]
                if nxt == "u":
                    out.append(chr(int(text[i + 2:i + 6], 16)))
                    i += 6
                    continue
                if nxt == "U":
                    out.append(chr(int(text[i + 2:i + 10], 16)))
                    i += 10
                    continue
                out.append(ESCAPES[nxt])
                i += 2
            else:
                out.append(text[i])
                i += 1
        i += 1
        datatype = None
        if text.startswith("^^<", i):
            end = text.index(">", i)
            datatype = text[i + 3:end]
            i = end + 1
        return ("".join(out), "literal", datatype), i
    if text.startswith("a ", pos):
        return (RDF_TYPE, "iri", None), pos + 1
    end = text.index(" ", pos)
    prefix, local = text[pos:end].split(":", 1)
    return (prefixes[prefix] + local, "iri", None), end


def parse(document):
    """The set of (subject, predicate, object, object_kind, datatype) triples of a document."""
    prefixes, triples = {}, set()
    for line in document.split("\n"):
        if not line.strip():
            continue
        if line.startswith("@prefix"):
            _, name, iri, _dot = line.split(" ")
            prefixes[name.rstrip(":")] = iri[1:-1]
            continue
        s, pos = _term(line, 0, prefixes)
        p, pos = _term(line, pos + 1, prefixes)
        o, pos = _term(line, pos + 1, prefixes)
        assert line[pos:] == " .", line
        triples.add((s[0], p[0], o[0], o[1], o[2]))
    return triples
