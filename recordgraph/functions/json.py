"""Strict JSON documents and the kinds of their values, as SQL expression text.

A record body is parsed once into a struct whose fields are ``VARIANT``
values. That keeps the three states the mapping must tell apart: a key that
is absent (SQL null), a key holding JSON ``null`` (a variant null), and a
key holding a value of some kind. A repeated key keeps its last value.
"""

from __future__ import annotations

from collections.abc import Iterable

from .. import vocab
from .sql import ident, q

CORRUPT = "_corrupt_record"

# Reader options for RFC 8259 JSON: no single quotes, no NaN or Infinity,
# no unescaped control characters, no comments.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# A list element: its kind, its text and the datatype of its literal.
ELEMENT_TYPE = "struct<kind:string,text:string,datatype:string>"
VALUES_TYPE = f"array<{ELEMENT_TYPE}>"


def document_schema(fields: Iterable[str]) -> str:
    cols = ", ".join(f"`{name}`: VARIANT" for name in fields)
    return f"struct<{cols}, `{CORRUPT}`: STRING>"


def parse_sql(body: str, fields: Iterable[str] = vocab.READ_FIELDS) -> str:
    """``from_json`` of the body into a struct of ``VARIANT`` fields plus the corrupt-record text."""
    opts = ", ".join(f"{q(k)}, {q(v)}" for k, v in PARSE_OPTIONS.items())
    return f"from_json({body}, {q(document_schema(fields))}, map({opts}))"


def single_value_sql(body: str, digest: str) -> str:
    """True when the text is exactly one JSON value with only white space around it.

    The parser stops after the first value, so trailing text goes unseen.
    Wrapping the body as ``[<body>,"<md5 of body>"]`` and finding the hash
    as the second element proves that nothing but white space follows the
    first value: any other tail would shift, hide or break that element,
    and no body can contain its own hash.
    """
    wrapped = f"concat('[', {body}, ',\"', {digest}, '\"]')"
    return f"coalesce(get_json_object({wrapped}, '$[1]') = {digest}, false)"


def value_kind_sql(v: str, as_array: str) -> str:
    """Kind of a JSON member: absent, null, string, number, boolean, array or object."""
    return (f"CASE WHEN {v} IS NULL THEN 'absent' WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN {as_array} IS NOT NULL THEN 'array' "
            f"ELSE CASE schema_of_variant({v}) WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
            f"ELSE CASE WHEN schema_of_variant({v}) LIKE 'OBJECT%' THEN 'object' ELSE 'number' END END END")


def element_kind_sql(e: str) -> str:
    """Kind of a list element: string, integer, double, boolean, null, array or object."""
    return (f"CASE WHEN {e} IS NULL THEN 'null' ELSE CASE schema_of_variant({e}) "
            "WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BIGINT' THEN 'integer' "
            "WHEN 'INT' THEN 'integer' WHEN 'SMALLINT' THEN 'integer' WHEN 'TINYINT' THEN 'integer' "
            "WHEN 'BOOLEAN' THEN 'boolean' "
            f"ELSE CASE WHEN schema_of_variant({e}) LIKE 'ARRAY%' THEN 'array' "
            f"WHEN schema_of_variant({e}) LIKE 'OBJECT%' THEN 'object' ELSE 'double' END END END")


# Everything before the next number that stands outside strings, and that number.
NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def written_elements_sql(body: str, field: str) -> str:
    """The elements of a list member as ``array<string>``, numbers exactly as the body writes them.

    The parser turns numbers that are not 64-bit integers into decimals or doubles, which lose digits and form. Here every
    number of the body is put in quotes first.
    """
    quoted = f"regexp_replace({body}, {q(NEXT_NUMBER)}, {q('$1"$2"')})"
    return f"from_json({quoted}, {q(f'struct<{ident(field)}: array<string>>')}).{ident(field)}"


def element_sql(e: str, kind: str, written: str = "") -> str:
    """A list element as ``struct<kind, text, datatype>``.

    ``text`` is the string itself for a string, else the element's JSON text
    (``1931``, ``true``, ``null``). ``datatype`` is the XML Schema type an
    RDF literal of the value carries: null for strings, integer, double or
    boolean for numbers and booleans, null for kinds that are not literals.
    Elements of kind double need ``written``, their text in the body; without
    fraction and exponent they are integers.
    """
    plain = f"CASE WHEN {kind} = 'string' THEN CAST({e} AS STRING) ELSE coalesce(to_json({e}), 'null') END"
    datatype = (f"CASE {kind} WHEN 'integer' THEN {q(vocab.XSD_INTEGER)} "
                f"WHEN 'boolean' THEN {q(vocab.XSD_BOOLEAN)} END")
    struct = f"named_struct('kind', {kind}, 'text', {plain}, 'datatype', {datatype})"
    if not written:
        return struct
    whole = f"{written} RLIKE '^-?[0-9]+$'"
    number = (f"named_struct('kind', if({whole}, 'integer', 'double'), 'text', {written}, "
              f"'datatype', if({whole}, {q(vocab.XSD_INTEGER)}, {q(vocab.XSD_DOUBLE)}))")
    return f"CASE WHEN {kind} = 'double' THEN {number} ELSE {struct} END"


def let_sql(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for ``value``, which is computed once."""
    return f"get(transform(array({value}), {name} -> {body}), 0)"


def list_elements_sql(v: str, kind: str, as_array: str, body: str, field: str) -> str:
    """Elements of a list member in order; a bare string counts as a one-element list.

    Null for the other kinds (absent, null, number, boolean, object). The
    body is read again only for lists with numbers that are not 64-bit integers.
    """
    tagged = f"transform({as_array}, e -> named_struct('e', e, 'k', {element_kind_sql('e')}))"
    plain = f"transform(t, x -> {element_sql('x.e', 'x.k')})"
    exact = let_sql("w", written_elements_sql(body, field), f"transform(t, (x, i) -> {element_sql('x.e', 'x.k', 'get(w, i)')})")
    from_array = let_sql("t", tagged, f"CASE WHEN exists(t, x -> x.k = 'double') THEN {exact} ELSE {plain} END")
    from_string = f"array({element_sql(v, chr(39) + 'string' + chr(39))})"
    return f"CASE {kind} WHEN 'array' THEN {from_array} WHEN 'string' THEN {from_string} END"
