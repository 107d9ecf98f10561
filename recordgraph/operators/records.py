"""Record operators: decoding, strict parsing, field views and validation.

Each function takes a DataFrame and returns it with columns added; none
triggers a job, so they compose into one narrow stage and also accept
streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import vocab
from ..functions import json as J
from ..functions.sql import case, col, ident, q
from ..functions.text import IRI_FORBIDDEN, decode_utf8

VALUES_TYPE = J.VALUES_TYPE
EMPTY_VALUES = f"CAST(array() AS {VALUES_TYPE})"


def kind_col(field: str) -> Column:
    """Kind of a read key: absent, null, string, number, boolean, array or object."""
    return F.col(f"_kind_{field}")


def values_col(field: str) -> Column:
    """Elements of a list key (``array<struct<kind, text, datatype>>``), null when unusable."""
    return F.col(f"_values_{field}")


def decode_records(df: DataFrame, value_col: str = "value", body_col: str = "body") -> DataFrame:
    """Add ``body``, the bytes decoded as strict UTF-8, and ``error_code``.

    ``error_code`` is ``INVALID_UTF8`` when the bytes are not valid UTF-8
    (``body`` is then null) and null otherwise. Only that record fails.
    """
    body = decode_utf8(F.col(value_col))
    return (df.withColumn(body_col, body)
              .withColumn("error_code", F.when(F.col(value_col).isNotNull() & F.col(body_col).isNull(),
                                               F.lit(vocab.INVALID_UTF8))))


def parse_records(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``_malformed`` and ``_parsed`` (the read keys as ``VARIANT`` fields).

    ``_malformed`` is null for a null body, true unless the body is one
    strict JSON object, else false. The parse sits inside a one-row
    generator, which keeps Catalyst from copying the parser into filters
    pushed down from above, so each body is parsed once whatever is built
    on top.
    """
    # A repeated key keeps its last value at every depth; by default nested repeats fail the parse.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = ident(body_col)
    df = df.select("*", col(f"md5({body})", "_digest"))
    gen = (f"inline(array(named_struct('_parsed', {J.parse_sql(body)}, "
           f"'_single', {J.single_value_sql(body, '_digest')})))")
    df = df.select("*", F.expr(gen))
    malformed = (f"CASE WHEN {body} IS NULL THEN CAST(NULL AS BOOLEAN) ELSE "
                 f"(_parsed IS NULL OR _parsed.{J.CORRUPT} IS NOT NULL OR NOT _single) END")
    return df.select("*", col(malformed, "_malformed"))


def field_views(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add, for each read key, its kind (``_kind_*``), and its text or elements.

    Needs the columns of :func:`parse_records`.
    """
    arrays = [col(f"try_variant_get(_parsed.{ident(f)}, '$', 'array<variant>')", f"_arr_{f}")
              for f in vocab.READ_FIELDS]
    df = df.select("*", *arrays)
    kinds = [col(J.value_kind_sql(f"_parsed.{ident(f)}", f"_arr_{f}"), f"_kind_{f}") for f in vocab.READ_FIELDS]
    df = df.select("*", *kinds)
    views = [col(f"CASE WHEN _kind_{f} = 'string' THEN CAST(_parsed.{ident(f)} AS STRING) END", f"_string_{f}")
             for f in vocab.STRING_FIELDS]
    views += [col(J.list_elements_sql(f"_parsed.{ident(f)}", f"_kind_{f}", f"_arr_{f}", ident(body_col), f), f"_values_{f}")
              for f in vocab.LIST_FIELDS]
    return df.select("*", *views)


def _not_list(field: str) -> str:
    return f"_kind_{field} IN ('null', 'number', 'boolean', 'object')"


def _bad_list(field: str) -> str:
    """A list key that is null, a number, a boolean or an object, or holds a null, list or object."""
    return (f"({_not_list(field)} OR "
            f"coalesce(exists(_values_{field}, e -> e.kind IN ('null', 'array', 'object')), false))")


BOTH = "(_kind_campus_name <> 'absent' AND _kind_repository_name <> 'absent')"
REPO_ONLY = "(_kind_campus_name = 'absent' AND _kind_repository_name <> 'absent')"


def provider_checks() -> list[tuple[str, str, str]]:
    """Checks of the data-provider rule in evaluation order, as (SQL condition, code, field).

    With both keys the first campus is read before the repository; with only
    ``repository_name`` a ``[null]`` gives no provider rather than an error.
    """
    c0, r0 = "get(_values_campus_name, 0)", "get(_values_repository_name, 0)"
    return [
        (f"{BOTH} AND {_not_list('campus_name')}", vocab.TYPE_MISMATCH, "campus_name"),
        (f"{BOTH} AND size(_values_campus_name) = 0", vocab.EMPTY_PROVIDER, "campus_name"),
        (f"{BOTH} AND {c0}.kind <> 'string'", vocab.TYPE_MISMATCH, "campus_name"),
        (f"{BOTH} AND {_not_list('repository_name')}", vocab.TYPE_MISMATCH, "repository_name"),
        (f"{BOTH} AND size(_values_repository_name) = 0", vocab.EMPTY_PROVIDER, "repository_name"),
        (f"{BOTH} AND {r0}.kind <> 'string'", vocab.TYPE_MISMATCH, "repository_name"),
        (f"{REPO_ONLY} AND {_not_list('repository_name')}", vocab.TYPE_MISMATCH, "repository_name"),
        (f"{REPO_ONLY} AND size(_values_repository_name) = 0", vocab.EMPTY_PROVIDER, "repository_name"),
        (f"{REPO_ONLY} AND {r0}.kind NOT IN ('string', 'null')", vocab.TYPE_MISMATCH, "repository_name"),
    ]


def provider_error_sql() -> str:
    """The first failing provider check's code, or null."""
    return case([(c, q(code)) for c, code, _ in provider_checks()])


def provider_label_sql() -> str:
    """``campus[0] + ', ' + repository[0]`` with both keys, ``repository[0]`` alone, else null.

    Meaningful only where :func:`provider_checks` pass.
    """
    c0, r0 = "get(_values_campus_name, 0)", "get(_values_repository_name, 0)"
    return (f"CASE WHEN {BOTH} THEN concat({c0}.text, ', ', {r0}.text) "
            f"WHEN {REPO_ONLY} AND {r0}.kind = 'string' THEN {r0}.text END")


def provider_label_col() -> Column:
    return F.expr(provider_label_sql())


THUMBNAIL_SQL = f"concat({q(vocab.THUMBNAIL_BASE)}, _string_reference_image_md5)"


def thumbnail_iri_col() -> Column:
    return F.expr(THUMBNAIL_SQL)


def invalid_iri_sql(value: str) -> str:
    return f"({value} RLIKE {q(IRI_FORBIDDEN)} OR startswith({value}, '_:'))"


def record_checks() -> list[tuple[str, str, str]]:
    """Every check of a record as (SQL condition, code, field), in the order the mapping meets them."""
    checks = [
        ("_malformed IS NULL OR _malformed", vocab.MALFORMED_JSON, "body"),
        ("_kind_url_item = 'absent'", vocab.MISSING_REQUIRED, "url_item"),
        ("_kind_url_item <> 'string'", vocab.TYPE_MISMATCH, "url_item"),
        ("_kind_reference_image_md5 NOT IN ('absent', 'string')", vocab.TYPE_MISMATCH, "reference_image_md5"),
    ]
    for field in vocab.LIST_FIELDS:
        if field not in vocab.PROVIDER_FIELDS:
            checks.append((_bad_list(field), vocab.TYPE_MISMATCH, field))
    checks += provider_checks()
    checks += [
        (invalid_iri_sql("_string_url_item"), vocab.INVALID_IRI, "url_item"),
        (f"_kind_reference_image_md5 = 'string' AND {invalid_iri_sql(THUMBNAIL_SQL)}",
         vocab.INVALID_IRI, "reference_image_md5"),
    ]
    return checks


def validate_records(df: DataFrame) -> DataFrame:
    """Add ``error_code`` and ``error_field``: the first failing check, or nulls.

    The checks run as one ``CASE`` chain giving the index of the first
    failure; code and field are looked up from it. An ``error_code``
    already on the input (``INVALID_UTF8`` from :func:`decode_records`) is
    kept, with ``body`` as its field.
    """
    checks = record_checks()
    first = case([(cond, str(i + 1)) for i, (cond, _, _) in enumerate(checks)])
    code = "CASE _check " + " ".join(f"WHEN {i + 1} THEN {q(c)}" for i, (_, c, _) in enumerate(checks)) + " END"
    field = "CASE _check " + " ".join(f"WHEN {i + 1} THEN {q(f)}" for i, (_, _, f) in enumerate(checks)) + " END"
    upstream = "error_code" in df.columns
    if upstream:
        df = df.withColumnRenamed("error_code", "_upstream_error")
        code = f"coalesce(_upstream_error, {code})"
        field = f"CASE WHEN _upstream_error IS NOT NULL THEN 'body' ELSE {field} END"
    # Behind a generator, so filters on the outcome never re-run the checks.
    out = df.select("*", F.expr(f"inline(array(named_struct('_check', {first})))"))
    return out.select("*", col(code, "error_code"), col(field, "error_field"))


def prepare_records(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse, view and validate: everything the rules need, per record."""
    return validate_records(field_views(parse_records(df, body_col), body_col))


INTERNAL_COLUMNS = ("_parsed", "_malformed", "_digest", "_single", "_check", "_upstream_error")


def drop_internal(df: DataFrame) -> DataFrame:
    """The frame without the working columns of parsing and validation."""
    return df.drop(*[c for c in df.columns if c.startswith(("_kind_", "_values_", "_string_", "_arr_"))
                     or c in INTERNAL_COLUMNS])
