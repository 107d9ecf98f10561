"""Repairs of damaged records that have one safe remedy, as a step between parsing and validation.

Only what the mapping reads is repaired, in a fixed order: the encoding, a byte order mark in front, nulls inside lists, keys
that hold null, empty provider lists, and characters that an IRI may not hold. The stored bytes stay as they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import vocab
from ..functions.sql import col, q
from ..functions.text import IRI_FORBIDDEN, decode_utf8
from ..session import ship_code
from . import records as R

UTF16_MARKS = (b"\xff\xfe", b"\xfe\xff")


def decode_damaged(value: bytes) -> str:
    """Bytes that are not UTF-8: as UTF-16 after its mark, else UTF-8 without stray 0xFF bytes, else Latin-1."""
    if value[:2] in UTF16_MARKS:
        return value.decode("utf-16", "replace")
    try:
        return value.replace(b"\xff", b"").decode("utf-8")
    except UnicodeDecodeError:
        return value.decode("latin-1")


@F.pandas_udf(T.StringType())
def _decode_damaged(values: pd.Series) -> pd.Series:
    return values.map(decode_damaged, na_action="ignore")


def readable_text(value: Column) -> Column:
    """The text of some bytes in the encoding they are most likely in, without a byte order mark."""
    strict = decode_utf8(value)
    # Python sees only the values that are not UTF-8.
    text = F.coalesce(strict, _decode_damaged(F.when(strict.isNull(), value)))
    return F.when(text.startswith("﻿"), F.substring(text, 2, 1 << 30)).otherwise(text)


def encode_iri_sql(value: str) -> str:
    """SQL for a text with each character that an IRI may not hold percent-encoded as UTF-8."""
    one = f"CASE WHEN c RLIKE {q(IRI_FORBIDDEN)} THEN regexp_replace(hex(c), '(..)', '%$1') ELSE c END"
    return f"CASE WHEN {value} RLIKE {q(IRI_FORBIDDEN)} THEN array_join(transform(split({value}, ''), c -> {one}), '') ELSE {value} END"


def repair_views(viewed: DataFrame) -> DataFrame:
    """The key views of parsed records (:func:`records.field_views`) as if their bodies had been repaired."""
    kinds, values, strings = {}, {}, {}
    for field in vocab.LIST_FIELDS:
        values[field] = f"filter(_values_{field}, e -> e.kind <> 'null')"
        absent = f"_kind_{field} = 'null'"
        if field in vocab.PROVIDER_FIELDS:
            absent += f" OR (_kind_{field} = 'array' AND size({values[field]}) = 0)"
        kinds[field] = f"CASE WHEN {absent} THEN 'absent' ELSE _kind_{field} END"
        values[field] = f"CASE WHEN {absent} THEN NULL ELSE {values[field]} END"
    for field in vocab.STRING_FIELDS:
        kinds[field] = f"CASE _kind_{field} WHEN 'null' THEN 'absent' ELSE _kind_{field} END"
        strings[field] = encode_iri_sql(f"_string_{field}")
    new = {f"_{view}_{field}": sql for view, fields in (("kind", kinds), ("values", values), ("string", strings)) for field, sql in fields.items()}
    return viewed.select(*[col(new[c], c) if c in new else F.col(f"`{c}`") for c in viewed.columns])


def prepare_repaired(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Repaired records, parsed and validated for the mapping; the columns of ``records`` stay."""
    ship_code(records.sparkSession)
    df = records.withColumn("body", readable_text(F.col(value_col)))
    return R.validate_records(repair_views(R.field_views(R.parse_records(df))))
