"""Text functions on columns: strict UTF-8 decoding, IRI checks, Turtle escapes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters an IRI may not hold: controls (C0, DEL, C1), space, and the
# delimiters < > " { } | \ ^ and backtick.
IRI_FORBIDDEN = r'[\x00-\x20<>"{}|\\^`\x7F-\x9F]'


def decode_utf8(col: Column) -> Column:
    """Bytes (or text) as strict UTF-8 text; null when any sequence is invalid.

    Stray bytes, overlong forms, encoded surrogates and truncated sequences
    all give null. A BOM, line ends and every other character are kept.
    """
    return F.try_validate_utf8(col.cast("string"))


def is_valid_iri(col: Column) -> Column:
    """True unless the text holds a character an IRI may not hold or starts with ``_:``."""
    return ~col.rlike(IRI_FORBIDDEN) & ~col.startswith("_:")


def turtle_string(col: Column) -> Column:
    """A Turtle double-quoted string for the text: backslash first, then quote, LF, CR, tab."""
    escaped = col
    for raw, esc in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
        escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
    return F.concat(F.lit('"'), escaped, F.lit('"'))
