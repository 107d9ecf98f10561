"""Secrets in text, found with DataFrame functions alone.

Three kinds are secrets on their own: assignments of a value to a secret's name,
cloud access identifiers, and long hexadecimal keys. Other parts of a credential (user or
client names, keys that look random, service addresses) are everywhere in harmless
text, so each is reported only where its complementary parts stand within the same scope:
a random-looking key beside an identifier, an identifier beside a key, an address beside both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LONG_HEX = r"[0-9a-f]{32}"
ASSIGNS = "[:=]"

# Parts that count only together. They have no greatest length, as the end of a signature is as secret as its start.
IDENTIFIER = r"""(?i)\b(?:client_?id|user_?name|user|login|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}+"""
KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{24,}+={0,2}"
ENDPOINT = r"(?i)\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3|ftp)://[^\s\x22'<>]{4,}+"

BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("identifier", "key", "endpoint")
SCOPE_CHARS = 300
_NONE = "cast(array() as array<struct<start: bigint, rank: int, end: bigint, kind: string>>)"


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 1, hint: str | None = None) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``value_group`` has ``least`` characters.

    The text between matches and the matches themselves, laid end to end, give the positions.
    ``hint`` matches every text that can hold such a span, so that most texts are scanned once.
    """
    rank = (BASE_KINDS + LINKED_KINDS).index(kind)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)), F.length) if value_group else whole
    found = F.filter(F.arrays_zip(gaps.alias("gap"), whole.alias("size"), value.alias("value")), lambda m: m["size"].isNotNull())

    def place(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["size"]
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(match["value"] >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr(_NONE).alias("spans"))
    return F.when(text.rlike(hint or pattern), F.aggregate(found, start, place, lambda s: s["spans"])).otherwise(F.expr(_NONE))


def _near(a: Column, b: Column, scope: int) -> Column:
    return (a["start"] < b["end"] + scope) & (b["start"] < a["end"] + scope)


def find_secrets(docs: DataFrame, text_col: str = "text", scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with ``secret_spans``: (start, rank, end, kind) by start, in code points, ends exclusive.

    Ranks order kinds as listed in ``BASE_KINDS`` and ``LINKED_KINDS``. Null and empty texts
    have no spans. An input column named ``secret_spans`` is replaced. Everything happens within the row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base, parts, spans = "__base_spans", "__part_spans", "secret_spans"
    docs = docs.withColumn(base, F.concat(
        _matches(text, ASSIGN, "assign", value_group=2, least=8, hint=ASSIGNS),
        _matches(text, ACCESS, "access", least=16),
        _matches(text, HEX, "hex", least=32, hint=LONG_HEX)))
    docs = docs.withColumn(parts, _matches(text, IDENTIFIER, "identifier", hint=ASSIGNS))
    # Every linked span needs an identifier in its scope, or is one.
    has_identifier = (F.size(parts) > 0) | F.exists(base, lambda s: s["kind"] == "access")
    docs = docs.withColumn(parts, F.when(has_identifier, F.concat(
        F.col(parts), _matches(text, KEY, "key"), _matches(text, ENDPOINT, "endpoint"))).otherwise(F.expr(_NONE)))
    base_spans, part_spans = F.col(base), F.col(parts)
    identifiers = F.concat(F.filter(base_spans, lambda s: s["kind"] == "access"), F.filter(part_spans, lambda s: s["kind"] == "identifier"))
    secrets = F.concat(F.filter(base_spans, lambda s: s["kind"] != "access"), F.filter(part_spans, lambda s: s["kind"] == "key"))

    def linked(part: Column) -> Column:
        by_identifier = F.exists(identifiers, lambda s: _near(part, s, scope))
        by_secret = F.exists(secrets, lambda s: _near(part, s, scope))
        # A key or address may hold a shorter secret; the rest of it counts too.
        whole = part["kind"] != "identifier"
        new = ~F.exists(base_spans, lambda s: _near(part, s, 0) & ~(whole & ((part["start"] < s["start"]) | (part["end"] > s["end"]))))
        return new & F.when(part["kind"] == "key", by_identifier).when(part["kind"] == "identifier", by_secret).otherwise(by_identifier & by_secret)

    return docs.withColumn(spans, F.when(F.size(part_spans) == 0, F.array_sort(base_spans))
                           .otherwise(F.array_sort(F.concat(base_spans, F.filter(part_spans, linked))))).drop(base, parts)


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``spans_col`` replaced by ``mark``; spans that overlap get one mark."""
    text = F.col(text_col)

    def cut(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit(mark)))
            .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(F.col(spans_col), start, cut, lambda s: F.concat(
        s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, rest).otherwise(text))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of secret, a digest of the certain spans, and all spans, for every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS),
                        F.sha2(_written(F.filter(spans, lambda s: s["rank"] < len(BASE_KINDS))), 256).alias("base_sha256"),
                        _written(spans).alias("spans"))
