"""Small helpers for writing Spark SQL expression text.

The per-record expressions of the mapping are large. Written as SQL text
they cross from Python to the JVM once per column, instead of once per
node of the expression tree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def case(branches: list[tuple[str, str]], otherwise: str = "NULL") -> str:
    """``CASE WHEN c1 THEN v1 ... ELSE otherwise END``; a null condition counts as false."""
    whens = " ".join(f"WHEN coalesce({c}, false) THEN {v}" for c, v in branches)
    return f"CASE {whens} ELSE {otherwise} END"


def col(sql: str, name: str | None = None) -> Column:
    c = F.expr(sql)
    return c.alias(name) if name else c
