"""Turtle documents parse back to exactly the record graphs."""

import json

from pyspark.sql import Row
from pyspark.sql import functions as F

import turtle_reader
from recordgraph.operators import graph as G
from recordgraph.operators import records as R
from recordgraph.operators.turtle import PREFIX_HEADER, turtle_document
from recordgraph.plans import records as P


def test_turtle_round_trip_on_odd_table(spark, odd_dir):
    mapped = G.map_records(R.decode_records(spark.read.parquet(f"{odd_dir}/harvest_records.parquet")),
                           id_col="record_key").where(F.col("error_code").isNull())
    rows = mapped.select("graph", turtle_document(F.col("graph")).alias("turtle")).collect()
    assert rows
    for r in rows:
        assert r.turtle.startswith(PREFIX_HEADER)
        assert turtle_reader.parse(r.turtle) == {tuple(t) for t in r.graph}


def test_escapes_survive(spark):
    # Made-up title text holding every character Turtle must escape.
    title = 'q" b\\ n\n r\r t\t é 😀 \\"'
    body = json.dumps({"url_item": "http://example.org/i", "title_ss": [title, 7, False]})
    df = spark.createDataFrame([Row(record_key="k", value=bytearray(body.encode()))])
    mapped = G.map_records(R.decode_records(df), id_col="record_key")
    row = mapped.select("graph", turtle_document(F.col("graph")).alias("turtle")).first()
    parsed = turtle_reader.parse(row.turtle)
    assert parsed == {tuple(t) for t in row.graph}
    assert any(t[2] == title for t in parsed)
    assert any(t[2] == "7" and t[4].endswith("#integer") for t in parsed)


def test_prefix_compaction(spark, small_dir):
    rows = {r.iri: r.compact for r in P.prefix_compaction(spark, small_dir).collect()}
    assert rows["http://www.w3.org/1999/02/22-rdf-syntax-ns#type"] == "rdf:type"
    assert rows["http://purl.org/dc/terms/title"] == "dcterms:title"
    assert rows["http://dp.la/api/contributor/cdl"] == "<http://dp.la/api/contributor/cdl>"
    for iri, compact in rows.items():
        assert compact == f"<{iri}>" or ":" in compact and not compact.startswith("<")


def test_to_turtle_rows_match_mapped_rows(spark, small_dir):
    turtle = P.to_turtle(spark, small_dir)
    mapped = P.record_triple_counts(spark, small_dir).where(F.col("error_code").isNull())
    assert turtle.count() == mapped.count()
