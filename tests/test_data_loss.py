"""Cases in which rows or values once went missing without an error."""

import datetime as dt

import pytest

from recordgraph.operators import graph, versions


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_every_version_of_a_key_with_very_many_has_its_predecessor(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        start = dt.datetime(2026, 1, 1)
        feed = spark.range(100_000).selectExpr(
            "'k' as record_key", "cast(1 as bigint) as collection_id", "id as batch_id", f"timestamp'{start}' as harvested_at",
            "cast(id as string) as value")
        got = versions.previous_versions(feed, "value", partitions=7).where("_prev is not null")
        assert got.where("cast(_prev as bigint) = batch_id - 1").count() == got.count() == 99_999
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_repeated_nested_key_is_a_type_error_not_a_parse_error(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    body = '{"url_item": "http://a.example/1", "title_ss": [{"a": 1, "a": 2}]}'
    feed = spark.createDataFrame([("k", body)], "record_key string, body string")
    row = graph.map_records(feed, id_col="record_key").first()
    assert (row.error_code, row.error_field) == ("TYPE_MISMATCH", "title_ss")
