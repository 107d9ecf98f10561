"""The mapping operator on hand-built records and on whole tables, against a plain-Python mapper."""

import json

import pytest
from pyspark.sql import Row

import naive_mapper as N
from table_files import table_rows
from recordgraph.operators import graph as G
from recordgraph.operators import records as R
from recordgraph.plans import records as P

# Made-up catalogue records for the tests: a full one, and edge cases merged over a minimal one.
FULL_RECORD = {
    "url_item": "http://example.org/item/1",
    "reference_image_md5": "00112233445566778899aabbccddeeff",
    "title_ss": ["Harbour at dawn", "View from the north pier"],
    "date_ss": ["1931-04-02", "1931-04-03", "Spring 1931"],
    "identifier_ss": ["http://example.org/item/1", "Box 4, folder 9", "scan-0001.tif"],
    "rights_ss": ["No known restrictions.", "Credit the archive."],
    "contributor_ss": ["Doe, Alex", "Harbour Society"],
    "creator_ss": ["Doe, Alex"],
    "collection_name": ["Waterfront photographs"],
    "publisher_ss": ["Example Press"],
    "type": ["image"],
    "campus_name": ["North Campus"],
    "repository_name": ["Map Library"],
}

BASE = {"url_item": "http://example.org/i"}
# (fields merged over BASE, expected triple count or error code)
EDGE_CASES = [
    ({}, 10),
    ({"title_ss": []}, 10),
    ({"title": ["a"], "type_ss": ["b"]}, 10),
    ({"title_ss": ["a", "a", "b"]}, 12),
    ({"creator_ss": ["a", "a"]}, 16),
    ({"identifier_ss": ["http://example.org/i", "x"]}, 11),
    ({"title_ss": ["", " a", "a"]}, 13),
    ({"title_ss": ["q\" b\\ n\n r\r t\t é 😀"]}, 11),
    ({"title_ss": [1, "1", True]}, 13),
    ({"reference_image_md5": "abc"}, 12),
    ({"url_item": "https://thumbnails.calisphere.org/clip/150x150/abc", "reference_image_md5": "abc"}, 11),
    ({"campus_name": ["C", "D"], "repository_name": ["R", "S"]}, 13),
    ({"repository_name": ["R"]}, 13),
    ({"campus_name": ["C"]}, 10),
    ({"campus_name": []}, 10),
    ({"repository_name": [None]}, 10),
    ({"title_ss": "aba"}, 11),
    ({"repository_name": []}, "EMPTY_PROVIDER"),
    ({"campus_name": [], "repository_name": ["R"]}, "EMPTY_PROVIDER"),
    ({"campus_name": [None], "repository_name": ["R"]}, "TYPE_MISMATCH"),
    ({"title_ss": None}, "TYPE_MISMATCH"),
    ({"reference_image_md5": None}, "TYPE_MISMATCH"),
    ({"url_item": None}, "TYPE_MISMATCH"),
    ({"title_ss": {"a": 1}}, "TYPE_MISMATCH"),
    ({"title_ss": [None]}, "TYPE_MISMATCH"),
    ({"title_ss": None, "repository_name": []}, "TYPE_MISMATCH"),
    ({"url_item": "http://example.org/a b"}, "INVALID_IRI"),
    ({"repository_name": [5]}, "TYPE_MISMATCH"),
    ({"date_ss": [1931, "1931"], "contributor_ss": [2.5]}, 19),
]

WHOLE_BODIES = [
    (b"{}", "MISSING_REQUIRED"),
    (b"", "MALFORMED_JSON"),
    (b"   ", "MALFORMED_JSON"),
    (b"{bad", "MALFORMED_JSON"),
    (b"[1]", "MALFORMED_JSON"),
    (b"null", "MALFORMED_JSON"),
    (b"\"text\"", "MALFORMED_JSON"),
    (b"{'url_item': 'x'}", "MALFORMED_JSON"),
    (b'{"url_item": "http://example.org/a"} junk', "MALFORMED_JSON"),
    (b'{"url_item": "http://example.org/a"},"x"][', "MALFORMED_JSON"),
    ('﻿{"url_item": "http://example.org/a"}'.encode(), "MALFORMED_JSON"),
    (b'{"url_item": NaN}', "MALFORMED_JSON"),
    (b"\xff", "INVALID_UTF8"),
    (b'{"url_item": "caf\xe9"}', "INVALID_UTF8"),
    (b'{"url_item": "http://example.org/a", "url_item": "http://example.org/b"}', None),
    (b'{"url_item": "http://example.org/a"}\r\n', None),
]


def _map(spark, values):
    rows = [Row(record_key=f"k{i}", value=bytearray(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "record_key string, value binary")
    return {r.record_key: r for r in G.map_records(R.decode_records(df), id_col="record_key").collect()}


def test_full_record(spark):
    out = _map(spark, [json.dumps(FULL_RECORD).encode()])["k0"]
    assert out.error_code is None
    assert len(out.graph) == 44
    labels = {t.subject for t in out.graph if t.subject.startswith("_:")} | {
        t.object for t in out.graph if t.object_kind == "bnode"}
    assert len(labels) == 11
    assert out.provider_label == "North Campus, Map Library"
    assert not [t for t in out.graph if t.predicate.endswith("edm/provider")]
    agents = [t for t in out.graph if t.object == "Doe, Alex"]
    assert len(agents) == 2 and agents[0].subject != agents[1].subject


@pytest.mark.parametrize("fields,expected", EDGE_CASES)
def test_edge_records(spark, fields, expected):
    body = json.dumps({**BASE, **fields}).encode()
    out = _map(spark, [body])["k0"]
    if isinstance(expected, int):
        assert out.error_code is None and len(out.graph) == expected
    else:
        assert out.error_code == expected and out.graph is None
        assert out.error_message.startswith(expected + ": ")


def test_whole_bodies(spark):
    got = _map(spark, [b for b, _ in WHOLE_BODIES])
    for i, (_, expected) in enumerate(WHOLE_BODIES):
        assert got[f"k{i}"].error_code == expected, WHOLE_BODIES[i]
    assert got[f"k{len(WHOLE_BODIES) - 2}"].url_item == "http://example.org/b"


def test_numbers_keep_their_text(spark):
    # Numbers as a body may write them, beside a string that looks like more of them.
    integers = ["12345678901234567890", "-" + "9" * 45, "1931"]
    others = ["1.0", "1e3", "1e999", "-0.50", "2E-7", "123456789012345678901.5"]
    numbers = ", ".join(integers + others)
    body = f'{{"url_item": "http://example.org/i", "sort": 1.5, "date_ss": ["a \\\\\\", [1.5, 2", {numbers}, true], "title_ss": [7, 8.0]}}'
    df = spark.createDataFrame([Row(record_key="k", value=bytearray(body.encode()))])
    row = R.prepare_records(R.decode_records(df)).select("_values_date_ss", "_values_title_ss").first()
    typed = lambda texts, name: [(text, N.XSD + name) for text in texts]
    assert [(v.text, v.datatype) for v in row[0]] == [('a \\", [1.5, 2', None), *typed(integers, "integer"), *typed(others, "double"), ("true", N.XSD + "boolean")]
    assert [(v.text, v.datatype) for v in row[1]] == [*typed(["7"], "integer"), *typed(["8.0"], "double")]


def _compare_with_naive(spark, folder):
    df = spark.read.parquet(f"{folder}/harvest_records.parquet")
    mapped = G.map_records(R.decode_records(df), id_col="record_key")
    rows = mapped.select("record_key", "value", "error_code", "error_field", "graph").collect()
    assert len(rows) == len(table_rows(folder, "harvest_records"))
    for r in rows:
        code, field, graph = N.map_bytes(bytes(r.value))
        assert (r.error_code, r.error_field) == (code, field), r.record_key
        if graph is None:
            assert r.graph is None
        else:
            mine = [N.normalise_triple(tuple(t)) for t in r.graph]
            assert len(mine) == len(set(mine)) == len(graph)
            assert set(mine) == {N.normalise_triple(t) for t in graph}


def test_whole_small_table_matches_naive_mapper(spark, small_dir):
    _compare_with_naive(spark, small_dir)


def test_odd_table_matches_naive_mapper(spark, odd_dir):
    _compare_with_naive(spark, odd_dir)


def test_blank_labels_unique_and_stable(spark, odd_dir):
    nodes = P.blank_nodes(spark, odd_dir)
    first = sorted(tuple(r) for r in nodes.collect())
    again = sorted(tuple(r) for r in P.blank_nodes(spark, odd_dir).collect())
    assert first == again
    owners = {}
    raw = {r["record_key"]: r for r in table_rows(odd_dir, "harvest_records")}
    assert raw
    for key, role, pos, label in first:
        assert label.startswith("_:")
        owners.setdefault(label, set()).add(key)
        assert (pos is None) == (role in ("root", "orig", "cho", "provider"))
    assert all(len(v) == 1 for v in owners.values())


def test_triple_counts_follow_the_formula(spark, odd_dir):
    rows = P.record_triple_counts(spark, odd_dir).collect()
    by_key = {}
    for r in table_rows(odd_dir, "harvest_records"):
        by_key.setdefault(r["record_key"], []).append(r)
    for r in rows:
        if r.error_code is not None:
            assert r.n_triples == 0
            continue
        candidates = []
        for raw in by_key[r.record_key]:
            code, _, _ = N.map_bytes(raw["value"])
            if code is None:
                data = json.loads(raw["value"])
                lists = {f: (data.get(f) if not isinstance(data.get(f), str) else [data.get(f)]) or []
                         for f in N.LISTS}
                lit = lambda vals: len({N.literal(v) for v in vals})
                n = 9 + len({N.literal(v) for v in lists["identifier_ss"]} | {(data["url_item"], None)})
                n += sum(lit(lists[f]) for f in ("title_ss", "rights_ss", "publisher_ss", "type"))
                n += 3 * sum(len(lists[f]) for f in ("date_ss", "contributor_ss", "creator_ss", "collection_name"))
                n += 3 if N.provider(data) is not None else 0
                if "reference_image_md5" in data:
                    n += 1 if N.THUMB + data["reference_image_md5"] == data["url_item"] else 2
                candidates.append(n)
        assert r.n_triples in candidates
