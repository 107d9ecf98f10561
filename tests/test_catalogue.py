"""Products of the catalogue, repairs and report queries against plain-Python counterparts over the odd tables."""

import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import naive_mapper as N
import turtle_reader
from recordgraph.operators import repair
from recordgraph.operators import statements as S
from recordgraph.plans import catalogue, jobs, reports
from recordgraph.plans.history import latest_harvest_version
from recordgraph.sources.tables import mapped_feed
from table_files import table_rows


def version_order(row):
    at, collection = row["harvested_at"], row["collection_id"]
    return (at is not None, at and at.timestamp(), row["batch_id"], row["value"], collection is not None, collection)


@pytest.fixture(scope="module")
def feed(odd_dir):
    """Every harvest row with its error code and graph, by the plain mapper."""
    return [{**row, **dict(zip(("code", "field", "graph"), N.map_bytes(row["value"])))} for row in table_rows(odd_dir, "harvest_records")]


@pytest.fixture(scope="module")
def latest(feed):
    found = {}
    for row in feed:
        held = found.get(row["record_key"])
        if held is None or version_order(row) > version_order(held):
            found[row["record_key"]] = row
    return found


def values(data, field):
    """The texts of a list key as the mapping reads them."""
    found = data.get(field, [])
    return [v if isinstance(v, str) else json.dumps(v) for v in ([found] if isinstance(found, str) else found)]


def counted_graph(triples):
    """Triples over a whole dump, comparable whatever the blank nodes are called: each node by all that its record says."""
    by_record = defaultdict(list)
    for t in triples:
        label = t[0] if t[0].startswith("_:") else t[2] if t[3] == "bnode" else None
        by_record[label and label[:35]].append(N.normalise_triple(t))
    return Counter(tuple(sorted(map(str, found))) for found in by_record.values())


def test_ntriples_dump(spark, odd_dir, latest):
    got = [tuple(r) for r in catalogue.ntriples_dump_job(spark, odd_dir).collect()]
    assert len(got) == len(set(got))
    shared, records = set(), Counter()
    for row in latest.values():
        graph = {N.normalise_triple(t) for t in row["graph"] or ()}
        alone = {t for t in graph if not t[0].startswith("_:") and t[3] != "bnode"}
        shared |= alone
        if graph:
            records[tuple(sorted(map(str, graph - alone)))] += 1
    assert counted_graph(got) == records + Counter([tuple(sorted(map(str, shared)))])


def test_dump_keeps_every_character(spark, tmp_path):
    # Made-up literals with line breaks of all kinds, quotes, escapes and rare characters.
    texts = ['a\nb\r\nc\td', '"q" \\n \\\\', "\x85  \x00\x0b", "é é 😀", "", " . ", '"^^<x>', "x@en"]
    graph = [("_:b1", "http://p.org/p", text, "literal", None) for text in texts] + [("http://s.org/#é", "http://p.org/p", "7", "literal", N.XSD + "integer")]
    df = spark.createDataFrame([("k", graph)], "record_key string, graph array<struct<subject:string,predicate:string,object:string,object_kind:string,datatype:string>>")
    catalogue.write_ntriples(df, f"{tmp_path}/dump")
    assert sorted(map(repr, catalogue.read_ntriples(spark, f"{tmp_path}/dump").collect())) == sorted(map(repr, df.select(F.inline("graph")).collect()))
    (tmp_path / "bad.nt").write_text('<http://a> <http://b> "open .\n')
    with pytest.raises(Exception, match="not an N-Triples line"):
        catalogue.read_ntriples(spark, f"{tmp_path}/bad.nt").collect()


def test_items(spark, odd_dir, latest):
    want = {}
    for row in latest.values():
        if row["graph"] is None:
            continue
        data = json.loads(row["value"])
        item = want.setdefault(data["url_item"], [0] + [set() for _ in range(8)])
        item[0] += 1
        for held, field in zip(item[1:], catalogue.ITEM_LISTS.values()):
            held.update(values(data, field))
        item[7].update({N.provider(data)} - {None})
        item[8].update({N.THUMB + data["reference_image_md5"]} if "reference_image_md5" in data else ())
    got = {r[0]: r[1:] for r in catalogue.item_catalog_job(spark, odd_dir).collect()}
    assert got == {url: (n, *[sorted(held, key=str.encode) for held in lists]) for url, (n, *lists) in want.items()}


def test_regressions(spark, odd_dir, feed, latest):
    good = {}
    for row in feed:
        if row["code"] is None and (row["record_key"] not in good or version_order(row) > version_order(good[row["record_key"]])):
            good[row["record_key"]] = row
    want = {(key, row["batch_id"], row["harvested_at"], row["code"], good[key]["batch_id"], good[key]["harvested_at"])
            for key, row in latest.items() if row["code"] and key in good}
    assert want
    got = [tuple(r) for r in catalogue.reharvest_regressions(spark, odd_dir).collect()]
    assert len(got) == len(want)
    assert {(*r[:2], r[2] and r[2].timestamp(), *r[3:5], r[5] and r[5].timestamp()) for r in got} == {
        (*r[:2], r[2] and r[2].timestamp(), *r[3:5], r[5] and r[5].timestamp()) for r in want}


def damage(spark, path, change):
    """The stored documents with one changed, as a fault of the disk or a hand would."""
    rows = [(r["document"], r["turtle"]) for r in spark.read.parquet(f"{path}/documents").orderBy("document").collect()]
    rows[0] = (rows[0][0], change(rows[0][1]))
    spark.createDataFrame([r for r in rows if r[1] != "gone"], "document long, turtle string").write.mode("overwrite").parquet(f"{path}/documents")


def drop_line(text):
    return text.rstrip("\n").rpartition("\n")[0] + "\n"


def other_names(text):
    return re.sub(r"_:b[0-9a-f]{32}_([a-z]+)", r"_:x-\1", text)


@pytest.mark.parametrize("change, missing, extra", [
    (lambda t: t, 0, 0), (other_names, 0, 0), (lambda t: "# note\n\n" + t.replace(" a ", "   a\t"), 0, 0), (drop_line, 1, 0),
    (lambda t: t + '<http://a.org/> a <http://b.org/> .\n', 0, 1), (lambda t: t + t[t.index("\n\n"):], 0, 0),
    (lambda t: t.replace('"California', '"Kalifornia'), 1, 1), (lambda t: t[:-5], None, None), (lambda t: t.replace("@prefix dc:", "@prefix dd:"), None, None),
    (lambda t: "", 10, 0), (lambda t: "gone", None, None), (lambda t: t.replace('Digital', 'Digi"tal'), None, None)])
def test_damaged_documents_show(spark, tmp_path, change, missing, extra):
    path = f"{tmp_path}/documents"
    df = spark.createDataFrame([(f"k{i}", f'{{"url_item": "http://e.org/{i}"}}') for i in range(2)], "record_key string, body string").coalesce(1)
    catalogue.write_turtle_documents(catalogue.G.map_records(df, id_col="record_key"), path)
    damage(spark, path, change)
    rows = {r["record_key"]: r for r in catalogue.check_turtle_documents(spark, path).collect()}
    assert tuple(rows["k1"]) == ("k1", 10, 10, 0, 0, True)
    n_parsed = None if missing is None else 10 - missing + extra
    assert tuple(rows["k0"]) == ("k0", 10, n_parsed, missing, extra, missing == extra == 0)
    assert spark.read.parquet(f"{path}/unequal").count() == (not rows["k0"]["is_equal"])


def test_turtle_documents(spark, odd_dir, feed):
    rows = catalogue.turtle_documents_parse_check(spark, odd_dir).collect()
    assert all(r["is_equal"] and r["n_graph"] == r["n_parsed"] for r in rows)
    assert Counter((r["record_key"], r["n_graph"]) for r in rows) == Counter((r["record_key"], len(r["graph"])) for r in feed if r["graph"])


def test_graphs_that_differ_in_more_than_names(spark):
    a = [("_:r", "p", "_:x", "bnode", None), ("_:r", "p", "_:y", "bnode", None), ("_:x", "q", "1", "literal", None), ("_:y", "q", "1", "literal", None)]
    other = [(s.upper(), p, o.upper() if k == "bnode" else o, k, d) for s, p, o, k, d in a]
    crossed = [*a[:3], ("_:x", "q", "1", "literal", "t")]
    df = spark.createDataFrame([(a, other), (a, crossed), (a, None)], "a array<struct<subject:string,predicate:string,object:string,object_kind:string,datatype:string>>, "
                               "b array<struct<subject:string,predicate:string,object:string,object_kind:string,datatype:string>>")
    assert [r[0] for r in df.select(S.same_but_labels(F.col("a"), F.col("b"))).collect()] == [True, False, None]


def repaired(value):
    """The stated repairs on a parsed record, as bytes that the plain mapper reads."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        text = repair.decode_damaged(value)
    text = text.removeprefix("﻿")
    try:
        data = N.strict_object(text)
    except ValueError:
        return text.encode("utf-8", "replace")
    for key in (*N.LISTS, "campus_name", "repository_name"):
        if isinstance(data.get(key), list):
            data[key] = [v for v in data[key] if v is not None]
    for key in (*N.LISTS, "campus_name", "repository_name", "url_item", "reference_image_md5"):
        if key in data and (data[key] is None or data[key] == [] and key in ("campus_name", "repository_name")):
            del data[key]
    for key in ("url_item", "reference_image_md5"):
        if isinstance(data.get(key), str):
            data[key] = "".join("".join(f"%{b:02X}" for b in c.encode()) if c in N.FORBIDDEN else c for c in data[key])
    return json.dumps(data).encode()


# Made-up damaged records: (bytes, first code, code that remains)
DAMAGED = [
    ('{"url_item": "http://e.org/é"}'.encode("utf-16"), "INVALID_UTF8", None),
    ('{"url_item": "http://e.org/é"}'.encode("utf-16-le"), "MALFORMED_JSON", "MALFORMED_JSON"),
    ('{"url_item": "http://e.org/é"}'.encode("latin-1"), "INVALID_UTF8", None),
    (b'{"url_item": "http://e.org/\xff\xc3\xa9\xff"}', "INVALID_UTF8", None),
    (b"\xff\xfe{", "INVALID_UTF8", "MALFORMED_JSON"),
    ("﻿" + '{"url_item": "http://e.org/"}', "MALFORMED_JSON", None),
    ("﻿﻿" + '{"url_item": "http://e.org/"}', "MALFORMED_JSON", "MALFORMED_JSON"),
    ('{"url_item": "http://e.org/a b|\\u0085<😀>"}', "INVALID_IRI", None),
    ('{"url_item": "_:a"}', "INVALID_IRI", "INVALID_IRI"),
    ('{"url_item": null}', "TYPE_MISMATCH", "MISSING_REQUIRED"),
    ('{"url_item": "u", "title_ss": [null, "a", null], "date_ss": null, "repository_name": [null], "campus_name": []}', "TYPE_MISMATCH", None),
    ('{"url_item": "u", "repository_name": [null, "r"], "campus_name": "c"}', "TYPE_MISMATCH", None),
    ('{"url_item": "u", "title_ss": {"a": null}}', "TYPE_MISMATCH", "TYPE_MISMATCH"),
]


def test_damaged_records(spark, tmp_path):
    rows = [(f"k{i}", bytearray(value if isinstance(value, bytes) else value.encode()), code) for i, (value, code, _) in enumerate(DAMAGED)]
    rejects = spark.createDataFrame(rows + rows[:1], "record_key string, value binary, error_code string")
    got = {r["record_key"]: r for r in jobs.repair_rejects(rejects, f"{tmp_path}/out").collect()}
    assert [got[f"k{i}"]["remaining_code"] for i in range(len(DAMAGED))] == [left for *_, left in DAMAGED]
    assert any(t["subject"] == "http://e.org/a%20b%7C%C2%85%3C😀%3E" for t in got["k7"]["graph"])
    quarantine = {r["record_key"]: bytes(r["value"]) for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()}
    assert quarantine == {r[0]: bytes(r[1]) for r, (*_, left) in zip(rows, DAMAGED) if left}
    triples = Counter(r["record_key"] for r in spark.read.parquet(f"{tmp_path}/out/triples").collect())
    assert triples == Counter({key: len(r["graph"]) * (1 + (key == "k0")) for key, r in got.items() if r["graph"]})


def test_rights_statements(spark, odd_dir, feed):
    rows = [(row["collection_id"], row["value"]) for row in feed] + [(r["collection_id"], r["body"].encode()) for r in table_rows(odd_dir, "partner_records")]
    found = defaultdict(lambda: (set(), [], set()))
    for collection, value in rows:
        if N.map_bytes(value)[2] is None:
            continue
        rights = json.loads(value).get("rights_ss", [])
        for text in {v for v in ([rights] if isinstance(rights, str) else rights) if isinstance(v, str)}:
            folded = unicodedata.normalize("NFKC", text).lower()
            words = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in folded).split()
            for held, new in zip(found[" ".join(words)], ({text}, [text], {collection} - {None})):
                held.update(new) if isinstance(held, set) else held.extend(new)
    got = {r[0]: tuple(r[1:]) for r in reports.rights_statement_counts(spark, odd_dir).collect()}
    assert got == {statement: tuple(map(len, held)) for statement, held in found.items()}


def test_date_years(spark, odd_dir, feed):
    want = Counter()
    for row in feed:
        for position, label in enumerate(values(json.loads(row["value"]), "date_ss") if row["graph"] else []):
            years = [(int(m[1]), int(m[1]) + 9 * bool(m[2])) for m in re.finditer("(?<![0-9])([0-9]{4})(?![0-9])(s?)", label) if 1000 <= int(m[1]) < 2100]
            want[row["record_key"], row["batch_id"], position, label, min((a for a, _ in years), default=None), max((b for _, b in years), default=None)] += 1
    assert Counter(map(tuple, reports.date_span_years(spark, odd_dir).collect())) == want
