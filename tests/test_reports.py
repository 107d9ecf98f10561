"""Reports over the mapped feed, against brute-force counts from the plain-Python mapper."""

import hashlib
import unicodedata
from collections import Counter, defaultdict

import pytest

import naive_mapper as N
from table_files import table_rows
from recordgraph.plans import records as P
from recordgraph.plans import reports as Q

WHITE_SPACE = {chr(c) for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}


@pytest.fixture(scope="module")
def feed(odd_dir):
    out = []
    for r in table_rows(odd_dir, "harvest_records"):
        code, field, graph = N.map_bytes(r["value"])
        data = None
        try:
            data = N.strict_object(r["value"].decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            pass
        out.append({**r, "code": code, "graph": {N.normalise_triple(t) for t in graph} if graph else None,
                    "data": data})
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _role(label):
    name = label[2:]
    return name.rstrip("0123456789")


def test_count_records_and_errors(spark, odd_dir, feed):
    (c,) = _rows(P.count_records(spark, odd_dir))
    assert c["n_records"] == len(feed)
    assert c["n_mapped"] == sum(1 for r in feed if r["code"] is None)
    summary = {(r["collection_id"], r["error_code"]): (r["n_rows"], r["n_keys"])
               for r in _rows(Q.error_code_summary(spark, odd_dir))}
    expect = defaultdict(list)
    for r in feed:
        expect[(r["collection_id"], r["code"])].append(r["record_key"])
    assert summary == {k: (len(v), len(set(v))) for k, v in expect.items()}


def test_predicate_histogram(spark, odd_dir, feed):
    got = {(r["predicate"], r["object_kind"]): (r["n_triples"], r["n_rows"])
           for r in _rows(Q.predicate_histogram(spark, odd_dir))}
    triples, rows = Counter(), Counter()
    for r in feed:
        if r["graph"]:
            keys = [(t[1], t[3]) for t in r["graph"]]
            triples.update(keys)
            rows.update(set(keys))
    assert got == {k: (triples[k], rows[k]) for k in triples}


def test_agent_and_date_labels(spark, odd_dir, feed):
    roles = {"creator": "creator", "contributor": "contributor", "provider": "data_provider"}
    nodes, rows, dates, date_rows = Counter(), Counter(), Counter(), Counter()
    for r in feed:
        if not r["graph"]:
            continue
        agents = [(roles[_role(t[0])], t[2]) for t in r["graph"]
                  if t[1] == N.MAP + "providedLabel" and _role(t[0]) in roles]
        nodes.update(agents)
        rows.update(set(agents))
        ds = [(t[2], t[4]) for t in r["graph"] if t[1] == N.MAP + "providedLabel" and _role(t[0]) == "date"]
        dates.update(ds)
        date_rows.update(set(ds))
    got = {(r["role"], r["label"]): (r["n_nodes"], r["n_rows"]) for r in _rows(Q.agent_label_counts(spark, odd_dir))}
    assert got == {k: (nodes[k], rows[k]) for k in nodes}
    got_dates = {}
    for r in _rows(Q.date_label_counts(spark, odd_dir)):
        label = r["label"] if r["datatype"] != N.XSD + "double" else repr(float(r["label"]))
        got_dates[(label, r["datatype"])] = (r["n_nodes"], r["n_rows"])
    assert got_dates == {k: (dates[k], date_rows[k]) for k in dates}
    top = _rows(Q.top_creator_labels(spark, odd_dir, k=5))
    creators = sorted(((-n, label) for (role, label), n in nodes.items() if role == "creator"))[:5]
    assert [(r["rank"], r["label"], r["n_nodes"]) for r in top] == [
        (i + 1, label, -n) for i, (n, label) in enumerate(creators)]


def test_provider_thumbnail_and_duplicates(spark, odd_dir, feed):
    mapped = [r for r in feed if r["code"] is None]
    labels = defaultdict(list)
    for r in mapped:
        labels[N.provider(r["data"])].append(r["record_key"])
    got = {r["provider_label"]: (r["n_rows"], r["n_keys"]) for r in _rows(Q.provider_record_counts(spark, odd_dir))}
    assert got == {k: (len(v), len(set(v))) for k, v in labels.items()}
    cover = defaultdict(lambda: [0, 0])
    for r in mapped:
        cover[r["collection_id"]][0] += 1
        cover[r["collection_id"]][1] += "reference_image_md5" in r["data"]
    got = {r["collection_id"]: (r["n_mapped"], r["n_preview"]) for r in _rows(Q.thumbnail_coverage(spark, odd_dir))}
    assert got == {k: tuple(v) for k, v in cover.items()}
    urls = defaultdict(list)
    for r in mapped:
        urls[r["data"]["url_item"]].append(r)
    expect = {u: (len({x["record_key"] for x in v}), len(v),
                  sorted({x["collection_id"] for x in v if x["collection_id"] is not None}))
              for u, v in urls.items() if len({x["record_key"] for x in v}) >= 2}
    got = {r["url_item"]: (r["n_keys"], r["n_rows"], r["collections"]) for r in _rows(Q.duplicate_item_urls(spark, odd_dir))}
    assert got == expect


def test_field_coverage(spark, odd_dir, feed):
    parsed = [r for r in feed if r["data"] is not None]
    expect = {}
    for cid in {r["collection_id"] for r in parsed}:
        group = [r["data"] for r in parsed if r["collection_id"] == cid]
        for f in ("url_item", "reference_image_md5", *N.LISTS, "campus_name", "repository_name"):
            expect[(cid, f)] = (len(group), sum(f in d for d in group), sum(f in d and d[f] is None for d in group))
    got = {(r["collection_id"], r["field"]): (r["n_rows"], r["n_present"], r["n_null"])
           for r in _rows(Q.field_coverage(spark, odd_dir))}
    assert got == expect


def test_literal_quality_audit(spark, odd_dir, feed):
    n_lit, n_row = Counter(), Counter()
    for r in feed:
        if not r["graph"]:
            continue
        found = []
        for s, p, o, kind, dt in r["graph"]:
            if kind != "literal" or dt is not None or s == N.HUB:
                continue
            if o and (o[0] in WHITE_SPACE or o[-1] in WHITE_SPACE):
                found.append((p, "padded"))
            if any(unicodedata.category(ch) == "Cc" for ch in o):
                found.append((p, "control"))
            if unicodedata.normalize("NFC", o) != o:
                found.append((p, "not_nfc"))
            if o == "":
                found.append((p, "empty"))
        n_lit.update(found)
        n_row.update(set(found))
    got = {(r["predicate"], r["issue"]): (r["n_literals"], r["n_rows"])
           for r in _rows(Q.literal_quality_audit(spark, odd_dir))}
    assert got == {k: (n_lit[k], n_row[k]) for k in n_lit}


def test_registry_reports(spark, odd_dir, feed):
    registry = {r["collection_id"]: r for r in table_rows(odd_dir, "collections")}
    expect = []
    for r in feed:
        reg = registry.get(r["collection_id"])
        if r["code"] is None and reg is not None:
            exp = reg["repository_name"] if reg["campus_name"] is None else f"{reg['campus_name']}, {reg['repository_name']}"
            label = N.provider(r["data"])
            if label != exp:
                expect.append((r["record_key"], r["batch_id"], r["collection_id"], label, exp))
    got = [(r["record_key"], r["batch_id"], r["collection_id"], r["provider_label"], r["expected_label"])
           for r in _rows(Q.registry_provider_mismatch(spark, odd_dir))]
    assert sorted(got, key=str) == sorted(expect, key=str)
    rollup = _rows(Q.collection_rollup(spark, odd_dir))
    (overall,) = [r for r in rollup if r["level"] == "all"]
    assert overall["n_rows"] == len(feed)
    assert overall["n_triples"] == sum(len(r["graph"]) for r in feed if r["graph"])
    per_coll = {r["collection_id"]: r for r in rollup if r["level"] == "collection"}
    registered = [r for r in feed if r["collection_id"] in registry]
    assert sum(r["n_rows"] for r in per_coll.values()) == len(registered)
    for level in ("repository", "campus"):
        assert sum(r["n_rows"] for r in rollup if r["level"] == level) == len(registered)
    for r in rollup:
        assert r["n_mapped"] + r["n_failed"] == r["n_rows"]


def test_estimates_within_bounds(spark, odd_dir, feed):
    keys = defaultdict(set)
    sizes = defaultdict(list)
    for r in feed:
        keys[r["collection_id"]].add(r["record_key"])
        sizes[r["collection_id"]].append(len(r["value"]))
    for r in _rows(Q.approx_distinct_keys(spark, odd_dir)):
        exact = len(keys[r["collection_id"]])
        assert abs(r["estimate"] - exact) <= 0.02 * exact
    for r in _rows(Q.approx_body_size_quantiles(spark, odd_dir)):
        group = sorted(sizes[r["collection_id"]])
        assert r["n_rows"] == len(group)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in group
            ranks = [i for i, x in enumerate(group) if x == v]
            assert min(abs(i + 1 - q * len(group)) for i in ranks) <= 0.01 * len(group) + 1
    distinct = defaultdict(set)
    for r in feed:
        for t in r["graph"] or ():
            if t[3] == "literal":
                distinct[t[1]].add((t[2], t[4]))
    got = {r["predicate"]: r["estimate"] for r in _rows(Q.approx_distinct_objects(spark, odd_dir))}
    assert set(got) == set(distinct)
    for p, est in got.items():
        assert abs(est - len(distinct[p])) <= 0.05 * len(distinct[p])


def test_exact_duplicate_bodies(spark, odd_dir, feed):
    groups = defaultdict(list)
    for r in feed:
        groups[r["value"]].append(r["record_key"])
    expect = {hashlib.sha256(v).hexdigest(): (len(k), len(set(k)), min(k)) for v, k in groups.items() if len(k) > 1}
    got = {r["body_sha256"]: (r["n_rows"], r["n_keys"], r["first_key"]) for r in _rows(Q.exact_duplicate_bodies(spark, odd_dir))}
    assert got == expect


def test_directory_entry_audit_balances(spark, odd_dir):
    for r in _rows(Q.directory_entry_audit(spark, odd_dir)):
        assert r["n_subfolders"] + r["n_hidden"] + r["n_empty"] + r["n_read"] == r["n_entries"]
        assert r["n_mapped"] + r["n_failed"] == r["n_read"]


def test_identifier_collisions_and_title_mismatch(spark, odd_dir, feed):
    owners = defaultdict(lambda: (set(), set(), [0]))
    for r in feed:
        if not r["graph"]:
            continue
        for ident in {t[2] for t in r["graph"] if t[1] == N.DC + "identifier"}:
            colls, keys, n = owners[ident]
            if r["collection_id"] is not None:
                colls.add(r["collection_id"])
            keys.add(r["record_key"])
            n[0] += 1
    expect = {i: (len(c), len(k), n[0]) for i, (c, k, n) in owners.items() if len(c) >= 2}
    got = {r["identifier"]: (r["n_collections"], r["n_keys"], r["n_rows"])
           for r in _rows(Q.identifier_collisions(spark, odd_dir))}
    assert {k: v for k, v in got.items() if not k.replace(".", "").isdigit()} == {
        k: v for k, v in expect.items() if not k.replace(".", "").isdigit()}
    registry = {r["collection_id"]: r["collection_name"] for r in table_rows(odd_dir, "collections")}
    mismatched = sorted(r["record_key"] for r in feed if r["graph"] and r["collection_id"] in registry and
                        registry[r["collection_id"]] not in {t[2] for t in r["graph"]
                                                            if t[1] == N.DCT + "title" and t[0].startswith("_:collection")})
    assert sorted(r["record_key"] for r in _rows(Q.collection_title_mismatch(spark, odd_dir))) == mismatched
