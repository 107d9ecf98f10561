"""Harvest-history queries against DuckDB statements of the same reports and brute force."""

from collections import defaultdict

import duckdb
import pytest

import naive_mapper as N
from table_files import table_rows
from recordgraph.plans import history as H
from recordgraph.plans import merges as M
from recordgraph.plans import reports as Q

ORACLES = [
    (Q.exact_duplicate_bodies, Q.EXACT_DUPLICATE_BODIES_SQL),
    (Q.unregistered_collections, Q.UNREGISTERED_COLLECTIONS_SQL),
    (H.latest_harvest_version, H.LATEST_HARVEST_VERSION_SQL),
    (H.late_harvest_rows, H.LATE_HARVEST_ROWS_SQL),
]


def _norm(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_against_duckdb(spark, small_dir, odd_dir, query, sql, which):
    folder = small_dir if which == "small" else odd_dir
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("harvest_records", "collections"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    expected = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=repr)
    assert got == expected


def _versions(folder):
    rows = table_rows(folder, "harvest_records")
    order = lambda r: (r["harvested_at"] is not None, r["harvested_at"] or 0, r["batch_id"], r["value"],
                       r["collection_id"] is not None, r["collection_id"] or 0)
    return rows, order


def test_version_changes_brute_force(spark, odd_dir):
    rows, order = _versions(odd_dir)
    distinct = {(r["record_key"], r["collection_id"], r["batch_id"], r["harvested_at"], r["value"]): r for r in rows}
    by_key = defaultdict(list)
    for r in distinct.values():
        code, _, graph = N.map_bytes(r["value"])
        if code is None:
            by_key[r["record_key"]].append((order(r), r, {N.normalise_triple(t) for t in graph}))
    expect = []
    for key, versions in by_key.items():
        versions.sort(key=lambda v: v[0])
        for (_, _, old), (_, new_row, new) in zip(versions, versions[1:]):
            expect.append((key, new_row["batch_id"], len(new - old), len(old - new)))
    got = [(r.record_key, r.batch_id, r.n_added, r.n_removed) for r in H.harvest_version_changes(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(expect, key=str)


def test_shared_iri_groups_union_find(spark, odd_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = defaultdict(set)
    for r in table_rows(odd_dir, "harvest_records"):
        code, _, _ = N.map_bytes(r["value"])
        if code is None:
            data = N.strict_object(r["value"].decode())
            find(r["record_key"])
            owners[data["url_item"]].add(r["record_key"])
            if "reference_image_md5" in data:
                owners[N.THUMB + data["reference_image_md5"]].add(r["record_key"])
    for keys in owners.values():
        first, *rest = sorted(keys)
        for k in rest:
            parent[find(k)] = find(first)
    members = defaultdict(list)
    for k in list(parent):
        members[find(k)].append(k)
    expect = {k: (min(g), len(g)) for g in members.values() for k in g}
    got = {r.record_key: (r.group_key, r.group_size) for r in H.shared_iri_groups(spark, odd_dir).collect()}
    assert got == expect


def test_repartition_spreads_every_row(spark, small_dir):
    rows = H.repartition(spark, small_dir).collect()
    assert [r.partition for r in rows] == [0, 1, 2, 3] or sorted(r.partition for r in rows) == [0, 1, 2, 3]
    assert sum(r.n_rows for r in rows) == len(table_rows(small_dir, "harvest_records"))
    assert all(r.n_rows > 0 for r in rows)


def test_quarantine_reads_back_byte_equal(spark, odd_dir):
    got = H.quarantine_rejects(spark, odd_dir).collect()
    expect = [r for r in table_rows(odd_dir, "harvest_records") if N.map_bytes(r["value"])[0] is not None]
    assert sorted((r.record_key, bytes(r.value), r.error_code) for r in got) == sorted(
        (r["record_key"], r["value"], N.map_bytes(r["value"])[0]) for r in expect)


def test_merges_equal_latest_version(spark, odd_dir, tmp_path):
    latest = {r.record_key: r for r in H.latest_harvest_version(spark, odd_dir).collect()}
    target = str(tmp_path / "target")
    feed = spark.read.parquet(f"{odd_dir}/harvest_records.parquet")
    batches = sorted(r[0] for r in feed.select("batch_id").distinct().collect())
    from recordgraph.operators.merge import apply_batches, committed_snapshot
    half = batches[: len(batches) // 2]
    apply_batches(spark, feed, target, M.map_for_target, half, batches_per_step=40)
    step_before = committed_snapshot(spark, target)
    final = apply_batches(spark, feed, target, M.map_for_target, batches, batches_per_step=40)
    again = apply_batches(spark, feed, target, M.map_for_target, batches, batches_per_step=40)
    assert again.rsplit("/", 1)[-1] == final.rsplit("/", 1)[-1]
    assert committed_snapshot(spark, target)[1] == batches[-1]
    assert step_before[1] == half[-1]
    merged = {r.record_key: r for r in spark.read.parquet(final).collect()}
    assert set(merged) == set(latest)
    for key, r in merged.items():
        assert (r.batch_id, bytes(r.value)) == (latest[key].batch_id, bytes(latest[key].value))
        code, _, graph = N.map_bytes(bytes(r.value))
        assert r.error_code == code
        assert len(r.graph or []) == (len(graph) if graph else 0)


def test_previous_versions_split_a_hot_key(spark):
    from recordgraph.operators.versions import previous_versions
    # Made-up versions: one key with many versions, a few keys with one or two.
    rows = [("hot", i, i, f"v{i}") for i in range(200)] + [("a", 1, 1, "x"), ("b", 1, 1, "y"), ("b", 2, 2, "z")]
    df = spark.createDataFrame(rows, "record_key string, batch_id bigint, harvested_at bigint, value string")
    df = df.withColumn("harvested_at", df.harvested_at.cast("timestamp")).withColumn("collection_id", df.batch_id)
    got = {(r.record_key, r.batch_id): r._prev
           for r in previous_versions(df, "value", partitions=7).collect()}
    assert got[("hot", 0)] is None and got[("a", 1)] is None and got[("b", 1)] is None
    assert all(got[("hot", i)] == f"v{i - 1}" for i in range(1, 200))
    assert got[("b", 2)] == "y"
    assert len(got) == len(rows)


def test_connected_keys_send_no_table_through_the_driver(spark):
    from recordgraph.operators.components import connected_keys
    edges = spark.createDataFrame([(f"k{i:02d}", f"t{j}") for i in range(12) for j in (i, i + 1) if i != 6], "key string, term string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1")  # any broadcast fails
    try:
        got = {r.key: r.group_key for r in connected_keys(edges).collect()}
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert got == {f"k{i:02d}": "k00" if i < 6 else "k07" for i in range(12) if i != 6}
