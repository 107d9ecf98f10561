"""Streaming jobs on small hand-built harvest batches, stopped and restarted on one checkpoint."""

import json
import os
from datetime import datetime, timedelta

from recordgraph.streaming import harvest as H

# Made-up harvest rows: (record_key, collection_id, batch_id, harvested_at, value).
T0 = datetime(2026, 1, 10, 12, 0, 0)
GOOD = json.dumps({"url_item": "http://example.org/a", "title_ss": ["T"]}).encode()
BAD = b"{not json"
ROWS = [
    ("k1", 1, 0, T0, GOOD),
    ("k1", 1, 0, T0, GOOD),                          # exact repeat in the same batch
    ("k2", 1, 0, T0 + timedelta(hours=1), BAD),
    ("k3", 2, 1, T0 + timedelta(days=3), GOOD),      # moves the watermark to day 3 minus 24h
    ("k4", 2, 2, T0 - timedelta(days=1), GOOD),      # its day closed before batch 2: dropped
    ("k5", None, 2, T0 + timedelta(days=2), GOOD),   # its day ends after the watermark: counted
    ("k6", 2, 3, None, GOOD),                        # no event time: dropped from time counts
]


def _stage(spark, folder, batches):
    os.makedirs(folder, exist_ok=True)
    for b in batches:
        rows = [r for r in ROWS if r[2] == b]
        df = spark.createDataFrame(rows, H.HARVEST_SCHEMA)
        path = os.path.join(folder, f"batch-{b}")
        df.coalesce(1).write.parquet(path + "-tmp")
        part = next(p for p in os.listdir(path + "-tmp") if p.endswith(".parquet"))
        os.replace(os.path.join(path + "-tmp", part), path + ".parquet")
        os.utime(path + ".parquet", (1_700_000_000 + b, 1_700_000_000 + b))


def _two_waves(spark, tmp_path, start):
    src = str(tmp_path / "in")
    _stage(spark, src, [0, 1])
    start(H.read_harvest_stream(spark, src)).awaitTermination()
    _stage(spark, src, [2, 3])
    start(H.read_harvest_stream(spark, src)).awaitTermination()


def test_dedupe_stream(spark, tmp_path):
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _two_waves(spark, tmp_path, lambda s: H.dedupe_stream(s, out, cp))
    got = sorted((r.record_key, r.batch_id) for r in spark.read.parquet(out).collect())
    assert got == [("k1", 0), ("k2", 0), ("k3", 1), ("k4", 2), ("k5", 2), ("k6", 3)]


def test_daily_counts_both_ways(spark, tmp_path):
    # Day of T0: k1 twice and the bad k2; k4's day closed before batch 2; k6 has no time.
    expect = {T0.date(): (3, 2), (T0 + timedelta(days=3)).date(): (1, 1), (T0 + timedelta(days=2)).date(): (1, 1)}
    out, state, cp = str(tmp_path / "o1"), str(tmp_path / "s1"), str(tmp_path / "c1")
    _two_waves(spark, tmp_path / "a", lambda s: H.daily_counts_by_batch_stream(s, out, state, cp))
    got = {r.day: (r.n_rows, r.n_mapped) for r in H.read_daily_partial_counts(spark, out).collect()}
    assert got == expect
    out2, cp2 = str(tmp_path / "o2"), str(tmp_path / "c2")
    # Spark records a watermark advanced by the last batch before a stop only in the no-data
    # micro-batch that follows, so those batches stay on for the restart to see it.
    _two_waves(spark, tmp_path / "b", lambda s: H.daily_counts_stream(s, out2, cp2))
    assert {r.day: (r.n_rows, r.n_mapped) for r in H.read_daily_counts(spark, out2).collect()} == expect


def test_triples_stream(spark, tmp_path):
    base = tmp_path / "t"
    triples, rejects, cp = str(base / "triples"), str(base / "rejects"), str(base / "cp")
    _two_waves(spark, tmp_path, lambda s: H.triples_stream(s, triples, rejects, cp))
    keys = sorted({r.record_key for r in H.read_batch_table(spark, triples).collect()})
    assert keys == ["k1", "k3", "k4", "k5", "k6"]
    assert H.read_batch_table(spark, triples).where("record_key = 'k1'").count() == 2 * 11  # 10 + 1 title
    assert [(r.record_key, r.error_code) for r in H.read_batch_table(spark, rejects).collect()] == [
        ("k2", "MALFORMED_JSON")]
