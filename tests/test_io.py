"""Containers: Avro, SequenceFile and folders of files, written and read back."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql.utils import AnalysisException

from recordgraph.plans import jobs
from recordgraph.sources import avro as A
from recordgraph.sources import sequencefile as S
from recordgraph.vocab import DEFAULT_CODEC, ORIGINAL_RECORD_SCHEMA

# Made-up record bodies for the tests, one valid and one with a missing brace.
VALID = '{"url_item": "http://example.org/a", "title_ss": ["T"]}'
BROKEN = '{"url_item": "http://example.org/b"'


def test_avro_round_trip_and_existing_target(spark, tmp_path):
    df = spark.createDataFrame([Row(body=VALID), Row(body=VALID), Row(body="é \t\r\n")])
    path = str(tmp_path / "out")
    A.write_avro(df, path)
    assert sorted(r.body for r in A.read_avro(spark, path).collect()) == sorted([VALID, VALID, "é \t\r\n"])
    with pytest.raises(AnalysisException):
        A.write_avro(df, path)
    assert sorted(r.body for r in A.read_avro(spark, path).collect()) == sorted([VALID, VALID, "é \t\r\n"])
    A.write_avro(df.limit(1), path, mode="overwrite")
    assert A.read_avro(spark, path).count() == 1


def test_avro_schema_names_and_codec(spark, tmp_path):
    path = str(tmp_path / "orig")
    A.write_original_records(spark.createDataFrame([Row(body=VALID)]), path)
    (meta, *_rest) = A.avro_file_schemas(spark, path)
    assert meta["schema"]["name"] == "OriginalRecord" and meta["schema"]["namespace"] == "dpla"
    assert meta["codec"] == "null"
    with pytest.raises(Exception):
        A.write_avro(spark.createDataFrame([Row(body=None)], "body string"), str(tmp_path / "null"),
                     avro_schema=ORIGINAL_RECORD_SCHEMA)


def test_sequencefile_bytes_and_text(spark, tmp_path):
    rows = [("k1", bytearray(VALID.encode())), ("k1", bytearray(VALID.encode())), ("k2", bytearray(b"\xff"))]
    as_bytes = spark.createDataFrame(rows, "key string, value binary")
    S.write_sequencefile(as_bytes, str(tmp_path / "b"))
    got = sorted(tuple(r) for r in S.read_sequencefile(spark, str(tmp_path / "b")).collect())
    assert got == [("k1", VALID, None), ("k1", VALID, None), ("k2", None, "INVALID_UTF8")]
    as_text = spark.createDataFrame([("k1", VALID)], "key string, value string")
    S.write_sequencefile(as_text, str(tmp_path / "t"))
    assert [tuple(r) for r in S.read_sequencefile(spark, str(tmp_path / "t")).collect()] == [("k1", VALID, None)]
    part = next(p for p in sorted(os.listdir(tmp_path / "b")) if p.startswith("part-") and
                os.path.getsize(tmp_path / "b" / p) > 100)
    with open(tmp_path / "b" / part, "rb") as fh:
        head = fh.read(400)
    assert head.startswith(b"SEQ") and DEFAULT_CODEC.encode() in head


def _odd_folder(root):
    folder = root / "export-00001"
    (folder / "sub").mkdir(parents=True)
    files = {"rec.json": VALID.encode(), "empty.json": b"", "_u": b"{}", ".h": b"{}",
             "sp ace+1.json": VALID.encode(), "crlf.json": VALID.encode() + b"\r\n", "bad.json": b"\xff",
             "pct%20#x.json": BROKEN.encode()}
    for name, data in files.items():
        (folder / name).write_bytes(data)
    (folder / "sub" / "n").write_bytes(b"{}")
    return folder, files


def test_jobs_report_and_refuse_existing_target(spark, tmp_path):
    src, dst, report = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "report")
    A.write_original_records(spark.createDataFrame([Row(body=VALID), Row(body=BROKEN)]), src)
    first = jobs.map_avro(spark, src, dst, report_path=report)
    assert (first["status"], first["n_records"], first["n_mapped"], first["n_failed"]) == ("Done", 2, 1, 1)
    bodies = sorted(r.body for r in A.read_avro(spark, dst).collect())
    assert bodies[0].startswith("@prefix") and bodies[1].startswith("MALFORMED_JSON")
    second = jobs.map_avro(spark, src, dst, report_path=report)
    assert second["status"] == "Failed"
    assert [r.status for r in jobs.read_report(spark, report).orderBy("status").collect()] == ["Done", "Failed"]


def test_keys_keep_the_type_they_were_stored_in(spark, tmp_path):
    stored = {"binary": [bytearray(b"ab"), bytearray(b"\xff")], "int": [7, -8], "bigint": [2**40, 2**41], "double": [0.5, 2.0],
              "boolean": [True, False], "string": ["a", "é"]}
    for kind, keys in stored.items():
        spark.sparkContext.parallelize([(k, "{}") for k in keys]).saveAsSequenceFile(str(tmp_path / kind))
        got = S.read_sequencefile(spark, str(tmp_path / kind))
        assert dict(got.dtypes)["key"] == kind
        assert sorted(r.key for r in got.collect()) == sorted(keys)
        assert jobs.map_sequencefile(spark, str(tmp_path / kind), str(tmp_path / f"{kind}-out"))["n_failed"] == 2
        back = S.read_sequencefile_pairs(spark, str(tmp_path / f"{kind}-out"))
        assert sorted(r.key for r in back.collect()) == sorted(keys) and dict(back.dtypes)["key"] == kind


def test_avro_headers_of_any_length(spark, tmp_path):
    schema = ORIGINAL_RECORD_SCHEMA.replace('"namespace"', f'"doc": "{"long " * 50_000}", "namespace"')
    A.write_avro(spark.createDataFrame([Row(body=VALID)]), str(tmp_path / "orig"), avro_schema=schema)
    (meta, *_) = A.avro_file_schemas(spark, str(tmp_path / "orig"))
    assert meta["schema"]["name"] == "OriginalRecord" and len(meta["schema"]["doc"]) == 250_000 and meta["codec"] == "snappy"


def _folders(root, sizes):
    for name, texts in sizes.items():
        (root / name).mkdir(parents=True)
        for i, text in enumerate(texts):
            (root / name / f"{i}.json").write_bytes(text)
    return [str(root / name) for name in sizes]


@pytest.mark.parametrize("num_files", [1, 3])
def test_packing_into_a_number_of_files(spark, tmp_path, num_files):
    sizes = {"many": 50, "2026": 3, "two": 2, "a b%=+": 0, "none": 0}
    folders = _folders(tmp_path / "in", {name: [f"{name} {i % 7}\r\n ".encode() for i in range(n)] for name, n in sizes.items()})
    jobs.pack_directory(spark, folders, str(tmp_path / "pack"), num_files=num_files)
    got = sorted(tuple(r) for r in jobs.packed_folders(spark, str(tmp_path / "pack")).collect())
    assert got == sorted((name, max(1, min(n, num_files)), n) for name, n in sizes.items())
    bodies = sorted(tuple(r) for r in jobs.read_packed(spark, str(tmp_path / "pack")).collect())
    assert bodies == sorted((name, f"{name} {i % 7}\r\n ") for name, n in sizes.items() for i in range(n))
    for folder in os.listdir(tmp_path / "pack"):
        if folder.startswith("folder="):
            assert {m["schema"]["name"] for m in A.avro_file_schemas(spark, f"{(tmp_path / 'pack')}/{folder}")} == {"OriginalRecord"}
