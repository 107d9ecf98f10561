"""WARC files written and read in many parts, against a reader that goes through each file from its start."""

import base64
import hashlib
import os
import re
from datetime import datetime, timezone

import pytest

from recordgraph.llm import web_archives

SCHEMA = "page_id long, url string, html string, record_type string, value string"
DATE = datetime(2026, 1, 2, tzinfo=timezone.utc)


def plain_records(folder):
    """(header fields, block) of every record, one after another."""
    for name in sorted(os.listdir(folder)):
        data = b"" if name.startswith((".", "_")) else open(os.path.join(folder, name), "rb").read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            yield fields, rest[:size]
            data = rest[size + 4:]


def read(spark, folder):
    rows = web_archives.read_records(spark, str(folder)).collect()
    return sorted((r["record_id"], r["record_type"], r["target_uri"], r["refers_to"], bytes(r["block"])) for r in rows)


def plain(folder):
    return sorted((f["WARC-Record-ID"], f["WARC-Type"], f.get("WARC-Target-URI"), f.get("WARC-Refers-To"), block) for f, block in plain_records(folder))


@pytest.fixture(params=["128m", "700"])
def part_size(spark, request):
    """Files read whole, or in parts smaller than many records."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for name in before:
        spark.conf.set(name, request.param)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def pages_with_records_inside():
    # Made-up pages that quote whole records, parts of records and the text that opens one.
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:999>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    rows = [(i, f"http://a.org/{i}", f"<p>page {i}</p>" * (i % 50)) for i in range(60)]
    rows += [(100, "http://b.org", quoted.format(5, "hello") * 40), (101, None, quoted.format(10**6, "x")), (102, "u", quoted.format(3, "x")),
             (103, "a\r\nWARC-Type: odd", "WARC/1." * 300), (104, "http://b.org/é", "é" * 999 + quoted.format("many", "")), (105, "u", None), (106, "u", ""),
             (107, "u", "\r\n\r\nWARC/1.0\r\n\r\n"), (None, "no id", "same"), (108, "u", "same"), (109, "u", "same"), (109, "u", "same"), (110, "u", quoted.format(5, "hello") * 40)]
    return rows


def test_reader_equals_a_pass_from_the_start(spark, tmp_path, part_size):
    pages = spark.createDataFrame([(*row, "clash", "clash") for row in pages_with_records_inside()], SCHEMA).coalesce(2)
    web_archives.write_pages(pages, f"{tmp_path}/warc", date=DATE)
    want = plain(f"{tmp_path}/warc")
    assert len(want) == len(pages_with_records_inside())
    assert read(spark, f"{tmp_path}/warc") == want


def test_cut_and_foreign_files(spark, tmp_path):
    """A file that ends inside a record, one that is no archive, and an empty one."""
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 6\r\n\r\n\xff\x00WARC\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(record % 1 + (record % 2)[:-7])
    (tmp_path / "other.txt").write_bytes(b"not an archive: " + record % 3)
    (tmp_path / "empty.warc").write_bytes(b"")
    assert read(spark, tmp_path) == [("<urn:x:1>", "resource", None, None, b"\xff\x00WARC"), ("<urn:x:2>", "resource", None, None, b"\xff\x00W")]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_repeated_payloads_are_stored_once(spark, tmp_path, least_bytes):
    rows = [row for row in pages_with_records_inside() if row[0] is not None]
    web_archives.write_pages(spark.createDataFrame([(*row, "", "") for row in rows], SCHEMA), f"{tmp_path}/warc", least_bytes=least_bytes)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html or "", i)
    for fields, block in plain_records(f"{tmp_path}/warc"):
        page = int(re.search(r"\d+", fields["WARC-Record-ID"])[0])
        html = next(html or "" for i, _, html in rows if i == page)
        again = first[html] != page and len(html.encode()) >= least_bytes
        assert fields["WARC-Type"] == ("revisit" if again else "response")
        assert fields.get("WARC-Refers-To") == (f"<urn:record:{first[html]}>" if again else None)
        assert block.partition(b"\r\n\r\n")[2] == (b"" if again else html.encode())


def test_query(spark, odd_dir):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{odd_dir}/pages.parquet").collect()}
    first = {}
    for page in sorted(pages):
        first.setdefault(pages[page], page)
    want = {(page, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(), *(("response", None) if first[html] == page else ("revisit", first[html])))
            for page, html in pages.items()}
    got = [tuple(r) for r in web_archives.archived_pages(spark, odd_dir).collect()]
    assert len(got) == len(want) and set(got) == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert web_archives.archived_pages(spark, str(tmp_path)).collect() == []
