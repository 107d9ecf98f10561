"""Web pages in WARC files: writing them with repeated payloads stored once, and reading files of any origin in parallel.

A WARC file says only at its start where a record begins; every further record begins where the one before ends. The text
that opens a record may also stand inside a page, so finding it proves nothing. Tasks that read different parts of a file
therefore list every place where a record could begin, with the place where it would end. What can be reached from the file's
start over these places is a record, anything else is content.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .scratch import Scratch

MAGIC, END = "WARC/1.", "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Columns of a record that is read, and the header fields they hold.
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "date": "WARC-Date", "target_uri": "WARC-Target-URI",
          "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "content_type": "Content-Type"}
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of some bytes in base32, as WARC headers give it."""
    # Five hexadecimal digits are four of base32.
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS)


def field(head: Column, name: str) -> Column:
    """The value of a header field, null where there is none."""
    return F.nullif(F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _record_name(value: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.url_encode(value.cast("string")), F.lit(">"))


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines without the last line end; fields that are null are left out."""
    return F.concat_ws("\r\n", *[F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value)) for name, value in fields])


def write_pages(pages: DataFrame, path: str, least_bytes: int = 0, date: datetime | None = None, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> None:
    """Write each page as a record of an HTTP response, in a new folder of WARC files.

    Of pages with equal payloads of ``least_bytes`` or more, only that with the smallest id holds the payload; the others are
    revisits that refer to it. Null html is an empty payload, a null url gives no target, and a page without an id is always
    a full response. Rows with equal id and payload are equal records.
    """
    scratch = Scratch(pages.sparkSession, "web-archives")
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"[\r\n]+", "%0A").alias("url"), html.alias("html"),
                        base32_sha1(html).alias("digest"), F.octet_length(html).alias("size"))
    # Only ids and digests are compared, so the pages move at most once, and not at all when few are revisits.
    digests = scratch.keep(rows.where(F.col("size") >= least_bytes).select("id", "digest", "size"), "digests")
    shared = digests.groupBy("digest", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    shared = scratch.keep(shared.select("digest", "size", "first"), "shared")
    revisits = scratch.keep(digests.join(shared, ["digest", "size"]).where("id > first").select("id", "digest", "first").distinct(), "revisits")
    rows = rows.join(revisits, ["id", "digest"], "left")

    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", F.col("size").cast("string"))), F.lit(END))
    written = f"{(date or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    head = _lines(
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", _record_name(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        ("WARC-Date", written), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(again, _record_name(F.col("first")))), ("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", (F.octet_length(http) + F.when(again, 0).otherwise(F.col("size"))).cast("string")))
    record = F.concat(F.lit(MAGIC + "1\r\n"), head, F.lit(END), http, F.when(again, "").otherwise(F.col("html")))
    rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def _places(parts: DataFrame) -> DataFrame:
    """Where in its file each part begins (``at``), and where a record that began there would end (``next``)."""
    length = field(F.col("head"), "Content-Length").try_cast("long") + F.octet_length("head") + len(MAGIC) + 2 * len(END)
    sizes = parts.select("file", "split", "row", (F.octet_length("value") + len(MAGIC)).cast("long").alias("size"), length.alias("length"))
    # One short row for each part of a file is sorted here, never the content.
    before = Window.partitionBy("file").orderBy("split", "row").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum("size").over(before), F.lit(0)) - len(MAGIC)
    return sizes.withColumn("at", at).select("file", "split", "row", "at", F.try_add("at", "length").alias("next"))


def _reached(places: DataFrame, scratch: Scratch) -> DataFrame:
    """The places that a chain of records from the file's start reaches: (file, at).

    Places that each end where the next begins form a run, which a chain leaves only at its end. A sound file is a single run.
    Chains between runs are followed by pointer jumping: each step doubles the length of all jumps.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    broken = ~F.lag("next").over(in_file).eqNullSafe(F.col("at"))
    runs = scratch.keep(places.withColumn("broken", broken.cast("int")).select("file", "at", "next", F.sum("broken").over(in_file).alias("run")), "runs")
    ends = runs.groupBy("file", "run").agg(F.max_by("next", "at").alias("at"))
    jumps = scratch.keep(ends.join(runs.select("file", "at", F.col("run").alias("to")), ["file", "at"]).select("file", "run", "to", "at"), "jumps-0")
    reached = scratch.keep(runs.where("at = 0").select("file", "run", F.col("at").alias("since")), "reached-0")
    found, step = -1, 0
    while not jumps.isEmpty() and (now := reached.count()) > found:
        found, step = now, step + 1
        further = reached.join(jumps, ["file", "run"]).select("file", F.col("to").alias("run"), F.col("at").alias("since"))
        longer = jumps.select("file", "run", F.col("to").alias("via")).join(
            jumps.select("file", F.col("run").alias("via"), "to", "at"), ["file", "via"]).select("file", "run", "to", "at")
        reached = scratch.keep(reached.union(further).distinct(), f"reached-{step}")
        jumps = scratch.keep(longer, f"jumps-{step}")
    return runs.join(reached, ["file", "run"]).where("at >= since").select("file", "at")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of WARC files: a column for each of ``FIELDS``, null where a record lacks it, and ``block``, its bytes.

    A record that the end of its file cuts off has the bytes that are there. Bytes that no chain of records from the start of
    their file reaches are in no record.
    """
    scratch = Scratch(spark, "web-archives")
    lines = spark.read.option("lineSep", MAGIC).text(path)
    head = F.substring_index("value", END, 1)
    # Stored once, since the parts of a file may be cut otherwise when it is read again on a cluster of another size.
    parts = scratch.keep(lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                                      F.monotonically_increasing_id().alias("row"), "value"), "parts")
    places = scratch.keep(_places(parts.withColumn("head", head)), "places")
    begins = _reached(places, scratch).withColumn("begins", F.col("at"))
    in_file = Window.partitionBy("file").orderBy("at")
    owned = places.join(begins, ["file", "at"], "left").withColumn("record", F.last("begins", ignorenulls=True).over(in_file))
    alone = F.col("begins").isNotNull() & ~F.lead("record").over(in_file).eqNullSafe(F.col("record"))
    torn = scratch.keep(owned.withColumn("alone", alone).where("NOT alone").select("file", "split", "row", "at", "record"), "torn")

    key = ["file", "split", "row"]
    whole = parts.join(torn, key, "left_anti").select("value")
    pieces = parts.join(torn.where("record IS NOT NULL"), key).groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("pieces"))
    mended = pieces.select(F.array_join("pieces.value", MAGIC).alias("value"))
    size = field(head, "Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(END) + 1, size)
    return whole.union(mended).select(*[field(head, name).alias(column) for column, name in FIELDS.items()], block.alias("block"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC files and read back: the size and digest of each payload, and the page that holds it."""
    path = f"{Scratch(spark, 'page-archive').folder}/warc"
    write_pages(read_table(spark, tables_dir, "pages"), path)
    http = F.substring_index(F.col("block").cast("string"), END, 1)
    payload = F.substring(F.col("block"), F.octet_length(http) + len(END) + 1, F.octet_length("block"))
    full = F.col("record_type") == "response"

    def page(name: str) -> Column:
        return F.url_decode(F.regexp_extract(name, "^<urn:record:(.*)>$", 1)).try_cast("long")

    return read_records(spark, path).select(
        page("record_id").alias("page_id"), F.when(full, F.octet_length(payload)).otherwise(field(http, "Content-Length").cast("int")).cast("long").alias("payload_bytes"),
        F.when(full, base32_sha1(payload)).otherwise(F.replace("payload_digest", F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
