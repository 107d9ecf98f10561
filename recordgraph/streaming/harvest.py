"""Streaming jobs over the harvest feed as it arrives, batch by batch.

Every job keeps a checkpoint, so a stopped query restarts where it left
off. Sinks are exactly-once: file sinks commit through their metadata log,
and ``foreachBatch`` sinks overwrite the folder of their micro-batch id,
so a replayed micro-batch rewrites the same files.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import errors as E
from ..operators import graph as G
from ..operators import records as R
from ..sources.avro import read_avro
from ..vocab import AVRO_FORMAT

HARVEST_SCHEMA = ("record_key STRING, collection_id BIGINT, batch_id BIGINT, harvested_at TIMESTAMP, "
                  "value BINARY")
HARVEST_COLUMNS = ("record_key", "collection_id", "batch_id", "harvested_at", "value")
WATERMARK_DELAY = "24 hours"
SECONDS_PER_DAY = 86_400


def utc_day(ts):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_day_end(ts):
    """The instant the UTC day of a timestamp ends (the next UTC midnight)."""
    return F.timestamp_seconds((F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY)


def read_harvest_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Harvest rows from Parquet files arriving in ``folder``, oldest file first.

    With one file per harvest batch and ``files_per_trigger=1``, each trigger
    takes exactly one batch, in arrival order.
    """
    return (spark.readStream.schema(HARVEST_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder).select(*HARVEST_COLUMNS))


def _run(writer, checkpoint: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path) if path else writer.start()


def dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct harvest row once; exact repeats (all five columns) are dropped.

    Rows are compared by key columns and a SHA-256 of the value, so the
    deduplication state holds 32 bytes per value instead of the body.
    """
    keyed = stream.withColumn("_value_sha", F.sha2("value", 256))
    unique = keyed.dropDuplicates(["record_key", "collection_id", "batch_id", "harvested_at", "_value_sha"])
    writer = unique.drop("_value_sha").writeStream.format("parquet").outputMode("append")
    return _run(writer, checkpoint, available_now, out_path)


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def hourly_counts_stream(stream: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Rows and failed rows per (collection, event hour); late rows still count in their hour.

    No row is ever dropped for lateness, so the state keeps every
    (collection, hour) group: its size is bounded by collections times
    hours, not by rows. Each trigger rewrites the full, small result.
    """
    checked = R.validate_records(R.field_views(R.parse_records(R.decode_records(stream))))
    counts = (checked.where(F.col("harvested_at").isNotNull())
              .groupBy("collection_id", F.window("harvested_at", "1 hour").start.alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("error_code").isNotNull()).alias("n_failed")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(_overwrite_to(out_path))
    return _run(writer, checkpoint, available_now)


def _batch_folders(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/micro_batch={batch_id}")
    return write


def daily_counts_stream(stream: DataFrame, out_path: str, checkpoint: str, delay: str = WATERMARK_DELAY,
                        available_now: bool = True) -> StreamingQuery:
    """Rows and mapped rows per event day; rows of days closed by the watermark are dropped.

    The watermark trails the latest event time seen in earlier triggers by
    ``delay``; a day closes once the watermark passes its end, and its
    state is then released. Each trigger writes the days it changed to its
    own folder; :func:`read_daily_counts` keeps each day's latest counts.
    Keep ``spark.sql.streaming.noDataMicroBatches.enabled`` on: the
    watermark advanced by the last batch before a stop is recorded only by
    the no-data micro-batch that follows it.
    """
    checked = R.validate_records(R.field_views(R.parse_records(R.decode_records(
        stream.where(F.col("harvested_at").isNotNull()).withWatermark("harvested_at", delay)))))
    counts = (checked.groupBy(F.window("harvested_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("error_code").isNull()).alias("n_mapped")))
    out = counts.select(utc_day(F.col("w.start")).alias("day"), "n_rows", "n_mapped")
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_folders(out_path))
    return _run(writer, checkpoint, available_now)


def read_daily_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The final count of each day: its row from the latest micro-batch that updated it."""
    updates = spark.read.parquet(out_path)
    latest = F.max_by(F.struct("n_rows", "n_mapped"), "micro_batch")
    return updates.groupBy("day").agg(latest.alias("c")).select(
        "day", F.col("c.n_rows").cast("bigint").alias("n_rows"), F.col("c.n_mapped").cast("bigint").alias("n_mapped"))


def _triples_and_rejects(triples_path: str, rejects_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        mapped = G.map_records(R.decode_records(batch), id_col="record_key").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            G.to_triples(mapped, keep=("record_key", "collection_id", "harvested_at")).write.mode("overwrite") \
                .parquet(f"{triples_path.rstrip('/')}/micro_batch={batch_id}")
            mapped.where(F.col("error_code").isNotNull()).select(*HARVEST_COLUMNS, "error_code").write \
                .mode("overwrite").parquet(f"{rejects_path.rstrip('/')}/micro_batch={batch_id}")
        finally:
            mapped.unpersist()
    return write


def triples_stream(stream: DataFrame, triples_path: str, rejects_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Map each arriving row; append triples of mapped rows and failed rows with their codes.

    One mapping pass per micro-batch feeds both tables.
    """
    writer = stream.writeStream.foreachBatch(_triples_and_rejects(triples_path, rejects_path))
    return _run(writer, checkpoint, available_now)


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per micro-batch, without the micro-batch column."""
    return spark.read.parquet(path).drop("micro_batch")


def avro_mapping_stream(spark: SparkSession, src: str, out_path: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Map Avro record files as they arrive; append Turtle bodies or error messages as Avro."""
    reader = spark.readStream.format(AVRO_FORMAT).schema("body STRING")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    mapped = G.map_records(reader.load(src), body_col="body")
    out = E.inline_errors(mapped.drop("body"), mode="message", key_col=None, out_col="body")
    writer = out.writeStream.format(AVRO_FORMAT).outputMode("append")
    return _run(writer, checkpoint, available_now, out_path)


def read_avro_output(spark: SparkSession, out_path: str) -> DataFrame:
    return read_avro(spark, out_path)


def _latest_state(spark: SparkSession, state_path: str, before: int):
    """The running maximum event time stored by the latest micro-batch before ``before``, or None."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(state_path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(fs_path):
        return None
    ids = []
    for status in fs.listStatus(fs_path):
        name = status.getPath().getName()
        if name.startswith("micro_batch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            mb = int(name.split("=", 1)[1])
            if mb < before:
                ids.append(mb)
    if not ids:
        return None
    row = spark.read.parquet(f"{state_path.rstrip('/')}/micro_batch={max(ids)}").first()
    return row["latest"] if row else None


def _daily_counts_by_batch(out_path: str, state_path: str, delay_hours: int):
    def write(batch: DataFrame, micro_batch: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            carried = _latest_state(spark, state_path, micro_batch)
            # One row per harvest batch in this trigger: its latest event time.
            per_batch = sorted((r["batch_id"], r["latest"]) for r in batch.groupBy("batch_id").agg(
                F.max("harvested_at").alias("latest")).collect())
            marks, running = [], carried
            for batch_id, latest in per_batch:
                marks.append((batch_id, running))
                if latest is not None and (running is None or latest > running):
                    running = latest
            mark_df = spark.createDataFrame(marks, "batch_id BIGINT, latest_before TIMESTAMP")
            rows = batch.where(F.col("harvested_at").isNotNull()).join(F.broadcast(mark_df), "batch_id")
            day_end = utc_day_end(F.col("harvested_at"))
            watermark = F.col("latest_before") - F.expr(f"INTERVAL {delay_hours} HOURS")
            kept = rows.where(F.col("latest_before").isNull() | (day_end > watermark))
            checked = R.validate_records(R.field_views(R.parse_records(R.decode_records(kept))))
            counts = checked.groupBy(utc_day(F.col("harvested_at")).alias("day")).agg(
                F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("error_code").isNull()).alias("n_mapped"))
            counts.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/micro_batch={micro_batch}")
            spark.createDataFrame([(running,)], "latest TIMESTAMP").write.mode("overwrite").parquet(
                f"{state_path.rstrip('/')}/micro_batch={micro_batch}")
        finally:
            batch.unpersist()
    return write


def daily_counts_by_batch_stream(stream: DataFrame, out_path: str, state_path: str, checkpoint: str,
                                 delay_hours: int = 24, available_now: bool = True) -> StreamingQuery:
    """Daily counts with the watermark rule applied per harvest batch, any number of batches per trigger.

    The watermark before harvest batch ``b`` is the latest event time of all
    earlier batches minus ``delay_hours``; a row is dropped when its day has
    ended by then. The running maximum is carried between triggers in a
    one-row table per micro-batch, so a replayed micro-batch reads the same
    state and rewrites the same output. :func:`read_daily_partial_counts`
    sums the per-trigger counts.
    """
    writer = stream.writeStream.foreachBatch(_daily_counts_by_batch(out_path, state_path, delay_hours))
    return _run(writer, checkpoint, available_now)


def read_daily_partial_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Each day's counts, summed over the micro-batches that counted rows for it."""
    parts = spark.read.parquet(out_path)
    return parts.groupBy("day").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                    F.sum("n_mapped").cast("bigint").alias("n_mapped"))
