"""End-to-end mapping jobs: read a container, map every record, write a container.

Every job takes paths, never fails on a bad record, and can append one
audit row per run to a report table. Counts are gathered while the output
is written (``Observation``), or by one grouped aggregation for per-folder
reports, so no job reads its input twice just to count it.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import terms as T
from ..operators import errors as E
from ..operators import graph as G
from ..operators.layout import DEFAULT_PARTITIONS, rebalance
from ..operators.repair import prepare_repaired
from ..operators.turtle import turtle_document
from ..session import new_scratch_path
from ..sources import avro as A
from ..sources import directory as D
from ..sources import sequencefile as S
from ..vocab import ORIGINAL_RECORD_SCHEMA

REPORT_SCHEMA = ("job STRING, folder STRING, status STRING, n_records BIGINT, n_mapped BIGINT, "
                 "n_failed BIGINT, detail STRING")
REPORT_COLUMNS = ("job", "folder", "status", "n_records", "n_mapped", "n_failed", "detail")


def append_report(spark: SparkSession, report_path: str | None, rows) -> None:
    """Append run rows (dicts, or a DataFrame with the report columns) to the report table."""
    if report_path is None:
        return
    df = rows if isinstance(rows, DataFrame) else spark.createDataFrame(
        [tuple(r.get(c) for c in REPORT_COLUMNS) for r in rows], REPORT_SCHEMA)
    df.select(*REPORT_COLUMNS).write.mode("append").json(report_path)


def read_report(spark: SparkSession, report_path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(report_path)


def _failure(job: str, error: BaseException, folder: str | None = None) -> dict:
    detail = "".join(traceback.format_exception(type(error), error, error.__traceback__, limit=3)).strip()
    return {"job": job, "folder": folder, "status": "Failed", "detail": detail}


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    ok = F.col("error_code").isNull()
    return df.observe(obs, F.count(F.lit(1)).alias("n_records"), F.count_if(ok).alias("n_mapped"),
                      F.count_if(~ok).alias("n_failed")), obs


def _done(job: str, obs: Observation, detail: str = "") -> dict:
    got = obs.get
    return {"job": job, "folder": None, "status": "Done", "n_records": got["n_records"],
            "n_mapped": got["n_mapped"], "n_failed": got["n_failed"], "detail": detail}


def map_avro(spark: SparkSession, src: str, dst: str, partitions: int = DEFAULT_PARTITIONS,
             report_path: str | None = None) -> dict:
    """Avro JSON bodies to a new Avro folder of Turtle bodies, error messages inline.

    Records are spread over ``partitions`` partitions before mapping, since
    one Avro file may otherwise be one task. An existing ``dst`` fails the
    run; failed records never do.
    """
    try:
        mapped = G.map_records(rebalance(A.read_avro(spark, src), partitions), body_col="body")
        mapped, obs = _counted(mapped, "job_avro")
        out = E.inline_errors(mapped.drop("body"), mode="message", key_col=None, out_col="body")
        A.write_avro(out, dst)
        row = _done("job_avro", obs)
    except Exception as error:  # the run's outcome is reported, not raised
        row = _failure("job_avro", error)
    append_report(spark, report_path, [row])
    return row


def map_sequencefile(spark: SparkSession, src: str, dst: str, report_path: str | None = None) -> dict:
    """Keyed JSON values to keyed Turtle in a compressed SequenceFile, error codes inline."""
    try:
        mapped = G.map_records(S.read_sequencefile(spark, src), body_col="body", id_col="key")
        mapped, obs = _counted(mapped, "job_sequencefile")
        # Mapped and counted in one pass into a table: the SequenceFile writer goes over its first rows more than once.
        table = new_scratch_path(spark, "mapped-pairs")
        mapped.select("key", F.coalesce(F.col("error_code"), turtle_document(F.col("graph"))).alias("value")).write.parquet(table)
        S.write_sequencefile(spark.read.parquet(table), dst)
        row = _done("job_sequencefile", obs)
    except Exception as error:  # the run's outcome is reported, not raised
        row = _failure("job_sequencefile", error)
    append_report(spark, report_path, [row])
    return row


def _folder_report(spark: SparkSession, job: str, folders: list[str], run: Callable[[DataFrame], DataFrame], report_path: str | None) -> DataFrame:
    """Run a job over folders and report one row for each, also for a folder without files, and when the job fails.

    ``run`` takes the folders' names (column ``folder``) and returns their rows, those without counts as zero.
    """
    names = sorted({folder.rstrip("/").rpartition("/")[2] for folder in folders})
    try:
        found = run(spark.createDataFrame([(name,) for name in names], "folder string"))
        counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_records", "n_mapped", "n_failed")]
        # One row per folder the caller listed, so the report is small enough to keep.
        rows = [row.asDict() for row in found.select(F.lit(job).alias("job"), "folder", "status", *counts, "detail").collect()]
    except Exception as error:  # the run's outcome is reported, not raised
        rows = [_failure(job, error, name) for name in names]
    report = spark.createDataFrame([tuple(r.get(c) for c in REPORT_COLUMNS) for r in rows], REPORT_SCHEMA)
    append_report(spark, report_path, report)
    return report


def map_directory(spark: SparkSession, folders: list[str], dst: str, include_all: bool = False,
                  report_path: str | None = None, failures_path: str | None = None) -> DataFrame:
    """JSON files of each folder to same-named Turtle files in ``dst/<folder>``, failures skipped.

    Returns the per-folder report (files read, mapped, failed); it is also
    appended to ``report_path`` when given. ``failures_path`` gets a new table
    with each file that did not map and the reason. Files are read and mapped
    once, into a table that feeds the counts, the failures and the output.
    """
    def run(names: DataFrame) -> DataFrame:
        mapped = G.map_records(D.read_directory(spark, folders, include_all), body_col="body", id_col="key")
        table = new_scratch_path(spark, "mapped-files")
        mapped.select("folder", "key", "error_code", "error_field", turtle_document(F.col("graph")).alias("turtle")).write.parquet(table)
        files, ok = spark.read.parquet(table), F.col("error_code").isNull()
        if failures_path:
            files.where(~ok).select("folder", F.col("key").alias("file_name"), "error_code", "error_field").write.mode("errorifexists").parquet(failures_path)
        D.write_files(files.where(ok), dst, body_col="turtle")
        counts = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(ok).alias("n_mapped"), F.count_if(~ok).alias("n_failed"))
        return names.join(counts, "folder", "left").select("*", F.lit("Done").alias("status"), F.lit("").alias("detail"))

    return _folder_report(spark, "job_directory", folders, run, report_path)


def pack_directory(spark: SparkSession, folders: list[str], dst: str, include_all: bool = False,
                   report_path: str | None = None, num_files: int = 1) -> DataFrame:
    """Pack each folder's files, unparsed, into ``num_files`` ``OriginalRecord`` Avro files under ``dst/folder=<name>``.

    A folder with fewer files than that gets one Avro file for each, and one
    without any gets a valid Avro file without records. A folder holding any
    file that is not valid UTF-8 fails as a whole: nothing of it is written and
    its report says Failed. Returns the per-folder report.
    """
    def run(names: DataFrame) -> DataFrame:
        table = new_scratch_path(spark, "read-files")
        D.read_directory(spark, folders, include_all).write.parquet(table)
        files = spark.read.parquet(table)
        counts = files.groupBy("folder").agg(F.count(F.lit(1)).alias("n_records"), F.count("error_code").alias("n_bad"))
        found = names.join(counts, "folder", "left")
        bad = F.coalesce(F.col("n_bad"), F.lit(0)) > 0
        _write_packed(files, found.where(~bad).select("folder", F.coalesce("n_records", F.lit(0)).alias("n_records")), dst, num_files)
        fault = F.concat(F.col("n_bad").cast("string"), F.lit(" file(s) are not valid UTF-8"))
        return found.select("folder", F.when(bad, "Failed").otherwise("Done").alias("status"), "n_records",
                            F.when(~bad, F.col("n_records")).alias("n_mapped"), F.col("n_bad").alias("n_failed"), F.when(bad, fault).otherwise("").alias("detail"))

    return _folder_report(spark, "job_pack", folders, run, report_path)


def _write_packed(files: DataFrame, folders: DataFrame, dst: str, num_files: int) -> None:
    """Write the bodies of the listed folders, each in ``num_files`` parts, a task for each part."""
    spark = files.sparkSession
    listed = [(row["folder"], number, row["n_records"]) for number, row in enumerate(folders.orderBy("folder").collect())]
    places = spark.createDataFrame(listed, "folder string, number int, n_records bigint")
    # Names alone are numbered, so contents move once.
    turn = (F.row_number().over(Window.partitionBy("folder").orderBy("key")) - 1) % num_files
    parts = files.select("folder", "key").withColumn("turn", turn).join(places, "folder").select(
        "folder", "key", (F.col("number") * num_files + F.col("turn")).cast("int").alias("part"))
    packed = files.join(parts, ["folder", "key"]).repartitionById(max(1, len(listed) * num_files), F.col("part")).select("folder", "body")
    (packed.write.format(A.AVRO_FORMAT).mode("errorifexists").partitionBy("folder").option("maxRecordsPerFile", 0)
     .option("avroSchema", ORIGINAL_RECORD_SCHEMA).option("compression", "uncompressed").save(dst))
    empty = [name for name, _, n in listed if not n]
    if empty:
        model = new_scratch_path(spark, "empty-avro")
        A.write_original_records(spark.createDataFrame([], "body string").coalesce(1), model)
        A.copy_part(spark, model, [f"{dst.rstrip('/')}/{D.partition_folder('folder', name)}" for name in empty])


def packed_folders(spark: SparkSession, dst: str) -> DataFrame:
    """``folder``, ``n_files`` and ``n_records`` of everything :func:`pack_directory` wrote, from the files themselves."""
    parts = D.partition_files(spark, dst, "folder", "*.avro").groupBy("folder").agg(F.count(F.lit(1)).alias("n_files"))
    records = read_packed(spark, dst).groupBy("folder").agg(F.count(F.lit(1)).alias("n_records"))
    return parts.join(records, "folder", "left").select("folder", "n_files", F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"))


def read_packed(spark: SparkSession, dst: str) -> DataFrame:
    """``folder`` and ``body`` of every packed file."""
    return spark.read.format(A.AVRO_FORMAT).schema("body string, folder string").load(dst).select("folder", "body")


def write_triples_table(mapped: DataFrame, triples_path: str, rejects_path: str,
                        keep: tuple[str, ...] = ("record_key", "collection_id", "harvested_at"),
                        reject_columns: tuple[str, ...] = ("record_key", "collection_id", "batch_id",
                                                           "harvested_at", "value", "error_code", "error_field"),
                        ) -> dict:
    """Write the triples of mapped rows and the failed rows with their codes; return the counts.

    The mapped rows are persisted so that both tables come from one mapping pass.
    """
    mapped, obs = _counted(mapped, "triples_table_job")
    mapped = mapped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        G.to_triples(mapped, keep=keep).write.mode("errorifexists").parquet(triples_path)
        mapped.where(F.col("error_code").isNotNull()).select(*reject_columns).write.mode(
            "errorifexists").parquet(rejects_path)
    finally:
        mapped.unpersist()
    got = obs.get
    return {"n_read": got["n_records"], "n_mapped": got["n_mapped"], "n_rejected": got["n_failed"]}


def repair_rejects(rejects: DataFrame, path: str, id_col: str = "record_key", value_col: str = "value") -> DataFrame:
    """Repair failed records, map them again, and write what came of it under ``path``.

    ``records`` has every row as it was, with ``remaining_code``, the first check that it still fails, and its graph;
    ``triples`` has the graphs of those that map now, and ``quarantine`` the others, bytes unchanged. ``rejects`` needs an
    ``error_code``. Returns ``records``.
    """
    spark = rejects.sparkSession
    prepared = prepare_repaired(rejects.withColumnRenamed("error_code", "_first_code"), value_col)
    # Two records that become equal by repair keep their own nodes.
    identity = T.record_hash(F.col(id_col).cast("string"), F.md5(F.col(value_col)))
    mapped = G.map_prepared(prepared, identity)
    others = [c for c in rejects.columns if c != "error_code"]
    (mapped.select(*others, F.col("_first_code").alias("error_code"), F.col("error_code").alias("remaining_code"), "graph")
     .write.mode("errorifexists").parquet(f"{path}/records"))
    records = spark.read.parquet(f"{path}/records")
    G.to_triples(records, keep=(id_col,)).write.parquet(f"{path}/triples")
    records.where(F.col("remaining_code").isNotNull()).drop("graph").write.parquet(f"{path}/quarantine")
    return records


def write_partitioned_turtle(mapped: DataFrame, path: str, partition_col: str = "collection_id") -> None:
    """Turtle of every mapped row with its key, in a folder partitioned by ``partition_col``.

    Rows are rebalanced by the partition column first, so each collection
    lands in few files while an oversized one is still split across tasks.
    """
    out = mapped.where(F.col("error_code").isNull()).select(
        partition_col, "record_key", turtle_document(F.col("graph")).alias("turtle"))
    # Rebalance by the partition column: rows of one collection meet in few
    # files, and adaptive execution splits a collection too large for one task.
    out.hint("rebalance", partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)
