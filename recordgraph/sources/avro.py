"""Avro record envelopes: reading bodies, writing folders of parts, reading file schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from ..vocab import AVRO_FORMAT, ORIGINAL_RECORD_SCHEMA


def read_avro(spark: SparkSession, path: str, columns: tuple[str, ...] = ("body",)) -> DataFrame:
    """Records of an Avro file or folder; only ``columns`` (by default ``body``) are kept."""
    return spark.read.format(AVRO_FORMAT).load(path).select(*columns)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", avro_schema: str | None = None,
               compression: str | None = None) -> None:
    """Write a folder of Avro parts.

    By default an existing ``path`` is an error and is left unchanged;
    ``mode="overwrite"`` replaces it. With ``avro_schema`` (a JSON schema
    such as :data:`vocab.ORIGINAL_RECORD_SCHEMA`) the parts carry that record
    name, namespace and nullability: a null in a non-null field fails the
    write, and nullable fields the frame lacks are written as null.
    """
    writer = df.write.format(AVRO_FORMAT).mode(mode)
    if avro_schema is not None:
        writer = writer.option("avroSchema", avro_schema)
    if compression is not None:
        writer = writer.option("compression", compression)
    writer.save(path)


def write_original_records(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Bodies as uncompressed ``OriginalRecord`` Avro, the envelope the mapping jobs read."""
    write_avro(df.select("body"), path, mode=mode, avro_schema=ORIGINAL_RECORD_SCHEMA, compression="uncompressed")


def avro_file_schemas(spark: SparkSession, path: str) -> list[dict]:
    """Schema and codec of each Avro part under ``path``, from the file headers, on any file system Spark can read."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    out = []
    for status in root.getFileSystem(conf).listStatus(root):
        name = status.getPath().getName()
        if not status.isFile() or not name.endswith(".avro"):
            continue
        source = jvm.org.apache.avro.mapred.FsInput(status.getPath(), conf)
        reader = jvm.org.apache.avro.file.DataFileReader(source, jvm.org.apache.avro.generic.GenericDatumReader())
        try:
            out.append({"file": name, "schema": json.loads(reader.getSchema().toString()), "codec": reader.getMetaString("avro.codec") or "null"})
        finally:
            reader.close()
    return out


def copy_part(spark: SparkSession, folder: str, targets: list[str]) -> None:
    """Copy the single Avro part of ``folder`` into each target folder, for parts too small to deserve a job each."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    paths = jvm.org.apache.hadoop.fs.Path
    store = paths(folder).getFileSystem(conf)
    (part,) = [s.getPath() for s in store.listStatus(paths(folder)) if s.getPath().getName().endswith(".avro")]
    for target in targets:
        copy = paths(paths(target), part.getName())
        jvm.org.apache.hadoop.fs.FileUtil.copy(store, part, copy.getFileSystem(conf), copy, False, conf)
