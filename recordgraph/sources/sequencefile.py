"""Hadoop SequenceFiles of keyed record bodies.

SequenceFiles have no DataFrame source, so the pairs cross once through an
RDD and become a DataFrame with an explicit schema right away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.records import decode_records
from ..session import ship_code
from ..vocab import DEFAULT_CODEC

# Column types for the key classes that Hadoop stores; keys of other classes become text.
KEY_TYPES = {
    "Text": T.StringType(), "BytesWritable": T.BinaryType(), "BooleanWritable": T.BooleanType(), "IntWritable": T.IntegerType(),
    "LongWritable": T.LongType(), "FloatWritable": T.FloatType(), "DoubleWritable": T.DoubleType(),
}


def _as_bytes(value):
    """Byte values arrive as ``bytearray``, text values as ``str``; both become bytes."""
    if value is None:
        return None
    if isinstance(value, str):
        return value.encode("utf-8")
    return bytes(value)


def key_type(spark: SparkSession, path: str) -> T.DataType:
    """The column type of a SequenceFile's keys, from the header of its first part."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    for found in fs.globStatus(root) or []:
        for status in [found] if found.isFile() else fs.listStatus(found.getPath()):
            if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
                reader = jvm.org.apache.hadoop.io.SequenceFile.Reader(fs, status.getPath(), conf)
                try:
                    return KEY_TYPES.get(reader.getKeyClassName().rpartition(".")[2], T.StringType())
                finally:
                    reader.close()
    return T.StringType()


def read_sequencefile_pairs(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value BINARY)`` pairs of a SequenceFile, keys in the type they are stored in, byte or text values alike."""
    ship_code(spark)
    kind = key_type(spark, path)
    as_key = {T.StringType(): lambda key: None if key is None else str(key), T.BinaryType(): _as_bytes}.get(kind, lambda key: key)
    rdd = spark.sparkContext.sequenceFile(path).map(lambda pair: (as_key(pair[0]), _as_bytes(pair[1])))
    return spark.createDataFrame(rdd, T.StructType([T.StructField("key", kind), T.StructField("value", T.BinaryType())]))


def read_sequencefile(spark: SparkSession, path: str) -> DataFrame:
    """``key``, ``body`` (the value as strict UTF-8, null when invalid) and ``error_code``."""
    return decode_records(read_sequencefile_pairs(spark, path)).select("key", "body", "error_code")


def write_sequencefile(df: DataFrame, path: str, key_col: str = "key", value_col: str = "value",
                       codec: str | None = DEFAULT_CODEC) -> None:
    """Write (key, value) pairs; text values become ``Text``, byte values ``BytesWritable``.

    Compressed with ``codec``, by default Hadoop's ``DefaultCodec``. The first rows are computed twice, as Hadoop's
    writer asks for their types first.
    """
    ship_code(df.sparkSession)
    pairs = df.select(key_col, value_col).rdd.map(
        lambda r: (r[0], bytearray(r[1]) if isinstance(r[1], (bytes, bytearray)) else r[1]))
    pairs.saveAsSequenceFile(path, codec)
