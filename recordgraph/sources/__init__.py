"""Readers and writers: Parquet tables, Avro, SequenceFiles and folders of files."""
