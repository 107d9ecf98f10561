"""Reading test tables without Spark."""

import os

import pyarrow.parquet as pq


def table_rows(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
