"""Ready-made queries over the catalogue tables, each a function of (spark, tables_dir).

``tables_dir`` is a folder holding the Parquet tables ``harvest_records``,
``original_records``, ``record_files`` and ``collections``.
"""
