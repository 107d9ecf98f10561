"""Map JSON catalogue records to RDF graphs with Spark, at any scale.

Records come from Avro files, Hadoop SequenceFiles, folders of small files
or Parquet tables. Each is parsed strictly, validated, and mapped by a
declarative rule set into a graph of triples, which can be queried as a
table or written as one Turtle document per record. A bad record gets an
error code instead of failing the job.
"""

__version__ = "0.1.0"
