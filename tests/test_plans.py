"""Plan shape: one parse per record, no Python and no shuffle inside the mapping."""

from pyspark.sql import functions as F

from recordgraph.operators import graph as G
from recordgraph.operators import records as R
from recordgraph.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _parses(plan):
    """Parses of whole records. Lists with numbers beyond 64 bits or with fractions read their own key again; those do not count."""
    return plan.count("from_json(StructField(url_item,")


def _mapped(spark, folder):
    return G.map_records(R.decode_records(spark.read.parquet(f"{folder}/harvest_records.parquet")),
                         id_col="record_key")


def test_mapping_parses_once_without_python_or_shuffle(spark, small_dir):
    plan = _plan(_mapped(spark, small_dir).where(F.col("error_code").isNull()).select("record_key", "graph"))
    assert _parses(plan) == 1
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_filters_above_the_mapping_do_not_reparse(spark, small_dir):
    df = _mapped(spark, small_dir).where(F.col("graph").isNotNull() & (F.size("graph") > 12))
    plan = _plan(df.select("record_key", F.explode("graph")))
    assert _parses(plan) == 1


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = _mapped(spark, small_dir).select("record_key", "error_code")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_key:string,value:binary>" in plan


def test_reports_aggregate_partially_before_shuffling(spark, small_dir):
    plan = _plan(reports.predicate_histogram(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
