"""Helpers for building test DataFrames, overriding Spark config and inspecting query plans."""

import datetime
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtide.operators.features import build_features
from playtide.operators.loading import load_tables
from playtide.schemas import RAW_RECORD_SCHEMA
from tests.support.awkward import label

AS_OF = datetime.date(2025, 8, 15)


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_monthly_records(spark, games):
    """Build raw monthly records from ``{name: averages}``, starting January 2012, newest first."""
    rows = [
        (appid, name, label(index), value, index)
        for appid, (name, values) in enumerate(games.items(), 1)
        for index, value in enumerate(values)
    ]
    return create_df(spark, RAW_RECORD_SCHEMA, rows[::-1])


def make_monthly_features(spark, games):
    return build_features(*load_tables(make_monthly_records(spark, games), AS_OF))


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select(spark_partition_id()).toArrow().column(0)
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextmanager
def settings(spark, overrides):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]
