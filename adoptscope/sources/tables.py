"""The study's tables: where they live and the types the jobs rely on.

A table folder holds one Parquet dataset per table, ``<dir>/<name>.parquet``.
Each reader projects and casts to the documented schema once, so the jobs can
rely on column types whatever writer produced the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptscope.session import fit_tasks, in_small_files

USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("creation_time", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("creation_source", T.StringType()),
    T.StructField("last_session_creation_time", T.LongType()),
    T.StructField("opted_in_to_mailing_list", T.IntegerType()),
    T.StructField("enabled_for_marketing_drip", T.IntegerType()),
    T.StructField("org_id", T.LongType()),
    T.StructField("invited_by_user_id", T.LongType()),
])

ENGAGEMENT_SCHEMA = T.StructType([
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("visited", T.IntegerType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PARAM_SPACE_SCHEMA = T.StructType([
    T.StructField("param", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("choices", T.ArrayType(T.StringType())),
    T.StructField("low", T.IntegerType()),
    T.StructField("high", T.IntegerType()),
])

SCHEMAS = {
    "users": USERS_SCHEMA,
    "engagement": ENGAGEMENT_SCHEMA,
    "landing_files": LANDING_SCHEMA,
    "param_space": PARAM_SPACE_SCHEMA,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    fit_tasks(spark, table_path(base_dir, name))
    schema = SCHEMAS.get(name)
    return in_small_files(conform(df, schema) if schema is not None else df, table_path(base_dir, name))


def users(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "users")


def engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "engagement")


def landing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "landing_files")


def param_space(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "param_space")


def engagement_in_file_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visit log with its stored position: (file path, row index within the file)."""
    df = spark.read.parquet(table_path(base_dir, "engagement"))
    fit_tasks(spark, table_path(base_dir, "engagement"))
    return in_small_files(df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENGAGEMENT_SCHEMA.fields],
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    ), table_path(base_dir, "engagement"))
