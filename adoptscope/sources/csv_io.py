"""The study's input layout: a folder of headed CSV files named ``<prefix>_<table>.csv``.

Export formats each row as one CSV line with built-in expressions (RFC 4180
quoting: text holding a comma, a quote, a line break or edge spaces is quoted,
quotes are doubled, nulls are empty fields) and writes every output part with
its own header line first. Import lists ``*.csv`` files by name, groups them
into tables by the text after the last ``_``, and finds each file's columns by its header.
"""

from __future__ import annotations

import csv
import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptscope.functions.times import TIME_TEXT_FORMAT, format_time_text
from adoptscope.sources import landing as L
from adoptscope.sources.tables import ENGAGEMENT_SCHEMA, USERS_SCHEMA, table_path

# A file with quoted line breaks is read by one task.
ROWS_PER_FILE = 1_000_000
TABLE_SCHEMAS = {"users": USERS_SCHEMA, "engagement": ENGAGEMENT_SCHEMA}


def csv_value(c: Column, dtype: T.DataType) -> Column:
    """One field as CSV text."""
    if isinstance(dtype, T.TimestampType):
        return F.coalesce(format_time_text(c), F.lit(""))
    text = c.cast("string")
    needs_quotes = text.rlike(r'[,"\r\n]|\A\s|\s\z') | (text == "")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as a CSV line, with the header line of its columns."""
    fields = [csv_value(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws(",", *fields).alias("line"))


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def csv_parts(df: DataFrame, parts: int) -> DataFrame:
    """The lines of ``parts`` CSV files, each file in a task of its own with its header line first."""
    body = (csv_lines(df)
            .withColumn("_part", F.pmod(F.xxhash64("line"), F.lit(parts)).cast("int"))
            .withColumn("_order", F.lit(1)))
    heads = (df.sparkSession.range(parts).select(F.col("id").cast("int").alias("_part"))
             .withColumn("line", F.lit(",".join(df.columns))).withColumn("_order", F.lit(0)))
    return (body.unionByName(heads).repartitionById(parts, "_part")
            .sortWithinPartitions("_part", "_order").drop("_order"))


def write_csv_table(spark: SparkSession, df: DataFrame, folder: str, table: str,
                    prefix: str = "export", parts: int = 1) -> list[str]:
    """Write ``df`` as ``<folder>/<prefix><NNNNN>_<table>.csv`` files, each with a header line.

    Rows are spread over ``parts`` parts by a hash of the whole row, or over more if these
    would have over ``ROWS_PER_FILE`` rows each; each part gets its header row and is
    written by one task with the header sorted first.
    """
    parts = max(parts, math.ceil(df.count() / ROWS_PER_FILE))
    staging = f"{folder}/_staging_{table}"
    csv_parts(df, parts).write.mode("overwrite").partitionBy("_part").text(staging)
    src, fs = _fs(spark, staging)
    written = []
    for status in fs.listStatus(src):
        name = status.getPath().getName()
        if not name.startswith("_part="):
            continue
        n = int(name.split("=", 1)[1])
        for f in fs.listStatus(status.getPath()):
            if f.getPath().getName().startswith("part-"):
                target = f"{folder}/{prefix}{n:05d}_{table}.csv"
                fs.rename(f.getPath(), spark._jvm.org.apache.hadoop.fs.Path(target))
                written.append(target)
    fs.delete(src, True)
    return sorted(written)


def export_csv_inputs(spark: SparkSession, users: DataFrame, engagement: DataFrame,
                      folder: str, prefix: str = "export") -> list[str]:
    """Write users and engagement in the study's input layout; returns the files written."""
    return (write_csv_table(spark, users, folder, "users", prefix)
            + write_csv_table(spark, engagement, folder, "engagement", prefix))


def csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name``, ``header`` line and ``files`` of the ``*.csv`` files in ``folder``.

    One row per table and distinct header.
    """
    first_lines = (spark.read.option("pathGlobFilter", "*.csv").text(folder)
                   .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"),
                           F.col("_metadata.file_block_start").alias("block"))
                   .where("block = 0").groupBy("file").agg(F.min_by("value", "at").alias("header")))
    return (first_lines.groupBy(L.table_name(F.col("file")).alias("table_name"), "header")
            .agg(F.collect_list("file").alias("files")))


def read_csv_table(spark: SparkSession, header: str, paths: list[str], schema: T.StructType | None) -> DataFrame:
    """Read CSV files of one header as the columns of ``schema`` (None: all of them, as text).

    The first column is the schema's first, whatever its header; the others go by name.
    Columns that the schema lacks are left out, and one that the files lack is an error.
    """
    names = next(csv.reader([header]))
    if schema is None:
        schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    types = {f.name: f.dataType for f in schema}
    names[0] = schema[0].name
    if missing := [name for name in types if name not in names]:
        raise ValueError(f"{paths[0]} has no column {', '.join(missing)}")
    found = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in names])
    return (spark.read.schema(found)
            .options(header="true", escape='"', quote='"', multiLine="true",
                     timestampFormat=TIME_TEXT_FORMAT, mode="FAILFAST")
            .csv(paths).select(*(f"`{name}`" for name in types)))


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every table in ``folder`` under its name; tables other than the study's have text columns.

    Spark lists all input files on the driver anyway, so their paths are collected here.
    """
    found: dict[str, DataFrame] = {}
    for row in csv_headers(spark, folder).orderBy("table_name", "header").collect():
        paths = [unquote(path) for path in sorted(row["files"])]
        part = read_csv_table(spark, row["header"], paths, TABLE_SCHEMAS.get(row["table_name"]))
        table = found.get(row["table_name"])
        found[row["table_name"]] = part if table is None else table.unionByName(part, allowMissingColumns=True)
    return found


def import_csv_folder(spark: SparkSession, folder: str, tables_dir: str) -> None:
    """Write every CSV table in ``folder`` to the table folder ``tables_dir``, for all jobs to use."""
    found = read_csv_folder(spark, folder)
    if missing := sorted(TABLE_SCHEMAS.keys() - found.keys()):
        raise ValueError(f"{folder} has no CSV files of {' and '.join(missing)}")
    for name, table in found.items():
        table.write.parquet(table_path(tables_dir, name))
