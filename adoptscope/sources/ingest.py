"""Bringing landing batches into the study's tables, exactly once.

Written tables are folders of Parquet parts, one sub-folder per commit
(``batch=<id>``), plus a ledger folder naming the committed batches and the
landing files each consumed. Readers see only batches named in the ledger, so a
run stopped between writing data and writing its ledger entry leaves nothing
visible, and the rerun writes the same batch again in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adoptscope.functions.times import format_time_text
from adoptscope.sources import landing as L

USERS_TEXT_COLUMNS = ("user_id", "creation_time", "name", "email", "creation_source",
                      "last_session_creation_time", "opted_in_to_mailing_list",
                      "enabled_for_marketing_drip", "org_id", "invited_by_user_id")

LEDGER_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                              T.StructField("batch", T.StringType())])


# ---- merge accounts -----------------------------------------------------------------

def upsert_users(users: DataFrame, landing_users: DataFrame) -> DataFrame:
    """Merge valid landing account rows into ``users`` by ``user_id``; the latest line wins.

    The winner per account is the landing row with the greatest (file_name,
    line_no), found with a map-side combined ``max_by``; it replaces the whole
    row, nulls included. Accounts without landing rows stay as they are.
    Applying the same landing rows again changes nothing.
    """
    cols = [c for c in USERS_TEXT_COLUMNS if c != "user_id"]
    payload = F.struct(*[(format_time_text(F.col(c)) if c == "creation_time" else F.col(c)).alias(c)
                         for c in cols])
    winners = (landing_users.groupBy("user_id")
               .agg(F.max_by(payload, F.struct("file_name", "line_no")).alias("_row"))
               .select("user_id", *[F.col(f"_row.{c}").alias(c) for c in cols]))
    kept = users.select(*USERS_TEXT_COLUMNS).join(winners.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(winners.select(*USERS_TEXT_COLUMNS))


# ---- committed batches ----------------------------------------------------------------

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def read_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    path = f"{table_dir}/_ledger"
    if not _exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_committed(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of the batches the ledger names; uncommitted batch folders are ignored."""
    if not _exists(spark, f"{table_dir}/data"):
        return spark.createDataFrame([], schema)
    with_batch = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    data = spark.read.schema(with_batch).parquet(f"{table_dir}/data")
    return data.join(read_ledger(spark, table_dir), "batch", "left_semi").select(*schema.fieldNames())


def append_engagement(spark: SparkSession, table_dir: str, landing: DataFrame,
                      base: DataFrame | None = None) -> DataFrame:
    """Append the valid visit rows of landing files not yet appended; return the whole log.

    ``base``, the log as it was before any landing file, is read where it lies; the table
    folder holds landed rows only. A landing file is recorded in the ledger even when none
    of its lines is valid, so it is never read again. The batch's rows are written first
    and its ledger entry last, from one written list of pending files.
    """
    schema = T.StructType([T.StructField("time_stamp", T.TimestampType()),
                           T.StructField("user_id", T.LongType()),
                           T.StructField("visited", T.IntegerType())])
    batch = uuid.uuid4().hex
    pending_dir = f"{table_dir}/_pending/batch={batch}"
    (L.csv_catalog(landing).where(F.col("table_name") == "engagement")
     .join(read_ledger(spark, table_dir), "file_name", "left_anti")
     .select("file_name", F.lit(batch).alias("batch")).write.parquet(pending_dir))
    pending = spark.read.schema(LEDGER_SCHEMA).parquet(pending_dir)
    if not pending.isEmpty():
        rows = L.landing_engagement_rows(landing.join(pending, "file_name", "left_semi"))
        rows.select(*schema.fieldNames()).write.parquet(f"{table_dir}/data/batch={batch}")
        pending.coalesce(1).write.parquet(f"{table_dir}/_ledger/commit={batch}")
    landed = read_committed(spark, table_dir, schema)
    return landed if base is None else base.select(*schema.fieldNames()).unionByName(landed)


# ---- resumable ingest -----------------------------------------------------------------

LOG_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("data_lines", T.LongType()), T.StructField("valid_lines", T.LongType()),
    T.StructField("bad_lines", T.LongType()), T.StructField("chunk", T.LongType())])


def _committed_log(spark: SparkSession, out_dir: str) -> DataFrame:
    path = f"{out_dir}/log"
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def ingest_landing(spark: SparkSession, landing: DataFrame, out_dir: str,
                   files_per_chunk: int = 64, max_chunks: int | None = None,
                   before_commit: Callable[[int], None] | None = None) -> DataFrame:
    """Ingest landing CSV files in file-name order, ``files_per_chunk`` at a time, resumably.

    Each chunk writes its valid users rows, valid visit rows and quarantined
    lines under ``chunk=<n>``, then commits its files to the ingest log, the
    durable progress record. A restart skips logged files and reuses the first
    uncommitted chunk number, overwriting whatever a stopped run left there, so
    no file is lost or counted twice. ``max_chunks`` stops early (a planned
    stop); ``before_commit`` is called before each commit.
    Returns the ingest log (file_name, table_name, data_lines, valid_lines, bad_lines).
    """
    catalog_dir = f"{out_dir}/_catalog/{uuid.uuid4().hex}"
    L.csv_catalog(landing).select("file_name").write.parquet(catalog_dir)
    catalog = spark.read.parquet(catalog_dir)
    chunk = _committed_log(spark, out_dir).agg(F.coalesce(F.max("chunk"), F.lit(0))).first()[0]
    last = chunk + max_chunks if max_chunks is not None else None
    while last is None or chunk < last:
        chunk += 1
        following = (catalog.join(_committed_log(spark, out_dir), "file_name", "left_anti")
                     .orderBy("file_name").limit(files_per_chunk))
        following.write.mode("overwrite").parquet(f"{out_dir}/_files/chunk={chunk}")
        files = spark.read.schema("file_name string").parquet(f"{out_dir}/_files/chunk={chunk}")
        low, high = files.agg(F.min("file_name"), F.max("file_name")).first()
        if low is None:
            break
        # The range lets the scan skip other files' rows.
        part = landing.where(F.col("file_name").between(low, high)).join(files, "file_name", "left_semi")
        for name, rows in (("users_rows", L.landing_users_rows(part)),
                           ("engagement_rows", L.landing_engagement_rows(part)),
                           ("quarantine", L.quarantine_bad_lines(part))):
            rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/chunk={chunk}")
        if before_commit is not None:
            before_commit(chunk)
        (L.ingest_summary(part).withColumn("chunk", F.lit(chunk).cast("long"))
         .coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/log/chunk={chunk}"))
    return _committed_log(spark, out_dir).drop("chunk")


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Committed output ``name`` (users_rows, engagement_rows or quarantine) of an ingest folder."""
    rows = spark.read.parquet(f"{out_dir}/{name}")
    committed = _committed_log(spark, out_dir).select("chunk")
    return rows.join(committed, "chunk", "left_semi").drop("chunk")
