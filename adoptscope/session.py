"""Session settings shared by all jobs and the location of their working files."""

from __future__ import annotations

import hashlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_BYTES_PER_PART = 4 << 20
TABLE_ROWS_PER_PART = 250_000
SHUFFLED_BYTES_PER_TASK = 2 << 20
READ_BYTES_PER_TASK = 4 << 20
READ_ROWS_PER_TASK = 1 << 20


def use_utc(spark: SparkSession) -> None:
    """All times in the study are UTC; day and hour cuts depend on the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def fit_tasks(spark: SparkSession, path: str) -> None:
    """Have tasks on the table at ``path`` grow in number with it, not in size.

    Rows are counted, as the file footers give them: visits take a few bytes each in files, fewer
    the better they compress, but hundreds once they are grouped or sorted. Spark still merges
    the parts of small tables.
    """
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = p.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(p).getLength()
    rows = spark.read.parquet(path).count()
    least = spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(parts, max(int(least), math.ceil(size / TABLE_BYTES_PER_PART), math.ceil(rows / TABLE_ROWS_PER_PART)))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES_PER_TASK)
    spark.conf.set("spark.sql.files.maxPartitionBytes", READ_BYTES_PER_TASK)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint dir already set on the
    context). Only a local-mode session may fall back to a fresh local folder;
    on a cluster a machine-local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if base and not current:
        spark.sparkContext.setCheckpointDir(base)
    base = base or current
    if not base:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs keep their state there")
        base = tempfile.mkdtemp(prefix="adoptscope-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/adoptscope/{name}/{uuid.uuid4().hex}"


def kept(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows from a table in the shared folder, so that later steps do not repeat the work."""
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_small_files(frame: DataFrame, path: str) -> DataFrame:
    """The frame's rows, read from the table at ``path``, with at most ``READ_ROWS_PER_TASK`` for each task.

    Spark never splits a row group, and one of well-compressed visits holds tens of millions that
    a single task would group or sort. Such tables are first copied to smaller files, once for
    each session and state of the table.
    """
    spark = frame.sparkSession
    most = frame.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0] or 0
    if most <= READ_ROWS_PER_TASK:
        return frame
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    p = hadoop.Path(path)
    fs = p.getFileSystem(conf)
    state = (spark.sparkContext.applicationId, path, fs.getContentSummary(p).getLength(),
             fs.getFileStatus(p).getModificationTime(), frame.columns)
    folder = f"{shared_dir(spark)}/adoptscope/small_files/{hashlib.sha256(repr(state).encode()).hexdigest()[:24]}"
    marker = hadoop.Path(f"{folder}/_SUCCESS")
    if not marker.getFileSystem(conf).exists(marker):
        frame.write.mode("overwrite").option("maxRecordsPerFile", READ_ROWS_PER_TASK).parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
