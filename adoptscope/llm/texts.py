"""Reading a ``documents`` table and cutting its texts into words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from adoptscope.session import new_work_dir


def use_small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers a thousand at a time: a batch is held several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the whole text, a null text as an empty one; other columns are left out."""
    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text"))


def words(text: str) -> list[bytes]:
    """The UTF-8 words of a text, cut at blanks and the control characters 9 to 13 only.

    ``bytes.split`` cuts at exactly these; ``str.split`` would also cut at Unicode spaces.
    """
    return text.encode("utf-8", "replace").split()


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows from a table written to the shared folder.

    Later steps read the table, so they neither repeat the work nor depend on the
    executors that did it.
    """
    spark = frame.sparkSession
    use_small_batches(spark)
    path = new_work_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
