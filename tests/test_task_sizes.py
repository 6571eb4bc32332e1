"""Tasks grow in number with the rows of a table."""

import math

from pyspark.sql import functions as F

from adoptscope.operators.adoption import join_accounts
from adoptscope.session import READ_ROWS_PER_TASK, TABLE_ROWS_PER_PART, fit_tasks
from adoptscope.sources import tables


def test_tables_that_compress_well_get_as_many_parts_as_others(spark, tmp_dir):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    rows = 20 * TABLE_ROWS_PER_PART + 1
    spark.range(rows).select(F.lit(1).alias("visited")).write.parquet(f"{tmp_dir}/t")
    fit_tasks(spark, f"{tmp_dir}/t")
    assert int(spark.conf.get(key)) == math.ceil(rows / TABLE_ROWS_PER_PART)
    if before is not None:
        spark.conf.set(key, before)


def test_no_task_reads_more_than_its_share_of_a_large_row_group(spark, tmp_dir):
    rows = 2 * READ_ROWS_PER_TASK + 5
    (spark.range(0, rows, 1, 1).select(F.timestamp_seconds(F.col("id") % 9).alias("time_stamp"), F.col("id").alias("user_id"),
                                       F.lit(1).alias("visited")).write.parquet(f"{tmp_dir}/engagement.parquet"))
    for read in (tables.engagement, tables.engagement_in_file_order):
        log = read(spark, tmp_dir)
        assert max(r["count"] for r in log.groupBy(F.spark_partition_id()).count().collect()) <= READ_ROWS_PER_TASK
        assert log.agg(F.count_distinct("user_id"), F.sum("user_id")).first()[:] == (rows, rows * (rows - 1) // 2)
    assert log.where("user_id != row_index or time_stamp != timestamp_seconds(user_id % 9)").isEmpty()


def test_rows_of_a_busy_account_are_joined_in_many_tasks(spark):
    log = spark.range(8000).select(F.timestamp_seconds("id").alias("time_stamp"), F.greatest(F.col("id") - 7000, F.lit(0)).alias("user_id"))
    accounts = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("all_rows"), F.max("time_stamp").alias("last"))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        found = join_accounts(log, accounts, "inner")
        tasks = found.where("user_id = 0").groupBy(F.spark_partition_id()).count().collect()
        assert found.count() == 8000 and max(r["count"] for r in tasks) < 7001 / 2
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
