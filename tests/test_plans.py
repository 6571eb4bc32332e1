"""Plan shape: built-in expressions only, filters at the scan, and few exchanges of raw visit rows."""

import re

from adoptscope import session
from adoptscope.operators import adoption, features, visits
from adoptscope.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_core_jobs_run_without_python(spark, sf001):
    u, e = tables.users(spark, sf001), tables.engagement(spark, sf001)
    for df in (adoption.score_adopted(e), features.user_features(u, e, list(features.KNOWN_SOURCES)),
               adoption.rolling_gap_sum(e), visits.session_gaps_hourly(e)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "FlatMapGroupsInPandas" not in plan


def test_cohorts_shuffle_day_summaries_not_an_accounts_rows(spark, sf001):
    e = tables.engagement(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(adoption.score_adopted(e))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One exchange of partial (account, day) aggregates, one of the day summary by account.
    assert len(exchanges) == 2
    assert "HashAggregate" in plan and "partial_count" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    e = tables.engagement(spark, sf001)
    plan = _formatted(visits.visit_counts(e))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and all("time_stamp" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def _without_adaptive(spark, make) -> str:
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return _plan(make())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_gaps_read_and_shuffle_the_log_once(spark, sf001):
    e = tables.engagement(spark, sf001)
    for job in (visits.session_gaps_hourly, visits.session_gaps_daily, adoption.rolling_gap_sum):
        plan = _without_adaptive(spark, lambda: job(e))
        assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_marking_visits_reads_the_log_once_more_after_the_accounts(spark, sf001):
    e = tables.engagement(spark, sf001)
    for job in (adoption.qualifying_visits, adoption.visits_with_adoption):
        scans = re.findall(r"FileScan parquet \[([^\]]*)\]", _without_adaptive(spark, lambda: job(e)))
        assert sum("time_stamp" in columns for columns in scans) == 1


def test_tasks_grow_in_number_with_the_table(spark, tmp_dir, monkeypatch):
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    spark.range(100).selectExpr("timestamp_seconds(id) as time_stamp", "id as user_id", "1 as visited").write.parquet(
        f"{tmp_dir}/engagement.parquet")
    spark.conf.unset(parts)
    monkeypatch.setattr(session, "TABLE_BYTES_PER_PART", 10)
    try:
        counts = visits.visit_counts(tables.engagement(spark, tmp_dir))
        exchanges = re.findall(r"Exchange hashpartitioning\(user_id#\d+L?, (\d+)\)", _plan(counts))
        assert exchanges and all(int(n) > 50 for n in exchanges)
    finally:
        spark.conf.unset(parts)
